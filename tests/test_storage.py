from unittest.mock import Mock

import pytest

from tillhouse.storage.files import SharedPath
from tillhouse.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    scratch_space,
    shared_folder,
)


def test_materialize_writes_to_shared_folder(spark):
    shared_path = shared_folder(spark)
    if configured_path := spark.conf.get(SHARED_FOLDER_SETTING, None):
        assert str(shared_path) == str(SharedPath(spark, configured_path))
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert str(SharedPath(spark, file).parent.parent) == str(shared_path)


def test_scratch_path_requires_shared_folder_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(cluster_session, "probe")


def test_scratch_space_cleans_up_only_its_own_folder(spark):
    unrelated_df = materialize(spark.range(3))
    with scratch_space(spark) as scratch:
        (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert SharedPath(spark, file).exists()
    assert not SharedPath(spark, file).exists()
    assert unrelated_df.count() == 3


def test_create_with_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, tmp_path) / "new/note.txt"
    path.create_with_text("first ☕")
    with pytest.raises(FileExistsError):
        path.create_with_text("second")
    assert (path.read_text(), path.parent.child_names()) == ("first ☕", ["note.txt"])
