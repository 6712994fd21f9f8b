import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tillhouse.session import start_session
from tillhouse.sources.landing import LandingZone
from tillhouse.warehouse.database import Warehouse

pytest.register_assert_rewrite("tests.comparison")

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-table plans by disabling auto broadcast joins and partition coalescing.

    Its time zone also observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture
def most_tasks(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action with ``ROWS_PER_TASK = 10`` and reports the maximum tasks in any stage."""
    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 10)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def measure_max_tasks(action: Callable[[], object]) -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = (
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        )
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    return measure_max_tasks


@pytest.fixture(scope="session")
def shop_data() -> str:
    """Return the path to a dataset with about 1,500 users and 45,000 cart lines."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))
