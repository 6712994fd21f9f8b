"""Finding landed records that lack a required field, before any filter can hide them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.operators.completeness import (
    is_complete,
    missing_fields,
    build_missing_flags,
)
from tillhouse.storage.files import SharedPath

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def count_missing_fields(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the records missing each required field per run, and flag whether the run's whole batch is complete."""
    missing_counts = [
        F.struct(
            F.lit(field).alias("field"), F.count_if(is_missing).alias("bad_records")
        )
        for field, is_missing in build_missing_flags(entity).items()
    ]
    runs_df = records_df.groupBy("run_timestamp").agg(
        F.count("*").alias("records"), F.array(*missing_counts).alias("fields")
    )
    batch_ok = F.array_max("fields.bad_records") == 0
    return runs_df.select(
        "run_timestamp", "records", batch_ok.alias("batch_ok"), F.inline("fields")
    ).select("run_timestamp", "field", "records", "bad_records", "batch_ok")


def split_by_completeness(
    records_df: DataFrame, entity: Entity, output_dir: SharedPath
) -> DataFrame:
    """Write each record whole to ``verdict=accepted`` or ``verdict=quarantined`` under the entity's new folder.

    Both come from one write, so every record is in exactly one. Returns the quarantined records as written,
    with their ``missing_fields``.
    """
    output_path = str(output_dir / entity.name)
    classified_df = records_df.withColumns(
        {
            "missing_fields": missing_fields(entity),
            "verdict": F.when(is_complete(entity), ACCEPTED).otherwise(QUARANTINED),
        }
    )
    classified_df.write.parquet(output_path, partitionBy="verdict")
    written_df = records_df.sparkSession.read.schema(classified_df.schema).parquet(
        output_path
    )
    return written_df.filter(F.col("verdict") == QUARANTINED).drop("verdict")
