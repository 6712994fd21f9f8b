"""Change detection: merge previews, arrival delays and changes missed by the id watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.operators.cleaning import get_id_watermark, to_target_rows
from tillhouse.operators.comparison import compare_by_key
from tillhouse.operators.joins import semi_join
from tillhouse.operators.versions import get_latest_records
from tillhouse.storage.scratch import materialize


def preview_merge(
    staged_df: DataFrame, stored_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the merge action for each staged id: ``insert``, ``update``, ``unchanged`` or ``conflict``.

    A conflict would cause the merge to be rejected.
    """
    comparison_df = compare_by_key(
        staged_df,
        semi_join(stored_df, staged_df, entity.key),
        entity.key,
        list(entity.mapping),
    )
    action = F.when(F.col("stored_rows") == 0, "insert")
    if entity.line_list:
        action = action.when(F.col("same_counts"), "unchanged")
    else:
        action = action.when(F.col("incoming_rows") > 1, "conflict").when(
            F.col("same_set"), "unchanged"
        )
    return comparison_df.select(
        F.col(entity.key).alias("id"),
        F.col("incoming_rows").alias("staged_rows"),
        "stored_rows",
        action.otherwise("update").alias("action"),
    )


def compute_arrival_delays(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Count record versions by first-arrival delay in whole days, to help tune the entity's lookback window.

    ``within_lookback`` flags delays covered by the current lookback. Negative delays are clamped to zero.
    """
    by_version = records_df.dropna(subset=["id", "updated_at"]).groupBy(
        "id", "updated_at"
    )
    delay = F.greatest(
        F.extract(F.lit("DAY"), F.min("run_timestamp") - F.col("updated_at")), F.lit(0)
    )
    delays_df = (
        by_version.agg(delay.alias("delay_days"))
        .groupBy("delay_days")
        .agg(F.count("*").alias("versions"))
    )
    return delays_df.withColumn(
        "within_lookback", F.col("delay_days") < entity.lookback_days
    )


def find_missed_changes(
    records_df: DataFrame, stored_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the ids at or below the watermark whose latest landed version differs from the warehouse.

    The finding is ``missing`` if nothing is stored, ``obsolete`` if the version produces no rows, else ``changed``.
    """
    skipped_df = materialize(
        get_latest_records(
            records_df.filter(F.col("id") <= get_id_watermark(stored_df, entity))
        )
    )
    versions_df = skipped_df.select(F.col("id").alias(entity.key), "record_no")
    comparison_df = compare_by_key(
        to_target_rows(skipped_df, entity),
        semi_join(stored_df, versions_df, entity.key),
        entity.key,
        list(entity.mapping),
    )
    finding = F.when(F.col("stored_rows") == 0, "missing").when(
        F.col("incoming_rows") == 0, "obsolete"
    )
    return (
        comparison_df.filter(~F.col("same_set"))
        .join(versions_df, entity.key)
        .select(
            F.col(entity.key).alias("id"),
            "record_no",
            finding.otherwise("changed").alias("finding"),
        )
    )
