"""Repair the side effects of loading by id watermark: duplicate loads and missed late-arriving users and products.

Affected ids are detected using only keys and row hashes. Full rows are then read only for those ids, and
only the key ranges that contain them are rewritten. The repair is idempotent, so the job can safely
be rerun after an interruption.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, ENTITIES, Entity, union_entities
from tillhouse.functions.money import to_money_decimal, line_revenue, money_sum
from tillhouse.operators.cleaning import rows_per_record, to_target_rows
from tillhouse.operators.joins import lookup, semi_join, without_keys_in
from tillhouse.operators.merge import replace_groups
from tillhouse.operators.versions import get_latest_records, deduplicate_by_key
from tillhouse.plans import reports
from tillhouse.session import shuffle_partitions, run_concurrently
from tillhouse.storage.scratch import ScratchSpace, materialize, scratch_space
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.table import Table

# Retained identical lines are replicated in blocks of this size, so large copy counts are distributed across tasks.
BLOCK_COPIES = 1 << 16


def repair(
    warehouse: Warehouse,
    landed: Mapping[Entity, DataFrame],
    revenue: reports.RevenueBasis = reports.RevenueBasis.CART,
) -> DataFrame:
    """Repair each of the three tables atomically, then rebuild the reports from them.

    ``landed`` holds the raw users and products to backfill from. Returns every id whose row count changed:
    data_type, id, rows_before, rows_after, and the record_no that it was backfilled from, if any.
    """
    lines = warehouse.target(CARTS).read()
    with scratch_space(warehouse.spark) as scratch:

        def repair_table(entity: Entity) -> DataFrame:
            if entity is CARTS:
                return _remove_duplicate_loads(warehouse.target(entity), scratch)
            return _deduplicate_and_backfill(
                warehouse.target(entity), entity, lines, landed[entity], scratch
            )

        changes = run_concurrently(warehouse.spark, repair_table, ENTITIES)
    reports.refresh_all(warehouse, revenue)
    return union_entities(dict(zip(ENTITIES, changes, strict=True)).get)


def _deduplicate_and_backfill(
    table: Table,
    entity: Entity,
    lines: DataFrame,
    landed: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Deduplicate by id, and backfill each missing id referenced by cart lines from its latest record, if loadable."""
    key, stored = entity.key, table.read()
    duplicate_ids = scratch.materialize(
        stored.groupBy(key).count().dropna().filter(F.col("count") > 1)
    )
    missing_ids = scratch.materialize(
        without_keys_in(lines.select(key).distinct(), stored, key).toDF("id")
    )
    backfill_records = scratch.materialize(
        get_latest_records(semi_join(landed, missing_ids, "id")).filter(
            rows_per_record(entity) > 0
        )
    )

    affected_ids = duplicate_ids.toDF("id", "count").unionByName(
        backfill_records.select("id", "record_no"), allowMissingColumns=True
    )
    changes = _summarize_changes(
        affected_ids, F.zeroifnull("count"), F.lit(1), F.col("record_no")
    )
    deduplicated = deduplicate_by_key(
        semi_join(stored, duplicate_ids, key),
        [key],
        F.struct("load_timestamp", F.struct("*")),
    )
    _replace_repaired_rows(
        table,
        key,
        changes,
        deduplicated.unionByName(to_target_rows(backfill_records, entity)),
        scratch,
    )
    return changes


def _remove_duplicate_loads(table: Table, scratch: ScratchSpace) -> DataFrame:
    """Keep one load of each cart, using its stated total to distinguish duplicate loads from legitimately repeated lines."""
    key, lines = CARTS.key, table.read()
    min_copy_counts = (
        lines.groupBy(key, F.xxhash64(*lines.columns))
        .count()
        .groupBy(key)
        .agg(F.min("count").alias("copies"))
    )
    candidate_lines = semi_join(
        lines, scratch.materialize(min_copy_counts.filter("copies > 1")), key
    )
    aggregations = F.count("*").alias("copies"), money_sum(line_revenue()).alias(
        "amount"
    )
    line_groups = scratch.materialize(
        candidate_lines.groupBy(*lines.columns).agg(*aggregations)
    )

    stated_total_bounds = F.array(
        *(agg_fn(to_money_decimal("total_cart_value")) for agg_fn in (F.min, F.max))
    )
    cart_stats = line_groups.groupBy(key).agg(
        F.sum("copies").alias("count"),
        F.collect_set("copies").alias("sizes"),
        F.sum("amount").alias("amount"),
        stated_total_bounds.alias("stated"),
    )
    load_count = _infer_load_count(
        F.col("sizes"), F.col("amount"), F.col("stated")
    ).alias("loads")
    duplicated_carts = scratch.materialize(
        cart_stats.select(key, "count", load_count).filter("loads > 1")
    )

    changes = _summarize_changes(
        duplicated_carts.withColumnRenamed(key, "id"),
        F.col("count"),
        F.expr("count div loads"),
        F.lit(None),
    )
    retained_lines = _replicate_rows(
        lookup(line_groups, duplicated_carts, key, "inner"), F.expr("copies div loads")
    ).select(*lines.columns)
    _replace_repaired_rows(table, key, changes, retained_lines, scratch)
    return changes


def _infer_load_count(sizes: Column, amount: Column, stated_totals: Column) -> Column:
    """Return the largest common divisor n of ``sizes`` with ``amount / n`` within half a cent of all ``stated_totals``."""
    min_size = F.array_min(sizes)
    small_divisors = F.filter(
        F.sequence(F.lit(1), F.floor(F.sqrt(min_size))),
        lambda divisor: min_size % divisor == 0,
    )
    divisors = F.concat(
        small_divisors,
        F.transform(
            small_divisors, lambda divisor: (min_size / divisor).cast("bigint")
        ),
    )

    def is_valid_load_count(load_count: Column) -> Column:
        matches_totals = F.forall(
            stated_totals, lambda total: F.abs(amount / load_count - total) * 200 <= 1
        )
        return F.forall(sizes, lambda size: size % load_count == 0) & matches_totals

    return F.array_max(F.filter(divisors, is_valid_load_count))


def _replicate_rows(rows: DataFrame, times: Column) -> DataFrame:
    blocks = rows.withColumn(
        "first", F.explode(F.sequence(F.lit(1), times, F.lit(BLOCK_COPIES)))
    )
    repartitioned = blocks.repartition(
        shuffle_partitions(rows.sparkSession), *blocks.columns
    )
    return repartitioned.withColumn(
        "copy",
        F.explode(
            F.sequence("first", F.least(F.col("first") + BLOCK_COPIES - 1, times))
        ),
    )


def _summarize_changes(
    ids: DataFrame, rows_before: Column, rows_after: Column, record_no: Column
) -> DataFrame:
    columns = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "record_no": record_no,
    }
    return materialize(
        ids.select(
            "id", *(value.cast("bigint").alias(name) for name, value in columns.items())
        )
    )


def _replace_repaired_rows(
    table: Table, key: str, changes: DataFrame, rows: DataFrame, scratch: ScratchSpace
) -> None:
    if not changes.isEmpty():
        ids = changes.select(F.col("id").alias(key))
        repaired = scratch.materialize(rows)
        table.merge(ids, lambda stored: replace_groups(stored, repaired, key, ids))
