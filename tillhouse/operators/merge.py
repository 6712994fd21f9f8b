"""Strategies for merging a batch into stored rows. Key equality is not null-safe, so null keys never match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import AmbiguousMerge
from tillhouse.operators.joins import lookup, semi_join, without_keys_in
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.storage.scratch import materialize


def count_rows_by_key(
    target: DataFrame,
    source: DataFrame,
    key: str,
    *target_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Return ``source_rows``, ``target_rows`` (null for a new key) and any ``target_aggs`` for each source key.

    If ``target`` is pre-aggregated, ``weight`` names the column that holds its row counts.
    """
    target_counts = target.groupBy(key).agg(
        (F.sum(weight) if weight else F.count("*")).alias("target_rows"), *target_aggs
    )
    return (
        source.groupBy(key)
        .agg(F.count("*").alias("source_rows"))
        .join(target_counts, key, "left")
    )


def min_ambiguous_key(key: str) -> Column:
    """Build an aggregate over :func:`count_rows_by_key` that finds the smallest target key duplicated in the source."""
    return F.min(
        F.when((F.col("source_rows") > 1) & (F.col("target_rows") > 0), F.col(key))
    )


def raise_if_ambiguous(key: str, ambiguous_key: object) -> None:
    if ambiguous_key is not None:
        raise AmbiguousMerge(
            f"the batch has several rows for a stored {key}, such as {ambiguous_key}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    checked: DataFrame | None = None,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Update matched target rows with source values, including nulls, and insert unmatched source rows.

    No rows are deleted: duplicates are preserved in both the target and the inserts. If the validated output of
    :func:`count_rows_by_key` is passed as ``checked``, the target is scanned only once, for one join. With
    ``ranges``, the joins are range-partitioned and each output partition holds at most one range.

    Raises:
        AmbiguousMerge: a target key matches more than one source row.
    """
    if checked is None:
        checked = materialize(
            count_rows_by_key(semi_join(target, source, key), source, key)
        )
        raise_if_ambiguous(key, checked.agg(min_ambiguous_key(key)).first()[0])
    value_cols = [name for name in target.columns if name != key]
    source_values = F.struct(*value_cols).alias("_change")
    matched_keys = checked.filter(F.col("target_rows") > 0).select(key)
    if ranges:
        # Any duplicated source key is new at this point, so it cannot match a target row.
        joined = ranges.lookup(target, source.select(key, source_values))
        inserts = ranges.without_keys_in(source, matched_keys)
    else:
        joined = lookup(
            target, source.dropDuplicates([key]).select(key, source_values), key
        )
        inserts = lookup(source, matched_keys, key, "left_anti")
    merged_values = F.coalesce("_change", F.struct(*value_cols))
    updated_target = joined.select(
        key, *(merged_values[name].alias(name) for name in value_cols)
    )
    return updated_target.unionByName(inserts).select(*target.columns)


def replace_groups(
    target: DataFrame,
    source: DataFrame,
    key: str,
    replaced: DataFrame | None = None,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Replace all target rows for each source key with that key's source rows (an idempotent delete and insert).

    Pass the keys in ``replaced`` when some of them have no source rows and should only be deleted.
    With ``ranges``, the join is range-partitioned and each output partition holds at most one range.
    """
    keys = source if replaced is None else replaced
    if ranges:
        return ranges.without_keys_in(target, keys).unionByName(ranges.deal(source))
    return without_keys_in(target, keys, key).unionByName(source)


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Add signed deltas to running totals. Every non-key column is summed, and null keys match.

    ``count_col`` holds each group's member count; a group is dropped when it reaches 0.
    """
    amount_fields = [field for field in totals.schema if field.name not in keys]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in amount_fields
    ]
    return (
        totals.unionByName(deltas)
        .groupBy(*keys)
        .agg(*sums)
        .filter(F.col(count_col) != 0)
    )


def negate_amounts(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """Negate every non-key column to produce the deltas that reverse ``amounts``."""
    return amounts.withColumns(
        {name: -F.col(name) for name in amounts.columns if name not in keys}
    )
