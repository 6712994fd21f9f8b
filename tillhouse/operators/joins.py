"""Skew-aware joins for tables with hot keys, such as the walk-in account or a best-selling product."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions
from tillhouse.storage.scratch import materialize

# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
SALT_PARTITION_FRACTION = 0.25
# Keys beyond this limit each hold under 0.1% of the rows and are left to adaptive query execution.
MAX_HOT_KEYS = 1000
# For tables this large, avoiding a shuffle justifies materializing the filter keys to get their actual size.
SKEW_DETECTION_THRESHOLD_BYTES = 64 << 20
_SALT = "_salt"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, num_copies: int = 1) -> bool:
    """Whether the estimated size, sent so many ``times``, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) * num_copies <= threshold


class HotKeys:
    """A table's skewed join keys, detected at most once and reused by every join on those keys."""

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows = rows
        self._keys = list(keys)

    def join(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Join ``rows``, derived from the table, to ``other``, which has at most a few rows per key.

        ``how`` is inner, left, left_semi or left_anti. If either side can be broadcast, Spark's default plan is best.
        Otherwise hot keys are salted, and the matching rows of ``other`` are replicated for each salt.
        """
        if self._is_small or fits_broadcast(other):
            return rows.join(other, self._keys, how)
        return self._balanced_join(rows, other, how)

    def shuffled_join(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Like :meth:`join`, but force a sort-merge join so that neither side is broadcast through the driver.

        Spark greatly underestimates the size of highly compressible data and does not account for explodes.
        """
        return self._balanced_join(rows, other.hint("merge"), how)

    @contextmanager
    def repeated_join(
        self, rows: DataFrame, how: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable :meth:`join` function for distinct ``rows``, which are shuffled only once."""
        num_salts = F.lit(1) if self._salts is None else self._salts
        with cached_by(
            rows.withColumn(_SALT, F.pmod(F.hash(*rows.columns), num_salts)),
            *self._keys,
            _SALT
        ) as salted:
            yield lambda other: self._salted_join(salted, other, num_salts, how)

    def _balanced_join(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        if self._salts is None:
            return rows.join(other, self._keys, how)
        # Salting by input partition id separates even exact duplicates and is stable across task retries.
        return self._salted_join(
            rows.withColumn(_SALT, F.spark_partition_id() % self._salts),
            other,
            self._salts,
            how,
        )

    def _salted_join(
        self, salted: DataFrame, other: DataFrame, num_salts: Column, how: str
    ) -> DataFrame:
        replicated = other.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._keys, _SALT], how).drop(_SALT)

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self._rows)

    @cached_property
    def _salts(self) -> Column | None:
        """The number of salts for a row's key, estimated in one pass with a fixed-size sketch; None if no key is hot."""
        num_buckets = math.ceil(
            shuffle_partitions(self._rows.sparkSession) / SALT_PARTITION_FRACTION
        )
        key_hash = F.xxhash64(*self._keys)
        top_keys = F.call_function(
            "approx_top_k", key_hash, F.lit(min(num_buckets, MAX_HOT_KEYS))
        )
        total, key_counts = self._rows.agg(F.count("*"), top_keys).first()
        salt_counts = {
            item: math.ceil(count * num_buckets / total)
            for item, count in key_counts
            if count * num_buckets > total
        }
        if not salt_counts:
            return None
        salt_count_map = F.map_from_arrays(
            F.lit(list(salt_counts)).cast("array<bigint>"),
            F.lit(list(salt_counts.values())),
        )
        return F.when(
            key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
        ).otherwise(1)


@contextmanager
def cached_by(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache the rows partitioned and sorted by ``keys``, so joins and windows on those keys avoid another shuffle.

    The cache preserves lineage, so partitions on a lost executor can be recomputed.
    """
    cached = (
        rows.repartition(shuffle_partitions(rows.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # Downstream plans can rely on the partitioning only after the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def lookup(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Run a single skew-aware join; see :meth:`HotKeys.join`. The key columns of ``rows`` may be scanned twice."""
    keys = [on] if isinstance(on, str) else on
    return HotKeys(rows, *keys).join(rows, other, how)


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other``, which may contain duplicate keys."""
    return lookup(rows, _prepare_filter_keys(other.select(key), rows), key, "left_semi")


def without_keys_in(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is absent from ``other`` (anti join). Null keys never match."""
    return lookup(rows, _prepare_filter_keys(other.select(key), rows), key, "left_anti")


def count_matching_rows(
    rows: DataFrame, other: DataFrame, key: str, *group_cols: str
) -> DataFrame:
    """Return the row ``count`` of :func:`semi_join`, grouped by ``key`` and ``group_cols``.

    If the keys cannot be broadcast, aggregate before joining. Only partial counts are shuffled, which avoids skew.
    """
    keys = _prepare_filter_keys(other.select(key), rows)
    if fits_broadcast(keys):
        return rows.join(keys, key, "left_semi").groupBy(key, *group_cols).count()
    return rows.groupBy(key, *group_cols).count().join(keys, key, "left_semi")


def _prepare_filter_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Deduplicate the keys used to filter ``rows`` unless they can be broadcast, as duplicates only hurt a shuffle."""
    if fits_broadcast(keys):
        return keys
    if estimate_size_bytes(rows) < SKEW_DETECTION_THRESHOLD_BYTES:
        return keys.distinct()
    # Without materializing, Spark would learn the deduplicated size only after starting to shuffle all the rows.
    return materialize(keys.distinct())
