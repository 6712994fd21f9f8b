"""Range-partitioned joins that let a merge and its output layout share a single shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import ROWS_PER_TASK

# Sampling only affects partition balance. Every key maps to a range, whether or not it was sampled.
SAMPLED_KEYS_PER_TASK = 1000
_LEAST_KEY, _GREATEST_KEY = -(2**63), 2**63 - 1
_TASK = "_task"


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an integer key, each with the same number of partitions. Nulls go in the first range.

    Attributes:
        bounds: the inclusive upper bound of every partition except the last, in ascending order.
    """

    key: str
    bounds: Sequence[int]
    tasks_per_range: int

    @classmethod
    def even(cls, keys: DataFrame, num_ranges: int) -> Self | None:
        """Build evenly sized ranges from single-column ``keys``; return None if a hot key would skew a partition."""
        (key,), row_count = keys.columns, keys.count()
        if not row_count:
            return None
        tasks_per_range = math.ceil(row_count / num_ranges / ROWS_PER_TASK)
        num_tasks = num_ranges * tasks_per_range
        sample = keys.sample(
            min(1.0, num_tasks * SAMPLED_KEYS_PER_TASK / row_count), seed=0
        )
        probabilities = [task / num_tasks for task in range(num_tasks + 1)]
        (quantiles,) = sample.agg(
            F.percentile_approx(
                F.coalesce(key, F.lit(_LEAST_KEY)), probabilities, 100 * num_tasks
            )
        ).first()
        return (
            cls(key, quantiles[1:-1], tasks_per_range)
            if len(set(quantiles)) == len(quantiles)
            else None
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's zero-based range index as ``output_col``."""
        return (
            self._with_task(df)
            .withColumn(output_col, F.floor(F.col(_TASK) / self.tasks_per_range))
            .drop(_TASK)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition so that each partition holds rows from at most one range."""
        return self._by_task(df).drop(_TASK)

    def lookup(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Repartition both sides as in :meth:`deal` and left join on the key, using a shuffle hash join to avoid a sort."""
        build_side = self._by_task(other).hint("shuffle_hash")
        return self._by_task(df).join(build_side, [self.key, _TASK], "left").drop(_TASK)

    def without_keys_in(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Return the rows whose key is absent from ``other``, partitioned as in :meth:`deal`."""
        # Spark would push an anti join below the repartition and shuffle the rows twice.
        joined = self.lookup(df, other.select(self.key, F.lit(True).alias("_found")))
        return joined.filter(F.col("_found").isNull()).drop("_found")

    def _by_task(self, df: DataFrame) -> DataFrame:
        return self._with_task(df).repartitionById(len(self.bounds) + 1, _TASK)

    def _with_task(self, df: DataFrame) -> DataFrame:
        """Add each row's partition id, using binary search to count the bounds below its key."""
        search_depth = len(self.bounds).bit_length()
        bounds = F.lit(
            [*self.bounds, *[_GREATEST_KEY] * (2**search_depth - len(self.bounds))]
        )
        task = F.col(_TASK)
        df = df.withColumn(_TASK, F.lit(0))
        for step in (2**power for power in reversed(range(search_depth))):
            df = df.withColumn(
                _TASK,
                task
                + F.when(F.col(self.key) > bounds[task + (step - 1)], step).otherwise(
                    0
                ),
            )
        return df
