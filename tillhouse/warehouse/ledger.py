"""Track the current version of each id so that results do not depend on arrival order.

An old version can arrive arbitrarily late, so no watermark could evict this state and it grows without
bound. It is therefore stored in a warehouse table, not in executor state. A batch looks up only its own ids.

A job applies a batch's winning records first and writes them to the ledger last. If it stops in between, a
retry of the batch finds the same winners; replaying a completed batch finds none.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.merge import replace_groups
from tillhouse.operators.versions import deduplicate_by_key
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.warehouse.database import Warehouse

LEDGER_COLUMNS = ["id", "precedence"]


def earliest_arrival_precedence() -> Column:
    """Return a precedence expression that favors the record with the lowest record_no."""
    return F.bitwise_not("record_no")


class Ledger:
    """A job's state table: id, the precedence of its current version, and any job-specific columns."""

    def __init__(self, warehouse: Warehouse, job_name: str, scratch: ScratchSpace):
        self._table = warehouse.table(f"{job_name}_ledger")
        self._scratch = scratch

    def winners(self, records: DataFrame, precedence: Column) -> DataFrame:
        """Return each id's highest-precedence record, with its ``precedence``, if it supersedes the current version."""
        return self._above_entries(
            deduplicate_by_key(
                _add_precedence(records, precedence), ["id"], F.col("precedence")
            )
        )

    def successive_winners(
        self,
        records: DataFrame,
        precedence: Column,
        batch_col: str,
        **flag_conditions: Column,
    ) -> DataFrame:
        """Return the :meth:`winners` of multiple batches, as if each were recorded in ascending ``batch_col`` order.

        Each of the ``flag_conditions`` adds a column that is true for an id's last winner that meets the condition.
        """
        id_window = Window.partitionBy("id")
        preceding_window = id_window.orderBy(
            batch_col, F.desc("precedence")
        ).rowsBetween(Window.unboundedPreceding, -1)
        superseding_df = _filter_superseding_records(
            _add_precedence(records, precedence).withColumn(
                "held", F.max("precedence").over(preceding_window)
            )
        )
        # A ledger entry can only outrank a prefix of an id's winners, so the last ones can be flagged before the lookup.
        flag_columns = {
            name: F.col(batch_col)
            == F.max(F.when(condition, F.col(batch_col))).over(id_window)
            for name, condition in flag_conditions.items()
        }
        return self._above_entries(superseding_df.withColumns(flag_columns))

    def entries_of(self, records: DataFrame) -> DataFrame:
        """Return the current entries for the records' ids, or no rows in the records' schema if there is no ledger yet."""
        return (
            self._table.rows_with(records.select("id"))
            if self._table.exists
            else records.limit(0)
        )

    def record(self, entries_df: DataFrame) -> None:
        """Upsert the entries, replacing all existing entries with the same ids."""
        self._table.create_if_absent(entries_df.schema)
        self._table.merge(
            entries_df.select("id"),
            lambda existing_df: replace_groups(existing_df, entries_df, "id"),
        )

    def _above_entries(self, candidates_df: DataFrame) -> DataFrame:
        materialized_df = self._scratch.materialize(candidates_df)
        if not self._table.parts:
            return materialized_df
        current_precedence_df = (
            self.entries_of(materialized_df)
            .groupBy("id")
            .agg(F.max("precedence").alias("held"))
        )
        return self._scratch.materialize(
            _filter_superseding_records(
                materialized_df.join(current_precedence_df, "id", "left")
            )
        )


def _add_precedence(records: DataFrame, precedence: Column) -> DataFrame:
    return records.filter(F.col("id").isNotNull()).withColumn("precedence", precedence)


def _filter_superseding_records(records: DataFrame) -> DataFrame:
    return records.filter(
        F.col("held").isNull() | (F.col("precedence") > F.col("held"))
    ).drop("held")
