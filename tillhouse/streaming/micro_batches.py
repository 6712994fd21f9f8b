"""Process a stream's available input in micro-batches, stopping once it has caught up."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.storage.scratch import ScratchSpace, job_scratch
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.table import Notes, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the scratch space scoped to it.

    On restart, Spark replays the unfinished batch with the same batch id. Non-idempotent writes commit the
    batch's :attr:`receipt` to the table as a commit marker, and are skipped if that marker is already present.
    """

    stream: str
    number: int
    rows: DataFrame
    scratch: ScratchSpace

    @property
    def receipt(self) -> Notes:
        return {self._receipt_name: self.number}

    def is_applied_to(self, table: Table) -> bool:
        return table.notes.get(self._receipt_name, -1) >= self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        table.create_if_absent(df.schema)
        if not self.is_applied_to(table):
            table.append(df, self.receipt)

    @property
    def _receipt_name(self) -> str:
        return f"last_batch_of_{self.stream}"


def process_available(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[MicroBatch], None],
) -> None:
    """Process all available input since the last checkpoint of ``stream_name``, then stop.

    The checkpoint is stored in the warehouse folder, since it is only valid together with the tables there.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job_scratch(warehouse.spark) as scratch:
            process_batch(MicroBatch(stream_name, batch_id, batch_df, scratch))

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=str(warehouse.folder / f"_streams/{stream_name}")
    ).awaitTermination()
