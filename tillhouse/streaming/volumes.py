"""Monitor landing volumes, so that low-volume or low-quality runs are visible before they are loaded."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.times import slot_start
from tillhouse.operators.completeness import is_complete
from tillhouse.streaming.totals import maintain_totals
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.ledger import LEDGER_COLUMNS
from tillhouse.warehouse.table import Table

LANDING_VOLUMES = "landing_volumes"


def maintain_landing_volumes(
    streams: Mapping[Entity, DataFrame], warehouse: Warehouse
) -> Table:
    """Maintain the records and incomplete_records counts per entity and six-hour window of landing time.

    A ledger tracks every record number, so duplicate deliveries count once and late data is never dropped.
    """
    for entity, records_df in streams.items():
        arrivals_df = records_df.select(
            F.col("record_no").alias("id"),
            slot_start("run_timestamp").alias("window_start"),
            (~is_complete(entity)).cast("bigint").alias("incomplete_records"),
        )
        group_keys = ["window_start", "data_type"]
        stream_name = f"volumes_of_{entity.name}"
        compute_contributions = partial(_compute_volume_contributions, entity)
        maintain_totals(
            arrivals_df,
            warehouse,
            LANDING_VOLUMES,
            group_keys,
            F.lit(0),
            compute_contributions,
            count="records",
            stream=stream_name,
        )
    return warehouse.table(LANDING_VOLUMES)


def _compute_volume_contributions(entity: Entity, unseen: DataFrame) -> DataFrame:
    data_type = F.lit(entity.name).alias("data_type")
    record_count = F.lit(1).cast("bigint").alias("records")
    return unseen.select(
        *LEDGER_COLUMNS, data_type, "window_start", record_count, "incomplete_records"
    )
