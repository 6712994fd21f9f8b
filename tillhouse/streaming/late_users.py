"""Match carts whose user is not in the warehouse to late-arriving user records.

Spark's stream-stream outer join requires a watermark, which would drop out-of-order data. Instead, carts are
buffered in one table, and matches are computed in a second table of run timestamps per user. That table has
at most one row per user and run, so even the walk-in account does not cause skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import USERS
from tillhouse.functions.times import epoch_micros
from tillhouse.operators.joins import lookup, without_keys_in
from tillhouse.schemas import LONG, TIME, nullable_struct
from tillhouse.streaming.micro_batches import MicroBatch, process_available
from tillhouse.warehouse.database import Warehouse

BUFFERED_CARTS = "held_carts"
USER_TIMELINES = "user_timelines"
MATCH_WINDOW = timedelta(days=7)

_BUFFERED_CART_SCHEMA = nullable_struct(cart_id=LONG, user_id=LONG, time=TIME)
# landed_at equals time if a user record arrived then; user_time is the matching arrival for a cart at that time.
_TIMELINE_SCHEMA = nullable_struct(
    user_id=LONG, time=TIME, landed_at=TIME, user_time=TIME
)


def match_late_users(
    carts_df: DataFrame, users_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Process both streams and return each buffered cart with its user's earliest arrival within seven days.

    ``user_time`` and ``wait_seconds`` are null for carts that are still unmatched. Both tables are updated with
    a deduplicated union of existing and incoming rows, so replaying a batch is idempotent.
    """
    buffer_table = warehouse.table(BUFFERED_CARTS)
    timeline_table = warehouse.table(USER_TIMELINES)
    warehouse.target(USERS).create_if_absent(USERS.table_schema)
    buffer_table.create_if_absent(_BUFFERED_CART_SCHEMA)
    timeline_table.create_if_absent(_TIMELINE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        events_df = batch.scratch.materialize(batch.rows.distinct())
        is_cart = F.col("cart_id").isNotNull()
        existing_users_df = warehouse.target(USERS).rows_with(
            events_df.select("user_id")
        )
        unmatched_carts_df = batch.scratch.materialize(
            without_keys_in(events_df.filter(is_cart), existing_users_df, "user_id")
        )
        buffer_table.merge(
            unmatched_carts_df.select("cart_id"),
            lambda existing_df: existing_df.unionByName(unmatched_carts_df).distinct(),
        )

        user_arrivals_df = events_df.filter(~is_cart).withColumn(
            "landed_at", F.col("time")
        )
        timeline_events_df = user_arrivals_df.unionByName(
            unmatched_carts_df, allowMissingColumns=True
        ).drop("cart_id")
        timeline_table.merge(
            timeline_events_df.select("user_id"),
            lambda existing_df: _add_earliest_user_time(
                existing_df.drop("user_time").unionByName(timeline_events_df)
            ),
        )

    arrival_time = F.col("run_timestamp").alias("time")
    cart_events_df = carts_df.select(
        F.col("id").alias("cart_id"), F.col("userid").alias("user_id"), arrival_time
    ).dropna()
    user_events_df = users_df.select(
        F.col("id").alias("user_id"), arrival_time
    ).dropna()
    process_available(
        cart_events_df.unionByName(user_events_df, allowMissingColumns=True),
        warehouse,
        "late_users",
        process_batch,
    )

    wait_seconds = F.greatest(
        (F.col("user_time") - F.col("time")).cast("bigint"), F.lit(0)
    )
    return lookup(
        buffer_table.read(), timeline_table.read(), ["user_id", "time"]
    ).select(
        "cart_id",
        "user_id",
        F.col("time").alias("cart_time"),
        "user_time",
        F.when(F.col("user_time").isNotNull(), wait_seconds).alias("wait_seconds"),
    )


def _add_earliest_user_time(events_df: DataFrame) -> DataFrame:
    window_micros = MATCH_WINDOW // timedelta(microseconds=1)
    window_spec = (
        Window.partitionBy("user_id")
        .orderBy(epoch_micros("time"))
        .rangeBetween(-window_micros, window_micros)
    )
    timelines_df = events_df.groupBy("user_id", "time").agg(
        F.max("landed_at").alias("landed_at")
    )
    return timelines_df.withColumn("user_time", F.min("landed_at").over(window_spec))
