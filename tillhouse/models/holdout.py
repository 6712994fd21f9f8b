"""Time-based train/test splits of cart lines, for evaluating models on unseen dates."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import EPOCH, timestamp_ntz_lit
from tillhouse.operators.calendars import get_date_span

HORIZON = timedelta(days=30)


class TimeSplit(NamedTuple):
    """Cart lines split into history (before the cutoff date) and holdout (on or after it)."""

    history: DataFrame
    held_out: DataFrame
    first_held_out: date


def split_at(lines: DataFrame, cutoff_date: date) -> TimeSplit:
    """Split at midnight UTC on the cutoff date, using filters that support predicate pushdown."""
    is_held_out = F.col("load_timestamp") >= timestamp_ntz_lit(
        datetime.combine(cutoff_date, time.min)
    )
    return TimeSplit(lines.filter(~is_held_out), lines.filter(is_held_out), cutoff_date)


def hold_out_latest(lines: DataFrame) -> TimeSplit:
    """Hold out the last 30 days, including the date of the latest line."""
    last_date = get_date_span(lines, "load_timestamp").last or EPOCH.date()
    return split_at(lines, last_date + timedelta(days=1) - HORIZON)
