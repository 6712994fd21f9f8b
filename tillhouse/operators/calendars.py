"""Date spans and gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DateSpan(NamedTuple):
    """The first and last UTC date of a table; both are None for an empty table."""

    first: date | None
    last: date | None

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1 if self.first else 0

    @property
    def first_day(self) -> Column:
        return F.lit(self.first).cast("date")

    @property
    def last_day(self) -> Column:
        return F.lit(self.last).cast("date")


def get_date_span(df: DataFrame, time_col: str) -> DateSpan:
    """Return the minimum and maximum dates of a timestamp column."""
    return DateSpan(
        *df.agg(F.min(time_col).cast("date"), F.max(time_col).cast("date")).first()
    )


def fill_missing_dates(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, span: DateSpan
) -> DataFrame:
    """Return one row per key and date in the span, filling missing values with 0.

    ``daily_df`` must have at most one row per key and date, so group size is bounded by the number of dates.
    """
    value_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    values_by_date = F.map_from_entries(
        F.collect_list(F.struct(date_col, F.struct(*value_cols)))
    )
    grouped = daily_df.groupBy(*keys).agg(values_by_date.alias("_seen"))
    daily_entries = F.transform(
        F.sequence(span.first_day, span.last_day),
        lambda day: F.struct(
            day.alias(date_col), F.col("_seen")[day].alias("_amounts")
        ),
    )
    filled_cols = [
        F.zeroifnull(F.col("_amounts")[name]).alias(name) for name in value_cols
    ]
    return grouped.select(*keys, F.inline(daily_entries)).select(
        *keys, date_col, *filled_cols
    )
