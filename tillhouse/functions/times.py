"""UTC date and time helpers that do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_BETWEEN_RUNS = 6
RUNS_PER_DAY = 24 // HOURS_BETWEEN_RUNS
EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time truncated to seconds. It is timezone-naive, like all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_lit(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal."""
    return (timestamp - timestamp_ntz_lit(EPOCH)).cast("decimal(18,6)")


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return (epoch_seconds(F.col(timestamp_col)) * MICROS_PER_SECOND).cast("bigint")


def from_micros(count: int) -> datetime:
    """Convert epoch microseconds to a naive UTC datetime. Inverse of :func:`epoch_micros`."""
    return EPOCH + timedelta(microseconds=count)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(
        timestamp
    )


def parse_utc(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Returns null for invalid input."""
    text_with_offset = F.when(text.rlike(r"(Z|[+-]\d\d:?\d\d)$"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return to_utc_ntz(text_with_offset.try_cast("timestamp_ltz"))


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_utc_date(timestamp_col), "month")


def format_month(month: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2025-03``."""
    return F.date_format(month, "yyyy-MM")


def slot_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its six-hour slot: 00:00, 06:00, 12:00 or 18:00."""
    hour = F.hour(timestamp_col)
    return to_utc_date(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=hour - hour % HOURS_BETWEEN_RUNS
    )
