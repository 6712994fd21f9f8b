"""Text normalization for comparing inconsistently formatted source values. Stored text is never modified."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def label(text: Column | str) -> Column:
    """Normalize text into a non-null grouping label, falling back to ``UNKNOWN``."""
    return F.coalesce(normalize_text(text), F.lit(UNKNOWN))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits. Returns an empty array for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
