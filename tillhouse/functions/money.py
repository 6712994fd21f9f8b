"""Deterministic money arithmetic, independent of row order and partitioning."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL_TYPE = "decimal(36,12)"
_SPLIT_BASE = 2**24
# Relative error bound for a double after one multiplication.
_DOUBLE_TOLERANCE = 2.0**-51


def line_revenue() -> Column:
    """Return the revenue of a cart line: quantity times price."""
    return F.col("quantity") * F.col("price")


def money_sum(amount: Column | str) -> Column:
    """Sum a double column into a decimal with scale 12. Overflows only if the sum exceeds 1e24.

    Each amount is split into multiples of 2**24, units, millionths and a residual, which are summed as whole
    numbers. This is as accurate as casting every row to a decimal, and several times faster, because the decimal is
    built only once per group. A residual that is only floating-point error, as in 0.1, is treated as zero.
    """
    amount = (F.col(amount) if isinstance(amount, str) else amount).cast("double")
    high_part = F.rint(amount / _SPLIT_BASE)
    rounded = F.rint(amount)
    millionths = F.rint((amount - rounded) * 1e6)
    residual = amount - rounded - millionths / 1e6
    scaled_residual = F.when(
        F.abs(residual) > F.abs(amount) * _DOUBLE_TOLERANCE, F.rint(residual * 1e18)
    ).otherwise(0.0)
    partial_sums = (
        F.sum(high_part).cast("decimal(17,0)") * F.lit(Decimal(_SPLIT_BASE)),
        F.sum((rounded - high_part * _SPLIT_BASE).cast("bigint")),
        F.sum(millionths.cast("bigint")) * F.lit(Decimal("0.000001")),
        F.sum(scaled_residual) / 1e18,
    )
    return reduce(
        lambda acc, part: (acc + part.cast(MONEY_DECIMAL_TYPE)).cast(
            MONEY_DECIMAL_TYPE
        ),
        partial_sums,
    )


def to_money_decimal(amount_col: str) -> Column:
    """Cast a double column to a decimal that can be added exactly to a :func:`money_sum` result."""
    return F.col(amount_col).cast(MONEY_DECIMAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount half up to cents, returning a decimal."""
    return F.round(amount, 2)


def to_report_amount(amount: Column | str) -> Column:
    """Round a decimal amount half up to cents and cast it to double for reporting."""
    return round_to_cents(amount).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null where ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
