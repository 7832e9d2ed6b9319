"""Deterministic arithmetic that does not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

MONEY = "decimal(20,2)"

# An order's score is a mean of integers, such as 11/3. Summing these as doubles makes the last bit depend on row
# order, which is enough to push a seller across a benchmark they are tied with. Fixed-point scaling makes them
# integers again: 720,720 is divisible by every review count up to 16, and the power of two keeps the error for any
# other count below 1e-12.
_SCORE_SCALE = float(720_720 * 2**20)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Sum an amount as an exact decimal; null if there are no values."""
    return F.sum(amount).cast(MONEY)


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or total with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; null if the denominator is zero or either operand is null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals, half away from zero, even if floating-point error puts the value just under a half."""
    return F.round(value.cast("decimal(38,10)"), 2).cast("double")


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio as a percentage (0 to 100), rounded to two decimals."""
    return round_two_decimals(safe_divide(numerator, denominator) * 100)


def score_to_fixed_point(score: Column | str) -> Column:
    """Convert a mean review score to a fixed-point value that can be summed exactly."""
    return rint(_to_column(score) * _SCORE_SCALE)


def mean_score(fixed_point_sum: Column | str, count: Column | str) -> Column:
    """Return the mean of ``count`` scores from their fixed-point sum."""
    return safe_divide(fixed_point_sum, _to_column(count) * _SCORE_SCALE)


def clip(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clip a value to the range [``lower``, ``upper``], preserving nulls."""
    value = _to_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
