"""Arithmetic with explicit handling of rounding, division by zero and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, try_divide, when

from millrace.functions.columns import ColumnLike, as_column

# Floating-point sums vary slightly with the order of addition. Monetary totals are compared
# at this many decimal places so that ranks and ties do not depend on partitioning.
MONEY_DECIMAL_PLACES = 4
# A quantile sketch of n values has a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def truncated_div(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Perform exact integer division by a positive constant, rounding down."""
    adjustment = (as_column(dividend) % divisor < 0).cast("long")
    return truncated_div(dividend, divisor) - adjustment


def rounded_ratio(
    part: ColumnLike, whole: ColumnLike, places: int, per: int = 1
) -> Column:
    """Return `per * part / whole` for two counts, rounded half up, or null if `whole` is 0.

    Uses integer arithmetic because a tie such as 1.005 is not exactly representable as a double.
    """
    part, whole = (as_column(count).cast("decimal(20,0)") for count in (part, whole))
    scaled_ratio = truncated_div(
        part * (2 * per * 10**places) + whole, when(whole != 0, whole * 2)
    )
    return scaled_ratio / 10**places


def percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return the count `part` as a percentage of `whole`, rounded to two decimal places."""
    return rounded_ratio(part, whole, places=2, per=100)


def round_half_even(value: Column, places: int) -> Column:
    """Scale, round half to even and scale back, matching how libraries like pandas round doubles."""
    return rint(value * 10**places) / 10**places


def stable_sum(value: ColumnLike) -> Column:
    """Aggregate doubles into a sum that is numerically stable across row orderings.

    The integer parts and the first 20 fractional bits are summed separately, and both sums are
    exact. Only the small residuals accumulate rounding error.
    """
    integer_part = rint(value)
    fraction = as_column(value) - integer_part
    fraction_high = rint(fraction * 2**20) / 2**20
    return F.sum(integer_part) + (
        F.sum(fraction_high) + F.sum(fraction - fraction_high)
    )


def ratio_or_zero(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Return `dividend / divisor`, or 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def money_ratio(dividend: ColumnLike, total: ColumnLike) -> Column:
    """Divide by a monetary total, returning null if the total is 0 within rounding error."""
    return when(F.round(total, MONEY_DECIMAL_PLACES) != 0, try_divide(dividend, total))


def indicator(condition: Column) -> Column:
    """Return 1 if `condition` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def null_to_zero(value: ColumnLike) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))
