"""Exact arithmetic on monetary amounts stored as doubles.

Summing doubles gives a result that depends on row order, and casting each one to a decimal makes an aggregation more
than three times slower. Amounts are therefore converted to fixed-point *ticks* (units of 0.0001) and summed as
integers. The rare amount that is not a whole number of ticks, or would overflow, is summed separately as a wide
decimal. Floating point is used only for totals that do not fit that decimal (1e19 and above, or more than 18 decimal
places). No amount is dropped.

The functions take column names. The larger expressions are cached, since building one takes hundreds of JVM calls.
"""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_POINT_SCALE = 10_000.0

_MAX_SCALED_AMOUNT = 9e18
_FIXED_POINT_UNIT = Decimal("0.0001")
# One digit below the maximum precision, so that Spark can add two of these without reducing the scale.
_WIDE_DECIMAL_TYPE = "decimal(37,18)"
# The high and low bits of ticks are summed separately, which leaves room in 64 bits for 2**43 rows per group.
_LOW_BITS = 20


@cache
def ticks(amount: str) -> Column:
    """Convert an amount to fixed-point ticks, or return null if the conversion would be lossy."""
    scaled = F.rint(F.col(amount) * FIXED_POINT_SCALE)
    return F.when(
        (scaled / FIXED_POINT_SCALE == F.col(amount))
        & (F.abs(scaled) < _MAX_SCALED_AMOUNT),
        scaled,
    ).cast("long")


@cache
def leftover(amount: str) -> Column:
    """Return the amount if :func:`ticks` cannot represent it, otherwise null."""
    return F.when(ticks(amount).isNull(), F.col(amount))


def total_from_parts(tick_sum: Column, leftover_amount: Column) -> Column:
    """Aggregate per-row leftover amounts and add the already aggregated ``tick_sum``. Return null if both are absent."""
    leftover_decimal = leftover_amount.try_cast(_WIDE_DECIMAL_TYPE)
    exact_sum = (tick_sum * F.lit(_FIXED_POINT_UNIT)).try_cast(
        _WIDE_DECIMAL_TYPE
    ) + F.try_sum(leftover_decimal).try_cast(_WIDE_DECIMAL_TYPE)
    is_lossless = F.bool_and(
        F.when(
            leftover_amount.isNotNull(),
            leftover_decimal.cast("double").eqNullSafe(leftover_amount),
        )
    )
    tick_amount = tick_sum.cast("double") / FIXED_POINT_SCALE
    leftover_sum = F.sum(leftover_amount)
    leftover_only_sum = F.when(tick_sum.isNull(), F.try_sum(leftover_decimal))
    return F.coalesce(
        F.when(is_lossless, F.coalesce(exact_sum, leftover_only_sum).cast("double")),
        tick_amount + leftover_sum,
        tick_amount,
        leftover_sum,
    )


@cache
def total(amount: str) -> Column:
    """Aggregate the non-null amounts into their decimal sum as a double. Return null if there are none."""
    high_sum = F.sum(F.shiftright(ticks(amount), _LOW_BITS))
    low_sum = F.sum(ticks(amount).bitwiseAND(2**_LOW_BITS - 1))
    return total_from_parts(
        high_sum.cast("decimal(20,0)") * 2**_LOW_BITS + low_sum, leftover(amount)
    )


def total_or_zero(amount: str) -> Column:
    """Aggregate like :func:`total`, treating null amounts as 0."""
    return F.coalesce(total(amount), F.lit(0.0))


def sum_sales_and_profit() -> list[Column]:
    """Return aggregate expressions that sum ``sales`` and ``profit``, aliased to the same names."""
    return [total("sales").alias("sales"), total("profit").alias("profit")]


def subtract_amounts(minuend: str, subtrahend: str) -> Column:
    """Subtract two amounts, in ticks where possible to avoid floating-point error. Return null if either is null."""
    tick_difference = F.try_subtract(ticks(minuend), ticks(subtrahend))
    return F.coalesce(
        tick_difference / FIXED_POINT_SCALE, F.col(minuend) - F.col(subtrahend)
    )


def multiply_amount(amount: str, multiplier: str) -> Column:
    """Multiply an amount by an integer column, in ticks where possible to avoid floating-point error."""
    return F.coalesce(
        F.try_multiply(ticks(amount), multiplier) / FIXED_POINT_SCALE,
        F.col(amount) * F.col(multiplier),
    )


def divide_amounts(numerator: str, denominator: str) -> Column:
    """Divide two amounts. Return null if either is null or the denominator is 0.

    Dividing ticks makes equal fractions give equal doubles, which preserves ties for ranking and halves for rounding.
    """
    return F.coalesce(
        F.try_divide(ticks(numerator), ticks(denominator)),
        F.try_divide(numerator, denominator),
    )


def profit_margin() -> Column:
    """Return ``profit`` as a fraction of ``sales``."""
    return divide_amounts("profit", "sales")
