"""Exact ratios, percentages and rounding on integer counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def floor_div(num: Column | str, den: Column | str) -> Column:
    """Exact floor(num / den) of two whole numbers that aren't negative; null when den is 0.

    Whole-number division: dividing decimals would round to a few places first, which
    turns a quotient just below a whole number into that number.
    """
    num, den = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    return F.when(den != 0, F.call_function("div", num, den))


def truncated_percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den truncated toward zero, exact on non-negative counts; null when den is 0."""
    return floor_div(_col(num).cast("long") * F.lit(100), den)


def truncate_to_long(x: Column | str) -> Column:
    """Truncate a double or decimal toward zero to a whole number."""
    return _col(x).cast("long")


def round_ratio_half_even(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """num / den rounded to ``digits`` decimals, halves to even, exactly.

    Uses integer arithmetic on non-negative counts, so a ratio that is exactly
    half-way (such as 1/8 to two digits) goes to the even neighbour without
    binary floating-point error. Null when den is 0.
    """
    scale = 10**digits
    num, den = _col(num).cast("long"), _col(den).cast("long")
    scaled = num * F.lit(scale)
    quotient = floor_div(scaled, den)
    remainder = scaled - quotient * den
    round_up = (remainder * 2 > den) | ((remainder * 2 == den) & (F.pmod(quotient, F.lit(2)) == 1))
    rounded = quotient + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    return F.when(den != 0, rounded.cast("double") / F.lit(float(scale)))
