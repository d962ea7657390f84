"""Exact rounding, so that published metrics never depend on floating-point error.

A float sum varies with the order in which partitions finish, and a float quotient can fall on
either side of a tie. Sums therefore use decimals, and quotients are rounded using their remainder.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, rint, signum, try_divide, when


class RoundingMode(Enum):
    """Tie-breaking rule for values exactly halfway between two rounded results."""

    TO_EVEN = "to even"
    AWAY_FROM_ZERO = "away from zero"


def round_decimal(value: Column, mode: RoundingMode, places: int = 1) -> Column:
    """Round a number based on its decimal string representation."""
    round_func = bround if mode is RoundingMode.TO_EVEN else F.round
    return round_func(value, places)


def rounded_ratio(
    numerator: Column, denominator: Column, mode: RoundingMode, places: int = 1
) -> Column:
    """Divide an integer or decimal by a count with exact rounding; null if the count is 0."""
    scale = 10**places
    biased = F.abs(numerator) * (2 * scale) + denominator
    divisor = when(denominator > 0, denominator * 2)
    units = call_function("div", biased, divisor)
    if mode is RoundingMode.TO_EVEN:
        tie_rounded_to_odd = biased % (divisor * 2) == divisor
        units = units - tie_rounded_to_odd.cast("long")
    return units * signum(numerator).cast("long") / float(scale)


def rounded_percent(part: Column, total: Column, mode: RoundingMode) -> Column:
    """Return `part` as a percentage of `total`, rounded to one decimal; null if `total` is 0."""
    return rounded_ratio(part * 100, total, mode)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`; null if `total` is 0."""
    return try_divide(part * 100.0, total)


def to_hundredths(value: Column) -> Column:
    """Scale a value with at most two decimals to an integer for exact, overflow-free sums."""
    return rint(value * 100).cast("long").cast("decimal(18, 0)")


def high_precision_ratio(part: Column, total: Column) -> Column:
    """Return a count's share of `total` to 24 decimals, enough to rank shares of up to 10^12."""
    return (part.cast("decimal(14, 0)") / total.cast("decimal(23, 0)")).cast(
        "decimal(25, 24)"
    )
