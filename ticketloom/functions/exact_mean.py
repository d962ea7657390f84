"""The mean of arbitrary doubles, rounded to one decimal as if all arithmetic were exact.

No decimal type covers the range of doubles, but each double has few significant digits. Values are
therefore summed per `magnitude_band` as integer multiples of that band's unit. A group's band sums
(at most 35) are then combined like the limbs of a big integer. The unit of band 0 is 0.01.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    call_function,
    coalesce,
    concat_ws,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    map_keys,
    map_values,
    pmod,
    sequence,
    signum,
    struct,
    try_add,
    try_divide,
    try_element_at,
    try_multiply,
    when,
)

from ticketloom.functions.evaluation import built_once

BAND_DIGITS = 19

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
_BAND_BASE = f"{10**BAND_DIGITS}BD"


def _has_at_most_two_decimals(col_name: str) -> str:
    """Build a SQL check for at most two decimals, the common case that needs no string cast."""
    return f"(abs({col_name}) < 1e12 AND rint({col_name} * 100) / 100 = {col_name})"


def _band_expr(col_name: str) -> str:
    """Build SQL for a band whose unit divides a finite value (at most 18 digits as a string)."""
    exponent = f"coalesce(log10(least(abs({col_name}), 1e308)), 0)"
    band = f"cast(floor(({exponent} + 2 - 18) / {BAND_DIGITS}) AS int)"
    return f"if(NOT {_has_at_most_two_decimals(col_name)}, {band}, 0)"


def magnitude_band(col_name: str) -> Column:
    """Return the `band` grouping key for aggregating a double column with `band_sum`."""
    return expr(_band_expr(col_name)).alias("band")


def band_sum(col_name: str) -> Column:
    """Aggregate one band into a count and a sum, split between its own unit and the next band's."""
    text = f"cast({col_name} AS string)"
    exponent = (
        f"if(contains({text}, 'E'), cast(substring_index({text}, 'E', -1) AS int), 0)"
    )
    shift = f"cast({exponent} + 2 - {BAND_DIGITS} * {_band_expr(col_name)} AS string)"
    units = f"cast(concat(substring_index({text}, 'E', 1), 'E', {shift}) AS {_INTEGER_DECIMAL_TYPE})"
    is_finite = f"abs({col_name}) < double('inf')"

    def sum_finite(fast_path: str, fallback: str) -> Column:
        cases = f"WHEN {_has_at_most_two_decimals(col_name)} THEN {fast_path} WHEN {is_finite} THEN {fallback}"
        return expr(f"sum(cast(CASE {cases} END AS {_INTEGER_DECIMAL_TYPE}))")

    return struct(
        F.count(col_name).alias("count"),
        sum_finite(f"bigint(rint({col_name} * 100))", f"{units} % {_BAND_BASE}").alias(
            "low"
        ),
        sum_finite("null", f"{units} div {_BAND_BASE}").alias("high"),
        expr(f"sum(if({is_finite}, null, {col_name}))").alias("infinite"),
    )


@built_once
def rounded_mean(sums: str) -> Column:
    """Compute the mean from a `magnitude_band` to `band_sum` map, rounding ties away from zero."""
    base = expr(_BAND_BASE)
    zero = lit(0).cast(_INTEGER_DECIMAL_TYPE)
    bands = map_keys(sums)
    partials = map_values(sums)
    count = aggregate(partials["count"], lit(0).cast("long"), lambda acc, x: acc + x)

    def get_limb(band: Column) -> Column:
        low = try_element_at(sums, band)["low"]
        prev_high = try_element_at(sums, band - 1)["high"]
        return coalesce(low, zero) + coalesce(prev_high, zero)

    def propagate_carry(acc: Column, band: Column) -> Column:
        total = acc["carry"] + get_limb(band)
        remainder = pmod(total, base)
        carry = call_function("div", total - remainder, base).cast(
            _INTEGER_DECIMAL_TYPE
        )
        return struct(
            carry.alias("carry"), (acc["has_rest"] | (remainder != 0)).alias("has_rest")
        )

    def append_limb(acc: Column, band: Column) -> Column:
        """Append a limb. Past 38 digits, only count dropped ones: they exceed double precision."""
        digits = try_add(try_multiply(acc["digits"], base), get_limb(band))
        num_dropped = when(digits.isNull(), acc["left_out"] + BAND_DIGITS)
        truncated = struct(acc["digits"].alias("digits"), num_dropped.alias("left_out"))
        extended = struct(digits.alias("digits"), acc["left_out"].alias("left_out"))
        return when(digits.isNull(), truncated).otherwise(extended)

    def compute_overflow_mean(integer_part: Column) -> Column:
        text = integer_part["digits"].cast("string")
        leading = left(text, lit(32))
        exponent = integer_part["left_out"] + length(text) - length(leading) - 2
        return concat_ws(
            "E", leading.cast(_INTEGER_DECIMAL_TYPE) / count, exponent
        ).cast("double")

    def finalize_mean(integer_part: Column, fraction: Column) -> Column:
        floor = when(
            integer_part["left_out"] == 0,
            try_add(integer_part["digits"], fraction["carry"]),
        )
        hundredths = F.abs(floor) - ((floor < 0) & fraction["has_rest"]).cast("int")
        biased = try_add(hundredths, count * 5)
        abs_mean = try_divide(biased - biased % (count * 10), count * 100)
        return coalesce(
            (abs_mean * signum(floor).cast("int")).cast("double"),
            compute_overflow_mean(integer_part),
        )

    def add_integer_part(fraction: Column) -> Column:
        integer_bands = sequence(greatest(array_max(bands) + 1, lit(0)), lit(0))
        initial = struct(zero.alias("digits"), lit(0).alias("left_out"))
        return aggregate(
            integer_bands,
            initial,
            append_limb,
            lambda acc: finalize_mean(acc, fraction),
        )

    fraction_bands = sequence(least(array_min(bands), lit(-1)), lit(-1))
    initial_fraction = struct(zero.alias("carry"), lit(False).alias("has_rest"))
    finite_mean = aggregate(
        fraction_bands, initial_fraction, propagate_carry, add_integer_part
    )
    return when(count > 0, coalesce(array_max(partials["infinite"]), finite_mean))
