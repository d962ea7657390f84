"""Numeric parsing for dirty string columns.

Values are validated by regex before casting: Spark's casts accept strings such as `NaN` and
`3d`, and a failing `try_cast` costs a JVM exception per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    when,
)

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_LONG_DIGITS = 19

_PLAIN_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_INTEGER_PREFIX_PATTERN = r"\A\s*+([+-]?\d++)"
_DECIMAL_PREFIX_PATTERN = r"\A\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"
_FULL_DECIMAL_PATTERN = r"\A([+-]?)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))?\z"


def integer_prefix(text: Column) -> Column:
    """Parse the leading integer of a string. Return 0 if there is none, and null for null.

    `3.7` and `3 mo` both give 3. Out-of-range values are clamped to the 64-bit limits.
    """
    prefix = regexp_extract(text, _INTEGER_PREFIX_PATTERN, 1)
    limit = when(text.rlike(r"\A\s*+-"), _LONG_MIN).otherwise(_LONG_MAX)
    clamped = coalesce(prefix.try_cast("long"), limit)
    fast_path = when(text.rlike(_PLAIN_INTEGER_PATTERN), text.cast("long"))
    return fast_path.when(text.rlike(_INTEGER_PREFIX_PATTERN), clamped).when(
        text.isNotNull(), 0
    )


def decimal_prefix(text: Column) -> Column:
    """Parse the leading decimal of a string. Return 0.0 if there is none, and null for null."""
    number = regexp_extract(text, _DECIMAL_PREFIX_PATTERN, 1).cast("double")
    return when(text.rlike(_DECIMAL_PREFIX_PATTERN), number).when(text.isNotNull(), 0.0)


def parse_strict_decimal(text: Column) -> Column:
    """Cast to double if the entire string is a decimal number; otherwise return null."""
    return when(text.rlike(_DECIMAL_PREFIX_PATTERN + r"\z"), text.cast("double"))


def truncated_number(text: Column) -> Column:
    """Parse the entire string as a decimal truncated toward zero; 0 if invalid or over 64 bits.

    The decimal point is shifted with string operations to avoid floating-point precision loss.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _FULL_DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    width = length(digits) - length(fraction) + shift
    clamped_width = least(greatest(width, lit(0)), lit(_LONG_DIGITS + 1)).cast("int")
    shifted = concat(sign, lit("0"), rpad(digits, clamped_width, "0"))
    integer_text = when(text.rlike(_PLAIN_INTEGER_PATTERN), text).otherwise(shifted)
    return coalesce(integer_text.try_cast("long"), lit(0))
