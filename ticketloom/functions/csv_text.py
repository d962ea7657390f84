"""Strict parsing of individual CSV lines.

Spark's CSV reader assumes one column order for all files and silently repairs bad quoting. Column
order varies by branch desk and malformed lines must be quarantined, so lines are read as text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

# The quantifiers are possessive, so a line of any length is matched without backtracking.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_fields = when(~line.contains('"'), split(line, ","))
    return unquoted_fields.when(line.rlike(_VALID_LINE_PATTERN), quoted_fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_header(header: Column, required_columns: Sequence[str]) -> Column:
    """Return a struct of all column `names` and the zero-based `positions` of the required columns.

    The result is null if the header is missing, malformed or does not contain each required column
    exactly once. A leading byte-order mark is ignored.
    """
    names = transform(split_fields(regexp_replace(header, "\\A\ufeff", "")), unquote)
    required = lit(list(required_columns))
    matched = F.filter(names, lambda name: array_contains(required, name))
    positions = transform(
        required, lambda name: (array_position(names, name) - 1).cast("int")
    )
    parsed_header = struct(names.alias("names"), positions.alias("positions"))
    return when(sort_array(matched) == sort_array(required), parsed_header)
