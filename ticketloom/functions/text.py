"""String helpers for whitespace, letter case and null markers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    length,
    lit,
    octet_length,
    substring,
    translate,
    trim,
    upper,
    when,
)

# The characters with the Unicode property White_Space, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Case-sensitive strings treated as null. The reports apply the full list to every column;
# the stored table applies the shorter list to the resolution date only.
NULL_MARKERS = ("", "NULL", "null", "N/A", "n/a", "NA", "na", "None", "TBD")
DATE_NULL_MARKERS = ("", "NULL", "null", "N/A", "n/a")

_ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces.

    `btrim` scans its whole character list for every value, so it is skipped in the common case
    of a string that starts and ends with visible ASCII.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def null_if_missing(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values listed in `markers` with null."""
    return when(~array_contains(lit(list(markers)), text), text)


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def is_missing_date(text: Column) -> Column:
    """Check whether a string is null or, after trimming spaces, in `DATE_NULL_MARKERS`."""
    return text.isNull() | trim(text).isin(*DATE_NULL_MARKERS)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, _ASCII_LETTERS, _ASCII_LETTERS.upper())
    return when(is_ascii, upper(text)).otherwise(translated)
