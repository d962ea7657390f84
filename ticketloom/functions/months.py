"""Calendar months as `yyyy-MM` labels for display and as consecutive integers for arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, make_date, substring, when

_MONTH_LABEL_PATTERN = r"\A\d{4}-(?:0[1-9]|1[0-2])\z"


def month_label(timestamp: Column) -> Column:
    """Format a date or `timestamp_ntz` as `yyyy-MM`."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def month_index(timestamp: Column) -> Column:
    """Convert a date or `timestamp_ntz` to the number of months since January of year 0."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def is_month_label(text: Column) -> Column:
    """Check whether a string is four digits, a dash and a month from 01 to 12; false for null."""
    return text.isNotNull() & text.rlike(_MONTH_LABEL_PATTERN)


def label_to_index(text: Column) -> Column:
    """Convert a `yyyy-MM` label to a month index; null for invalid labels and for year 0."""
    year = substring(text, 1, 4)
    month = substring(text, 6, 2)
    index = year.cast("int") * 12 + month.cast("int") - 1
    return when(is_month_label(text) & (year != "0000"), index)


def index_to_label(index: Column) -> Column:
    """Convert a month index to a `yyyy-MM` label."""
    return month_label(make_date(floor(index / 12), index % 12 + 1, lit(1)))
