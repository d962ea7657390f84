"""Date format profiling and detection of likely day/month swaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    when,
    year,
)

from ticketloom.functions.dates import detect_date_format, parse_time
from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.functions.months import label_to_index, month_index
from ticketloom.functions.numbers import truncated_number
from ticketloom.operators.cleaning import DEFAULT_RULES, CleaningRules
from ticketloom.schemas import TIME_COLUMNS

DAY_FIRST_LAYOUTS = ("d/M/yyyy H:m", "d/M/yyyy")


def profile_date_formats(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the row count and time range for each date column and format.

    Missing and unparseable values are reported as `missing` and `unreadable`.
    """
    date_strings = raw.select(
        *(rules.text(name).alias(name) for name in TIME_COLUMNS)
    ).unpivot([], list(TIME_COLUMNS), "column_name", "text")
    text = col("text")
    date_format = (
        when(text.isNull(), "missing")
        .when(col("time").isNull(), "unreadable")
        .otherwise(detect_date_format(text, rules.layouts))
    )
    return (
        date_strings.withColumn("time", parse_time(text, rules.layouts))
        .groupBy("column_name", date_format.alias("layout"))
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def ambiguous_date_repair(raw: DataFrame) -> DataFrame:
    """Resolve ambiguous `opened_at` dates, such as 04/03/2025, using cohort month plus period.

    The verdict is `confirmed` if the day-first date falls in the expected month, `swapped` if the
    month-first date does, and `undecided` otherwise. Period 0 is inconclusive because unparseable
    periods also default to 0.
    """
    stripped = raw.filter(col("opened_at").contains("/")).withColumns(
        DEFAULT_RULES.stripped
    )
    parsed = stripped.select(
        "ingest_seq",
        "cohort_month",
        "months_since_onboard",
        parse_time(col("opened_at"), DAY_FIRST_LAYOUTS).alias("read_as"),
    )
    parsed_ts = col("read_as")
    swapped_ts = col("swapped")
    period = col("period")
    day, month = F.day(parsed_ts), F.month(parsed_ts)
    swapped_expr = make_timestamp_ntz(
        year(parsed_ts), day, month, hour(parsed_ts), minute(parsed_ts), lit(0)
    )
    ambiguous = (
        block_filter_pushdown(parsed)
        .filter((day <= 12) & (day != month))
        .withColumns(
            {
                "swapped": swapped_expr,
                "cohort": label_to_index(col("cohort_month")),
                "period": truncated_number(col("months_since_onboard")),
            }
        )
    )
    is_confirmed = (period > 0) & (month_index(parsed_ts) - col("cohort") == period)
    is_swapped = (period > 0) & (month_index(swapped_ts) - col("cohort") == period)
    verdict = (
        when(is_confirmed, "confirmed")
        .when(is_swapped, "swapped")
        .otherwise("undecided")
    )
    return ambiguous.select(
        "ingest_seq",
        "read_as",
        verdict.alias("verdict"),
        when(is_swapped, swapped_ts).otherwise(parsed_ts).alias("repaired_at"),
    )
