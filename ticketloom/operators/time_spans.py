"""Date-range predicates that restrict a scan to the dates a DataFrame covers.

Spark pushes date filters down to Parquet, which then skips whole pages, but it does not push down
TIMESTAMP_NTZ filters. Rows that cover a time interval therefore also store `DATE_RANGE_FIELDS`.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date

from ticketloom.schemas import DATE

DATE_RANGE_FIELDS = {"first_day": DATE, "last_day": DATE}
# Above this limit, the closest spans are merged, at the cost of scanning a few extra days.
MAX_SPANS = 32


def with_date_range(
    df: DataFrame, start_col: str, end_col: str, margin_seconds: int = 0
) -> DataFrame:
    """Add `DATE_RANGE_FIELDS` for `start_col` to `end_col`, padded by a margin at both ends."""
    margin = lit(timedelta(seconds=margin_seconds))
    bounds = col(start_col) - margin, col(end_col) + margin
    return df.withColumns(
        {name: bound.cast("date") for name, bound in zip(DATE_RANGE_FIELDS, bounds)}
    )


def build_date_overlap_predicate(df: DataFrame) -> Column:
    """Build a predicate on `DATE_RANGE_FIELDS` that matches all rows overlapping a row of `df`."""
    date_ranges = df.groupBy(unix_date("first_day")).agg(unix_date(F.max("last_day")))
    spans: list[tuple[int, int]] = []
    for start, end in sorted(date_ranges.collect()):
        if spans and start <= spans[-1][1] + 1:
            start, previous_end = spans.pop()
            end = max(end, previous_end)
        spans.append((start, end))
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_indices = sorted({0, *widest_gaps[: MAX_SPANS - 1], len(spans)})
    predicates = [
        f"last_day >= date_from_unix_date({spans[start_idx][0]})"
        f" AND first_day <= date_from_unix_date({spans[end_idx - 1][1]})"
        for start_idx, end_idx in pairwise(split_indices)
    ]
    return expr(" OR ".join(predicates) or "false")
