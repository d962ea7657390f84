"""Hot key detection for handling data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching keys with more than `hot_rows` rows, or None if there are none.

    Runs one counting pass. Only the `MAX_HOT_KEYS` most frequent keys are included. Any other key
    is processed without skew handling, but can hold at most 1 / `MAX_HOT_KEYS` of the rows.
    """
    key_hash = xxhash64(*keys)
    key_counts = (
        df.groupBy(key_hash.alias("key")).count().filter(col("count") > hot_rows)
    )
    hot_keys = key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    return key_hash.isin([row["key"] for row in hot_keys]) if hot_keys else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` by key into `(non_hot, hot)` rows; `hot` is None if there are no hot keys."""
    is_hot = build_hot_key_predicate(df, keys, hot_rows)
    return (df, None) if is_hot is None else (df.filter(~is_hot), df.filter(is_hot))
