"""Shared DataFrame helpers for corpus operators. None needs all rows of a key in one task."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ticketloom.operators import joins
from ticketloom.operators.dedup import keep_first
from ticketloom.session import get_unset_defaults, temporary_settings
from ticketloom.sources.scratch import materialize

STEP_SETTINGS = {
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each write task buffers one row group in memory.
    "parquet.block.size": str(16 * 2**20),
}


class LookupTable(joins.Lookup):
    """A lookup table whose broadcast threshold leaves executor memory for text batches."""

    broadcast_bytes = 16 * 2**20


def step_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the `STEP_SETTINGS` that have not been explicitly configured."""
    return temporary_settings(spark, get_unset_defaults(spark, STEP_SETTINGS))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a scratch table on shared storage and clean up its shuffle files."""
    with step_settings(df.sparkSession):
        return materialize(df, purpose)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized or cheap-to-compute DataFrame fits the broadcast threshold."""
    return LookupTable(df, ()).bytes <= LookupTable.broadcast_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_broadcastable(df)`. Intended for joins without skewed keys."""
    return broadcast(df) if is_broadcastable(df) else df


def salt(df: DataFrame, *columns: Column | str) -> Column:
    """Hash `columns` into a salt that spreads a key's rows across all shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*columns), lit(num_partitions))


def with_group_min(
    df: DataFrame, keys: Sequence[str], value_col: str, min_col: str
) -> DataFrame:
    """Add the per-key minimum of `value_col` to a materialized DataFrame as `min_col`.

    Both the aggregation and the join are salted, so the only task that sees an entire key
    receives one row per salt. Rows with a null key are dropped.
    """
    salted = df.withColumn("_salt", salt(df, value_col))
    salt_mins = salted.groupBy(*keys, "_salt").agg(F.min(value_col).alias(min_col))
    group_mins = salt_mins.withColumn(
        min_col, F.min(min_col).over(Window.partitionBy(*keys))
    )
    return salted.join(group_mins, [*keys, "_salt"]).drop("_salt")


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Keep the row with the greatest `content_col` for each ID, plus all rows with a null ID.

    IDs are checked first, so full rows are only shuffled if there are duplicates.
    """
    id_counts = df.select(id_col).dropna().groupBy(id_col).count()
    if id_counts.filter(col("count") > 1).isEmpty():
        return df
    wrapped = df.filter(col(id_col).isNotNull()).select(struct("*").alias("row"))
    order = [desc(f"row.{content_col}"), desc(col("row").cast("string"))]
    deduplicated = keep_first(wrapped, [f"row.{id_col}"], order).select("row.*")
    return store(deduplicated.union(df.filter(col(id_col).isNull())), "distinct-rows")


def exclude_doc_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` on `doc_id` against `rejected`, which should be cheap to compute."""
    ids = broadcast_if_small(rejected.select("doc_id")).alias("rejected")
    return documents.alias("kept").join(
        ids, expr("kept.doc_id = rejected.doc_id"), "left_anti"
    )
