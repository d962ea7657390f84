"""Key-based deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from ticketloom.functions.evaluation import isolate_codegen
from ticketloom.functions.text import is_blank
from ticketloom.operators.joins import split_by_keys
from ticketloom.sources.scratch import materialize

# Hash collisions only cause false duplicate candidates: about 1% of keys at ten billion keys.
KEY_HASH_BITS = 40


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null, empty or only spaces."""
    return df.filter(~is_blank(col(key)))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys compare as equal.

    Spark applies the rank filter before and after the shuffle, so each input partition shuffles
    one row per key regardless of the duplicate count. Unused columns are pruned at the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_arrival", row_number)
        .filter(col("_arrival") == 1)
        .drop("_arrival")
    )


def _with_key_hash(df: DataFrame, key: Column) -> DataFrame:
    key_hash = shiftrightunsigned(xxhash64(key), 64 - KEY_HASH_BITS)
    return df.withColumn("_key_hash", isolate_codegen(key_hash))


def find_duplicate_key_hashes(df: DataFrame, key: Column) -> DataFrame:
    """Return a materialized table of the `key` hashes that occur more than once."""
    counts = _with_key_hash(df, key).groupBy("_key_hash").count()
    return materialize(counts.filter(col("count") > 1).drop("count"), "repeated-keys")


def split_duplicate_candidates(
    df: DataFrame, key: Column, dup_hashes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into duplicate candidates and rows whose `key` is guaranteed to be unique.

    Only key hashes are shuffled, so when most keys are unique, most rows can bypass `keep_first`.
    `df` is scanned three times and should come directly from a materialized table. Pass an existing
    `find_duplicate_key_hashes` result as `dup_hashes` to skip one scan and the shuffle.
    """
    if dup_hashes is None:
        dup_hashes = find_duplicate_key_hashes(df, key)
    hashed = _with_key_hash(df, key)
    candidates, unique = split_by_keys(
        hashed, dup_hashes, ["_key_hash"], dup_hashes.count()
    )
    return candidates.drop("_key_hash"), unique.drop("_key_hash")
