"""Join helpers that handle large or skewed inputs with broadcasting, salting and Bloom filters."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ticketloom.operators.hot_keys import HOT_KEY_ROWS, build_hot_key_predicate

# Maximum Bloom filter size in 64-bit words, regardless of input size.
FILTER_WORDS = 2**22
# Maximum number of bits set per key, all within a single word.
BLOOM_FILTER_NUM_HASHES = 4


class Lookup:
    """A lookup table with few rows per key, for joining to DataFrames that may have hot keys.

    The table is scanned up front to estimate its size, so it should be materialized or cheap to
    compute. Small tables are broadcast. Larger ones use a shuffle join in which hot keys are
    salted, and their lookup rows replicated, to distribute them across all tasks.
    """

    broadcast_bytes = 64 * 2**20
    hot_rows = HOT_KEY_ROWS

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        row_bytes = octet_length(struct("*").cast("string")) + 16 * len(table.columns)
        self.table = table
        self.keys = list(keys)
        self.bytes = table.agg(F.sum(row_bytes)).first()[0] or 0

    def joined_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table on the join keys, using an inner or left join."""
        if self.bytes <= self.broadcast_bytes:
            return df.join(broadcast(self.table), self.keys, how)
        is_hot = (
            None
            if df.isStreaming
            else build_hot_key_predicate(df, self.keys, self.hot_rows)
        )
        if is_hot is None:
            return df.join(self.table, self.keys, how)
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = when(is_hot, 4 * n_partitions).otherwise(1)
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        salted = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def matched(self, df: DataFrame) -> DataFrame:
        """Left semi join `df` to the lookup table, shuffling few unmatched rows."""
        if self.bytes <= self.broadcast_bytes:
            return self._filtered(df, broadcast(self.table), "left_semi")
        candidates = prefilter_by_keys(df, self.table, self.keys)
        return self._filtered(candidates, self.table, "left_semi")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Left anti join `df` to the lookup table, shuffling few unmatched rows."""
        if self.bytes <= self.broadcast_bytes:
            return self._filtered(df, broadcast(self.table), "left_anti")
        candidates, non_matches = split_by_keys(df, self.table, self.keys)
        return non_matches.union(self._filtered(candidates, self.table, "left_anti"))

    def _filtered(self, df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        return df.join(table, self.keys, how).select(*df.columns)


def combine_by_key(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge tables that have at most one row per `by` key and disjoint non-key columns."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    aggregates = [F.max(name).alias(name) for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(*aggregates)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Keep rows whose keys may occur in `keys_df`, including null keys, without shuffling `df`.

    The keys are broadcast as a Bloom filter whose number of hashes depends on the key count. That
    count is estimated unless `n_keys` gives an upper bound. If the keys would saturate the filter,
    it is skipped and all rows pass. There are no false negatives, but false positives are possible,
    so the caller must still match on the actual keys.
    """
    return split_by_keys(df, keys_df, keys, n_keys)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate matches (see `prefilter_by_keys`) and definite non-matches."""
    key_hash = xxhash64(*keys)
    if n_keys is None:
        n_keys = keys_df.agg(approx_count_distinct(key_hash)).first()[0]
    n_hashes = min(
        BLOOM_FILTER_NUM_HASHES, int(math.log(2) * 64 * FILTER_WORDS / max(n_keys, 1))
    )
    if not n_hashes:
        return df, df.limit(0)
    word_index = pmod(shiftright(key_hash, 6 * BLOOM_FILTER_NUM_HASHES), FILTER_WORDS)
    offsets = (
        pmod(shiftright(key_hash, 6 * i), 64).cast("int") for i in range(n_hashes)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    bloom_df = broadcast(bloom_df)
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )
