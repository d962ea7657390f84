"""Line-level deduplication across documents, using two Bloom filters.

One filter tracks line hashes seen at least once and the other those seen at least twice. Both are
blocked Bloom filters: all bits of a hash fall in one 64-bit word. Because they grow with the corpus,
they are stored as a table of words, built partially by each task and merged in a shuffle. Only the
candidate lines that match the second filter are shuffled as text for exact verification.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_count,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.llm.arrays import run_start_mask
from ticketloom.llm.batches import Batches, Columns, map_batches, rebatch_by_key
from ticketloom.llm.tables import (
    LookupTable,
    broadcast_if_small,
    deduplicate_by_id,
    store,
    with_group_min,
)
from ticketloom.llm.text import ascii_lower
from ticketloom.sources.scratch import release

WHITESPACE = " \t\n\x0b\x0c\r"
BITS_PER_HASH = 4
# At this load factor, the false positive rate for unique lines is about 1 in 1,000.
LINES_PER_WORD = 2


def _split_lines(text: str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _strip_whitespace(line: Column | str) -> Column:
    return btrim(line, lit(WHITESPACE))


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Hash lines of at least `min_length`. For speed, this also lowercases non-ASCII, unlike the key."""
    lines = documents.select(
        "doc_id", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    stripped = block_filter_pushdown(
        lines.withColumn("line", _strip_whitespace("line"))
    )
    eligible_lines = stripped.filter(length("line") >= min_length)
    return eligible_lines.select(
        "doc_id", "line_no", xxhash64(lower("line")).alias("hash")
    )


def _with_bloom_bits(hashes: DataFrame, n_words: int) -> DataFrame:
    """Replace each hash with its `word` index and a `bits` mask with one bit set per sector."""
    sector_bits = 64 // BITS_PER_HASH
    bits = lit(0)
    for sector_start in range(0, 64, sector_bits):
        bit_index = (
            pmod(F.hash("hash", lit(sector_start)), lit(sector_bits)) + sector_start
        )
        bits = bits.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return hashes.withColumns({"word": pmod("hash", lit(n_words)), "bits": bits}).drop(
        "hash"
    )


def _merge_bloom_words(batches: Batches) -> Iterator[Columns]:
    """Merge each batch into one row per word, adding bits set by multiple rows to `twice`."""
    for batch in batches:
        batch = batch.take(np.argsort(batch["word"].to_numpy()))
        word, seen, twice = (
            batch[name].to_numpy().copy() for name in ("word", "once", "twice")
        )
        stride = 1
        while (same_word := word[stride:] == word[:-stride]).any():
            prev_seen = np.where(same_word, seen[:-stride], 0)
            twice[stride:] |= seen[stride:] & prev_seen
            seen[stride:] |= prev_seen
            stride *= 2
        group_starts = np.flatnonzero(run_start_mask(word))
        yield {
            "word": word[group_starts],
            "once": np.bitwise_or.reduceat(seen, group_starts),
            "twice": np.bitwise_or.reduceat(twice, group_starts),
        }


def build_duplicate_bloom_filter(lines: DataFrame) -> DataFrame:
    """Build the seen-twice filter as `(word, twice)` rows, omitting words too sparse to match a hash."""
    schema = "word long, once long, twice long"
    line_masks = lines.select(
        "word", col("bits").alias("once"), lit(0).cast("long").alias("twice")
    )
    partial_filters = map_batches(line_masks, _merge_bloom_words, schema)
    by_word = partial_filters.repartition("word").sortWithinPartitions("word")
    merged = map_batches(
        by_word,
        lambda batches: _merge_bloom_words(rebatch_by_key(batches, "word")),
        schema,
    )
    return merged.filter(bit_count("twice") >= BITS_PER_HASH).select("word", "twice")


def suspected_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return a materialized table of each document's candidate duplicate `line_nos`."""
    hashes = store(_hash_lines(documents, min_length), "line-hashes")
    lines = _with_bloom_bits(hashes, hashes.count() // LINES_PER_WORD + 1)
    bloom_filter = store(build_duplicate_bloom_filter(lines), "twice-seen")
    probed = LookupTable(bloom_filter, ["word"]).joined_to(lines)
    filter_hits = probed.filter(col("twice").bitwiseAND(col("bits")) == col("bits"))
    by_document = filter_hits.groupBy("doc_id").agg(
        collect_list("line_no").alias("line_nos")
    )
    candidates = store(by_document, "suspected-lines")
    release(hashes, bloom_filter)
    return candidates


def _find_duplicate_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return a materialized table of each document's lines whose key occurs in an earlier document."""
    candidates = suspected_lines(documents, min_length)
    with_lines = documents.join(broadcast_if_small(candidates), "doc_id").select(
        "doc_id", "line_nos", _split_lines("text").alias("lines")
    )
    key = ascii_lower(_strip_whitespace(col("lines")[col("line_no")]))
    exploded = with_lines.withColumn("line_no", explode("line_nos"))
    keys = store(
        exploded.select("doc_id", "line_no", key.alias("key")), "suspected-keys"
    )
    duplicates = with_group_min(keys, ["key"], "doc_id", "first").filter(
        col("doc_id") > col("first")
    )
    by_document = duplicates.groupBy("doc_id").agg(
        collect_list("line_no").alias("dropped")
    )
    lines_to_drop = store(by_document, "dropped-lines")
    release(candidates, keys)
    return lines_to_drop


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 10,
    with_counts: bool = False,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove lines from `text` that also occur in a document with a smaller `doc_id`.

    Texts are split on line feeds. Lines are compared after stripping ASCII whitespace and
    lowercasing A-Z; lines shorter than `min_length` characters are always kept. The first document
    containing a line keeps all its occurrences. Other columns pass through. `with_counts` adds
    `n_lines` (before deduplication) and `n_dropped`, replacing any columns with those names. If
    `keep_emptied` is false, documents that lost lines and have only whitespace left are dropped.

    A null text counts as one empty line and is returned empty, as is a text that loses every line.
    Texts are never truncated. Rows are deduplicated by id, keeping the greatest text, and rows with
    a null id are excluded from matching. Empty input produces an empty result.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    lines_to_drop = _find_duplicate_lines(
        documents.select("doc_id", "text").dropna(), min_length
    )
    nested = documents.select("doc_id", struct("*").alias("row"))
    joined = nested.join(broadcast_if_small(lines_to_drop), "doc_id", "left")
    with_lines = block_filter_pushdown(
        joined.select("row", "dropped", _split_lines("row.text").alias("lines"))
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_line_nos, lambda n: col("lines")[n]), "\n"
    )
    result = block_filter_pushdown(
        with_lines.select(
            "row",
            coalesce(deduped_text, "row.text", lit("")).alias("text"),
            size("lines").cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )
    )
    if not keep_emptied:
        result = result.filter(
            (col("n_dropped") == 0) | (_strip_whitespace("text") != "")
        )
    derived_cols = ["text", "n_lines", "n_dropped"] if with_counts else ["text"]
    columns = {name: col("row")[name] for name in documents.columns} | {
        n: col(n) for n in derived_cols
    }
    return result.select([column.alias(name) for name, column in columns.items()])
