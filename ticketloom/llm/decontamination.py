"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

1. Weight each shingle by inverse item frequency, and pack its hash and weight into a 64-bit code.
2. Prune document regions that contain too few benchmark shingles to match an item. This filter has
   no false negatives and avoids fingerprinting every text at every item length.
3. In the remaining regions, use running sums to compute the SimHash of every item-length window.
4. Fingerprints within the radius differ in at most `radius // blocks` bits of some block. Items are
   indexed under all such variants of each block, so equi-joins find every candidate (Norouzi,
   Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
5. Verify each candidate by the weighted Jaccard similarity of the two shingle sets.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.llm.tables import (
    LookupTable,
    broadcast_if_small,
    deduplicate_by_id,
    store,
    exclude_doc_ids,
)
from ticketloom.llm.text import extract_normalized_words
from ticketloom.sources.scratch import release

SIMHASH_BITS = 64
MAX_WEIGHT = 8

_REGION_KEYS = ["doc_id", "length", "first"]


def _weight(code: Column) -> Column:
    return code.bitwiseAND(MAX_WEIGHT - 1) + 1


def _total_weight(codes: Column | str) -> Column:
    return aggregate(
        codes, lit(0).cast("long"), lambda total, code: total + _weight(code)
    )


def _simhash_feature(code: Column) -> Column:
    """Build the `(bits, weight)` struct for `_bit_contribution_expr`. A null code has weight 0."""
    weight = coalesce(_weight(code), lit(0))
    return struct(xxhash64(code).alias("bits"), weight.alias("weight"))


def _bit_contribution_expr(feature_col: str, bit: int) -> str:
    return f"(((shiftright({feature_col}.bits, {bit}) & 1) * 2 - 1) * {feature_col}.weight)"


def _simhash_fingerprint(bit_sums_col: str) -> Column:
    """Pack an array of `SIMHASH_BITS` sums into a long, setting a bit for each positive sum."""
    return aggregate(
        bit_sums_col,
        lit(0).cast("long"),
        lambda acc, bit_sum: shiftleft(acc, 1).bitwiseOR((bit_sum > 0).cast("long")),
    )


def _long_array_literal(values: list[int]) -> Column:
    """Build an array literal from unsigned 64-bit values, reinterpreted as signed longs."""
    signed = (f"{(value + 2**63) % 2**64 - 2**63}L" for value in values)
    return expr(f"array({', '.join(signed)})")


def hamming_join(
    probes: DataFrame, indexed: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join materialized `probes` to `indexed` rows of equal `length` within the Hamming radius.

    Compares `fingerprint` with `item_fingerprint` and adds a `distance` column. A pair appears once
    per matching block.
    """
    probe_blocks, index_blocks = [], []
    for block, (low, high) in enumerate(
        pairwise(SIMHASH_BITS * n // blocks for n in range(blocks + 1))
    ):
        bits = [1 << bit for bit in range(low, high)]
        flips = [
            sum(combo)
            for n in range(radius // blocks + 1)
            for combo in combinations(bits, n)
        ]
        block_cols = lit(block).alias("block"), _long_array_literal([sum(bits)])[
            0
        ].alias("mask")
        probe_blocks.append(struct(*block_cols))
        index_blocks.append(
            struct(*block_cols, _long_array_literal(flips).alias("flips"))
        )
    index = (
        indexed.select("*", inline(array(index_blocks)))
        .withColumn("flip", explode("flips"))
        .select(
            *indexed.columns,
            "block",
            expr("(item_fingerprint ^ flip) & mask").alias("key"),
        )
    )
    exploded_probes = probes.select("*", inline(array(probe_blocks)))
    return (
        LookupTable(index, ["length", "block", "key"])
        .joined_to(exploded_probes.withColumn("key", expr("fingerprint & mask")))
        .withColumn("distance", expr("bit_count(fingerprint ^ item_fingerprint)"))
        .filter(col("distance") <= radius)
        .drop("block", "mask", "key")
    )


@dataclass(frozen=True)
class ContaminationSearch:
    """Matches documents to benchmark items by the similarity of their `width`-word shingles.

    An exact copy has Hamming distance 0 and is always found. A window with similarity exactly 0.8
    has an expected distance of 10 and falls within the default radius more than 99% of the time.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6

    @property
    def _shingle_words(self) -> Column:
        """Number of words per shingle for an item of `length` words."""
        return least("length", lit(self.width))

    @property
    def _window_shingles(self) -> Column:
        return col("length") - self._shingle_words + 1

    def _shingled(self, df: DataFrame, *keys: str) -> DataFrame:
        """Explode `words` into offsets (`place`) and `shingle` hashes with weight bits zeroed."""
        last_offset = F.size("words") - self._shingle_words
        words = (
            when(col("length") > n, get("words", col("place") + n))
            for n in range(self.width)
        )
        shingle = xxhash64(*words).bitwiseAND(-MAX_WEIGHT)
        offsets = explode(when(last_offset >= 0, sequence(lit(0), last_offset)))
        return df.withColumn("place", offsets).select(
            *keys, "place", shingle.alias("shingle")
        )

    def _codes(self, items: DataFrame) -> DataFrame:
        """Compute each benchmark shingle's `code`, weighted by inverse item frequency."""
        item_counts = (
            self._shingled(items, "item").groupBy("shingle").agg(count_distinct("item"))
        )
        idf = 1 - log("holders") / log(lit(items.count() + 2))
        code = col("shingle") + (ceil(MAX_WEIGHT * idf) - 1)
        return item_counts.toDF("shingle", "holders").select(
            "shingle", code.alias("code")
        )

    def _profiles(self, items: DataFrame, codes: LookupTable) -> DataFrame:
        """Compute each item's distinct `item_codes` and its `item_fingerprint`."""
        encoded = codes.joined_to(self._shingled(items, "item", "item_id", "length"))
        bit_sums = ", ".join(
            f"sum({_bit_contribution_expr('ballot', bit)})"
            for bit in range(SIMHASH_BITS)
        )
        return (
            encoded.withColumn("ballot", _simhash_feature(col("code")))
            .groupBy("item", "item_id", "length")
            .agg(
                collect_set("code").alias("item_codes"),
                expr(f"array({bit_sums}) AS tallies"),
            )
            .withColumn("item_fingerprint", _simhash_fingerprint("tallies"))
            .drop("tallies")
        )

    def _suspects(self, texts: DataFrame, profiles: DataFrame) -> DataFrame:
        """Find each document's `regions` with enough benchmark shingles for a given item length.

        For windows of m shingles, a region covers m start offsets from `first`, a multiple of m. It
        spans fewer than 2m shingles, so each shingle counts toward two regions.
        """
        min_hits = floor(_total_weight("item_codes") * self.threshold / MAX_WEIGHT)
        item_shingles = (
            block_filter_pushdown(
                profiles.select("length", "item_codes", min_hits.alias("fewest"))
            )
            .withColumn("code", explode("item_codes"))
            .groupBy(col("code").bitwiseAND(-MAX_WEIGHT).alias("shingle"), "length")
            .agg(F.min("fewest").alias("fewest"))
        )
        item_shingles = store(item_shingles, "benchmark-shingles")
        widths = [
            row[0] for row in profiles.select(self._shingle_words).distinct().collect()
        ]
        tokenized = block_filter_pushdown(
            texts.select("doc_id", extract_normalized_words("text").alias("words"))
        )
        by_width = tokenized.withColumn(
            "length", explode(lit(widths).cast("array<int>"))
        )
        hits = LookupTable(item_shingles, ["shingle"]).joined_to(
            self._shingled(by_width, "doc_id")
        )
        start = col("place") - col("place") % self._window_shingles
        candidates = store(
            hits.withColumn(
                "first", explode(array(start, start - self._window_shingles))
            )
            .filter(col("first") >= 0)
            .groupBy(*_REGION_KEYS)
            .agg((count("*") >= F.min("fewest")).alias("enough"))
            .filter("enough")
            .groupBy("doc_id")
            .agg(collect_list(struct("length", "first")).alias("regions")),
            "suspect-regions",
        )
        release(item_shingles)
        return candidates

    def _regions(
        self, texts: DataFrame, candidates: DataFrame, codes: LookupTable
    ) -> DataFrame:
        """Collect each region's `codes` in order. Non-benchmark shingles get the maximum weight."""
        tokenized = texts.join(broadcast_if_small(candidates), "doc_id").select(
            "doc_id", "regions", extract_normalized_words("text").alias("words")
        )
        words = F.slice(
            "words", col("first") + 1, self._window_shingles + col("length") - 1
        )
        regions = tokenized.select("*", inline("regions")).select(
            *_REGION_KEYS, words.alias("words")
        )
        code = coalesce("code", col("shingle") + (MAX_WEIGHT - 1)).alias("code")
        ordered_codes = sort_array(collect_list(struct("place", code)))["code"]
        encoded = codes.joined_to(self._shingled(regions, *_REGION_KEYS), "left")
        return encoded.groupBy(*_REGION_KEYS).agg(ordered_codes.alias("codes"))

    def _windows(self, regions: DataFrame) -> DataFrame:
        """Compute each sliding window's `fingerprint` and its `start` offset within the region."""
        offset = col("place")
        size = self._window_shingles
        is_text_end = (col("first") == 0) & (offset == F.size("codes") - 1)
        steps = regions.select("*", posexplode("codes").alias("place", "code")).select(
            *_REGION_KEYS,
            offset,
            ((offset >= size - 1) | is_text_end).alias("is_whole"),
            _simhash_feature(col("code")).alias("enters"),
            _simhash_feature(get("codes", offset - size)).alias("leaves"),
        )
        running_window = Window.partitionBy(*_REGION_KEYS).orderBy(offset)
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        deltas = (
            f"{_bit_contribution_expr('enters', bit)} - {_bit_contribution_expr('leaves', bit)}"
            for bit in range(SIMHASH_BITS)
        )
        bit_sums = array([F.sum(expr(delta)).over(running_window) for delta in deltas])
        return (
            steps.repartition(*_REGION_KEYS)
            .withColumn("tallies", bit_sums)
            .filter("is_whole")
            .withColumn("start", greatest(offset - size + 1, lit(0)))
            .select(
                *_REGION_KEYS,
                "start",
                _simhash_fingerprint("tallies").alias("fingerprint"),
            )
        )

    def _verified(
        self, windows: DataFrame, regions: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Return the most similar window per document and item, if it meets the threshold."""
        indexed = profiles.select("item", "length", "item_fingerprint")
        candidates = (
            hamming_join(windows, indexed, self.radius, self.blocks)
            .groupBy(*_REGION_KEYS, "item")
            .agg(collect_set(struct("start", "distance")).alias("near"))
            .join(regions, _REGION_KEYS)
        )
        items = LookupTable(profiles.select("item", "item_id", "item_codes"), ["item"])
        window = F.slice("codes", col("start") + 1, self._window_shingles)
        common = array_intersect(window, "item_codes")
        union = array_union(window, "item_codes")
        word_offset = col("first") + col("start")
        match = struct(
            (_total_weight(common) / _total_weight(union)).alias("similarity"),
            (-word_offset).alias("earliness"),
            word_offset.alias("first_word"),
            "distance",
        )
        return (
            items.joined_to(candidates)
            .select("*", inline("near"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(match).alias("best"))
            .select(
                "doc_id",
                "item_id",
                "best.similarity",
                "best.first_word",
                "best.distance",
            )
            .filter(col("similarity") >= self.threshold)
        )

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a materialized table of the best window for each matching `(doc_id, item_id)`.

        Each row has the window's `similarity`, zero-based `first_word` and Hamming `distance`. Ties
        go to the earliest window, and the threshold is inclusive. Case, punctuation and whitespace
        are ignored, and texts are never truncated. A document shorter than an item is treated as
        one window, and an item shorter than a shingle as one shingle.

        Null texts, texts without words and documents with a null id never match. Items with the
        same words are deduplicated, keeping the lowest id. Document ids must be unique. If either
        input is empty, the result is empty. Other columns are ignored.
        """
        texts = documents.select("doc_id", "text").dropna()
        items = store(
            benchmark.groupBy(extract_normalized_words("text").alias("words"))
            .agg(F.min("item_id").alias("item_id"))
            .withColumns({"item": xxhash64("words"), "length": array_size("words")})
            .filter(col("length") > 0),
            "items",
        )
        codes = LookupTable(store(self._codes(items), "shingle-codes"), ["shingle"])
        profiles = store(self._profiles(items, codes), "item-profiles")
        candidates = self._suspects(texts, profiles)
        regions = store(self._regions(texts, candidates, codes), "regions")
        windows = store(self._windows(regions), "windows")
        matches = store(self._verified(windows, regions, profiles), "benchmark-matches")
        release(items, codes.table, profiles, candidates, regions, windows)
        return matches


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationSearch = ContaminationSearch(),
) -> DataFrame:
    """Report each document's `contaminated` flag, matched item count (`n_items`) and best match.

    Rows are deduplicated by id, keeping the maximum text. See `ContaminationSearch.matches` for
    the matching rules.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    match = struct(
        (-col("similarity")).alias("rank"), "item_id", "similarity", "first_word"
    )
    by_document = (
        search.matches(documents, benchmark)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.min(match).alias("best"))
    )
    return documents.join(by_document, "doc_id", "left").select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.similarity",
        "best.first_word",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationSearch = ContaminationSearch(),
) -> DataFrame:
    """Drop the documents that `contamination_report` would flag, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    return exclude_doc_ids(documents, search.matches(documents, benchmark))
