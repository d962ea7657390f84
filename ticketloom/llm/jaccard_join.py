"""Exact Jaccard self-join on documents' word shingles, using token-combination prefix filtering.

Identical sets are deduplicated before the join, with their lowest `doc_id` as the `set_id`. A
prefilter on each set's lowest hashes removes the sets that cannot match, usually the majority.
Token frequencies in the remaining sets determine token order and class; see `prefix_signatures`.
Sets that share a signature form candidate pairs, and each pair is verified against the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.llm.arrays import unpack_list_array
from ticketloom.llm.batches import Batches, Columns, map_batches
from ticketloom.llm.components import components
from ticketloom.llm.prefix_signatures import (
    SKETCH_WORDS,
    PrefixScheme,
    parity_sketch,
    shingle_sets,
)
from ticketloom.llm.tables import (
    LookupTable,
    broadcast_if_small,
    deduplicate_by_id,
    store,
    with_group_min,
    exclude_doc_ids,
)
from ticketloom.sources.scratch import release


def _profiles(width: int, scheme: PrefixScheme, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"], width))
        prefix_specs = [scheme.head(len(tokens)) for tokens in sets]
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(tokens) for tokens in sets],
            "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
            "head": [
                tokens[:length] for tokens, (length, _) in zip(sets, prefix_specs)
            ],
            "needed": [min_overlap for _, min_overlap in prefix_specs],
        }


def _build_token_sets(width: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield {
            "set_id": batch["doc_id"],
            "tokens": list(shingle_sets(batch["text"], width)),
        }


def _compute_set_signatures(
    scheme: PrefixScheme, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        tokens, offsets = unpack_list_array(batch["shared"])
        frequencies, _ = unpack_list_array(batch["frequencies"])
        spans = [slice(start, end) for start, end in pairwise(offsets.tolist())]
        sizes = batch["size"].to_pylist()
        yield {
            "set_id": batch["set_id"],
            "size": batch["size"],
            "shared": batch["shared"],
            "oddness": [
                1 - frequencies[span].sum() / size for span, size in zip(spans, sizes)
            ],
            "sketch": [parity_sketch(tokens[span]) for span in spans],
            "signatures": [
                list(
                    scheme.signatures(
                        size, tokens[span].tolist(), frequencies[span].tolist()
                    )
                )
                for span, size in zip(spans, sizes)
            ],
        }


def _find_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Return a materialized table of each `token` found in multiple rows, with its `frequency`."""
    counts = tokens.groupBy("token").agg(count("*").alias("frequency"))
    return store(counts.filter(col("frequency") > 1), "shared-tokens")


def _filter_candidate_sets(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize the ids of distinct sets whose prefix shares enough tokens with other prefixes."""
    duplicates = members.filter(col("doc_id") != col("set_id")).select("doc_id")
    distinct = profiles.dropna().join(
        broadcast_if_small(duplicates), "doc_id", "left_anti"
    )
    prefixes = distinct.select("doc_id", "needed", explode("head").alias("token"))
    shared = _find_shared_tokens(prefixes)
    hits = (
        prefixes.join(shared.hint("shuffle_hash"), "token")
        .groupBy("doc_id", "needed")
        .count()
    )
    candidates = store(
        hits.filter(col("count") >= col("needed")).select("doc_id"), "screened"
    )
    release(shared)
    return candidates


@dataclass(frozen=True)
class SignatureIndex:
    """Materialized tables of the document-to-set mapping and the candidate sets.

    Joins on tokens, signatures and set ids are plain shuffle joins of materialized tables, so that
    adaptive query execution can split partitions skewed by hot keys.
    """

    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def build(
        cls, documents: DataFrame, width: int, scheme: PrefixScheme
    ) -> "SignatureIndex":
        texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
        schema = (
            "doc_id long, n_shingles long, digest binary, head array<long>, needed int"
        )
        profiles = store(
            map_batches(texts, partial(_profiles, width, scheme), schema), "profiles"
        )
        grouped = with_group_min(profiles.drop("head"), ["digest"], "doc_id", "first")
        is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        set_id = when(is_eligible, col("first")).otherwise(col("doc_id"))
        members = store(
            grouped.select("doc_id", "n_shingles", set_id.alias("set_id")), "members"
        )
        candidate_ids = _filter_candidate_sets(profiles, members)
        release(profiles)

        candidate_texts = texts.join(broadcast_if_small(candidate_ids), "doc_id")
        sets = map_batches(
            candidate_texts,
            partial(_build_token_sets, width),
            "set_id long, tokens array<long>",
        )
        sets = store(sets.withColumn("size", F.size("tokens")), "token-sets")
        tokens = sets.select("set_id", "size", explode("tokens").alias("token"))
        shared = _find_shared_tokens(tokens)
        ranked = (
            tokens.join(shared.hint("shuffle_hash"), "token")
            .groupBy("set_id", "size")
            .agg(sort_array(collect_list(struct("frequency", "token"))).alias("ranked"))
            .select("set_id", "size", "ranked.token", "ranked.frequency")
            .toDF("set_id", "size", "shared", "frequencies")
        )
        schema = (
            "set_id long, size long, shared array<long>, oddness double, sketch array<long>,"
            " signatures array<long>"
        )
        set_signatures = map_batches(
            ranked, partial(_compute_set_signatures, scheme), schema
        )
        set_signatures = store(
            set_signatures.filter(F.size("signatures") > 0), "signed-sets"
        )
        release(candidate_ids, sets, shared)
        return cls(members, set_signatures, scheme.threshold)

    def _is_similar(self, diff_size: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold from two sets' symmetric difference size and summed sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return diff_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return distinct pairs `(a, b)` meeting the threshold, with `intersection` and `union`."""
        pairs = candidates.distinct()
        for side in ("a", "b"):
            sets = self.sets.select("set_id", "size", "shared")
            pairs = pairs.join(sets.toDF(side, f"size_{side}", f"shared_{side}"), side)
        total = col("size_a") + col("size_b")
        common = col("intersection")
        intersection = F.size(array_intersect("shared_a", "shared_b")).cast("long")
        overlaps = pairs.select(
            "a", "b", "size_a", "size_b", intersection.alias("intersection")
        )
        matches = block_filter_pushdown(overlaps).filter(
            self._is_similar(total - 2 * common, total)
        )
        return matches.select("a", "b", common, (total - common).alias("union"))

    def hub_candidates(self) -> DataFrame:
        """Pair each set with the hub (most representative set) for each of its signatures."""
        sort_key = struct("oddness", "set_id").alias("own")
        entries = self.sets.select(sort_key, explode("signatures").alias("signature"))
        with_hub = with_group_min(entries, ["signature"], "own", "hub")
        return (
            with_hub.select("own.set_id", "hub.set_id").toDF("a", "b").filter("a != b")
        )

    def links_across(self, known_components: DataFrame) -> DataFrame:
        """Materialize all similar pairs of sets not already connected in `known_components`.

        For each signature, only sets outside its largest component probe for matches. Size and
        sketch filters are part of the join condition, so the pairs they reject are never emitted.
        """
        known_components = broadcast_if_small(
            known_components.toDF("set_id", "component_id")
        )
        entries = self.sets.join(known_components, "set_id", "left").select(
            "set_id",
            "size",
            "sketch",
            (col("size") - F.size("shared")).alias("unshared"),
            coalesce("component_id", "set_id").alias("component"),
            explode("signatures").alias("signature"),
        )
        mixed_signatures = store(
            entries.groupBy("signature", "component")
            .count()
            .groupBy("signature")
            .agg(
                count("*").alias("n"),
                F.max(struct("count", "component")).alias("largest"),
            )
            .filter(col("n") > 1)
            .select("signature", col("largest.component").alias("largest")),
            "mixed-signatures",
        )
        unresolved = store(entries.join(mixed_signatures, "signature"), "unsettled")
        probes = unresolved.filter(col("component") != col("largest"))
        bit_diffs = (
            expr(f"bit_count(a.sketch[{n}] ^ b.sketch[{n}])")
            for n in range(SKETCH_WORDS)
        )
        min_diff_size = greatest(
            F.abs(col("a.size") - col("b.size")),
            sum(bit_diffs, col("a.unshared") + col("b.unshared")),
        )
        join_condition = (
            expr("a.signature = b.signature")
            & expr("b.component = b.largest OR a.component < b.component")
            & self._is_similar(min_diff_size, col("a.size") + col("b.size"))
        )
        ids = "a.set_id", "b.set_id"
        candidates = probes.alias("a").join(unresolved.alias("b"), join_condition)
        candidates = candidates.select(
            least(*ids).alias("a"), greatest(*ids).alias("b")
        )
        edges = store(self.verified(candidates), "links")
        release(mixed_signatures, unresolved)
        return edges


def _build_prefix_scheme(threshold: float) -> PrefixScheme:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return PrefixScheme(Fraction(threshold).limit_denominator())


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar `set_id` pairs `(a, b, intersection, union)` and each document's set.

    A cluster of near-duplicates produces quadratically many pairs; use `find_similar_groups` if
    only the groups are needed. Nulls, empty texts and duplicate ids are handled the same way there.
    """
    index = SignatureIndex.build(documents, width, _build_prefix_scheme(threshold))
    pairs = index.links_across(index.members.select("doc_id", "set_id").limit(0))
    release(index.sets)
    return pairs, index.members


def find_similar_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the lowest id in its component.

    Two documents match if the Jaccard similarity of their `width`-word shingles is at least
    `threshold`. The connected components are exact, but pairs are not enumerated: sets are first
    compared with one hub per signature, and then only with sets in other components.

    Null texts and texts without words have no shingles and never match. Texts are never truncated.
    Rows are deduplicated by id, keeping the maximum text, and a row with a null id never matches.
    Empty input gives an empty result, and other columns are ignored.
    """
    index = SignatureIndex.build(documents, width, _build_prefix_scheme(threshold))
    hub_components = components(index.verified(index.hub_candidates()))
    cross_edges = index.links_across(hub_components)
    groups = components(cross_edges.select("a", "b").union(hub_components))
    release(index.sets, hub_components, cross_edges)
    component_lookup = LookupTable(
        groups.withColumnRenamed("node", "set_id"), ["set_id"]
    )
    return component_lookup.joined_to(index.members, "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "set_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document in each `find_similar_groups` group, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    groups = find_similar_groups(documents, width, threshold)
    return exclude_doc_ids(
        documents, groups.filter(col("doc_id") != col("component_id"))
    )
