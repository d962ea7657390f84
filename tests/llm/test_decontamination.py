"""Test Hamming search and benchmark matching against brute-force references."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import regex

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from ticketloom.llm.decontamination import (
    ContaminationSearch,
    contamination_report,
    drop_contaminated,
    hamming_join,
)


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).toDF("item_id", "text")


def shingles(text: str | None) -> list[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_matches(texts: list, items: list[str]) -> dict[tuple[int, int], float]:
    """Return the best window's weighted Jaccard similarity per (document, item) pair, if >= 0.8."""
    item_counts = Counter(shingle for item in items for shingle in set(shingles(item)))

    def sum_weights(shingle_set: set) -> int:
        return sum(
            math.ceil(8 - 8 * math.log(item_counts[s] or 1, len(items) + 2))
            for s in shingle_set
        )

    best_scores = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item_shingles in enumerate(map(shingles, items)):
            if set(doc_shingles) & set(item_shingles):
                starts = range(max(1, len(doc_shingles) - len(item_shingles) + 1))
                windows = (
                    set(doc_shingles[start : start + len(item_shingles)])
                    for start in starts
                )
                candidates = [
                    window for window in windows if window & set(item_shingles)
                ]
                best_scores[doc_id, item_id] = max(
                    sum_weights(window & set(item_shingles))
                    / sum_weights(window | set(item_shingles))
                    for window in candidates
                )
    return {
        pair: similarity
        for pair, similarity in best_scores.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize("radius, blocks", [(3, 4), (17, 6)])
def test_hamming_join_finds_all_fingerprints_within_radius(spark, radius, blocks):
    rng = random.Random(14)
    items = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = [
        rng.sample(range(64), radius + rng.randint(-2, 2)) for _ in range(1000)
    ]
    probes = [rng.choice(items) ^ sum(1 << bit for bit in bits) for bits in bit_flips]

    def make_fingerprints_df(id_col: str, fingerprint_col: str, values: list[int]):
        signed = pa.array(values, pa.uint64()).view(pa.int64())
        columns = {
            id_col: range(len(values)),
            "length": [9] * len(values),
            fingerprint_col: signed,
        }
        return spark.createDataFrame(pa.table(columns))

    items_df = make_fingerprints_df("item", "item_fingerprint", items)
    matches_df = hamming_join(
        make_fingerprints_df("probe", "fingerprint", probes), items_df, radius, blocks
    )
    assert set(
        map(tuple, matches_df.select("probe", "item", "distance").collect())
    ) == {
        (p, i, (probe ^ item).bit_count())
        for p, probe in enumerate(probes)
        for i, item in enumerate(items)
        if (probe ^ item).bit_count() <= radius
    }


def test_contamination_search_matches_brute_force(spark):
    rng = random.Random(15)
    template = generate_text(rng, 12)
    items = [generate_text(rng, length) for length in (5, 6, 14, 30, 59, 120, 120, 300)]
    items += [f"{template} {generate_text(rng, 10)}" for _ in range(6)]

    def pad_text(passage: str) -> str:
        prefix, suffix = (
            generate_text(rng, rng.randint(0, max_words)) for max_words in (70, 9)
        )
        return f"{prefix} {passage} {suffix}"

    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        *map(pad_text, items),
        pad_text(template),
        pad_text(items[4][:150]),
    ]
    texts += [pad_text("!! ".join(item.upper().split())) for item in items]
    texts += [
        pad_text(apply_random_edits(rng, item, n))
        for item in items
        for n in (1, 1, 2, 3)
    ]
    texts += [
        items[4].rpartition(" ")[0],
        f"{generate_text(rng, 30_000)} {items[3]}\n{items[2]}",
    ]
    matches = (
        ContaminationSearch()
        .matches(make_documents_df(spark, texts), make_benchmark_df(spark, items))
        .collect()
    )
    actual = {(row["doc_id"], row["item_id"]): row["similarity"] for row in matches}
    assert actual == pytest.approx(brute_force_matches(texts, items))
    assert min(actual.values()) < 0.85
    long_text_offsets = {
        row["first_word"] for row in matches if row["doc_id"] == len(texts) - 1
    }
    assert long_text_offsets == {30_000, 30_030}


def test_report_handles_edge_case_items_and_documents(spark):
    item = "one two three four five six"
    items = [
        item,
        item.upper(),
        "Short item",
        None,
        "",
        "?!",
        "no id for this item here",
    ]
    items = with_conflicting_columns(
        make_benchmark_df(spark, items, [7, 3, 4, 5, 6, 8, None])
    )
    texts = [
        f"{item}; {item}",
        f"{item}; {item}",
        "a short, item",
        "short of an item",
        None,
        item,
    ]
    docs = make_documents_df(
        spark, [*texts, "No id for this item here."], [1, 1, 2, 3, 4, None, 5]
    )
    docs = with_conflicting_columns(docs)
    assert list(
        map(tuple, contamination_report(docs, items).orderBy("doc_id").collect())
    ) == [
        (None, False, 0, None, None, None),
        (1, True, 1, 3, 1.0, 0),
        (2, True, 1, 4, 1.0, 1),
        (3, False, 0, None, None, None),
        (4, False, 0, None, None, None),
        (5, True, 1, None, 1.0, 0),
    ]


def test_handles_empty_inputs(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["one two three four five six"])
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, []))
    assert (clean_df.columns, clean_df.count()) == (
        ["doc_id", "text", *CONFLICTING_COLUMNS],
        1,
    )
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, ["a b c"])
        ).collect()
        == []
    )
