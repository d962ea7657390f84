"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)
from ticketloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from ticketloom.llm.prefix_signatures import PrefixScheme


def build_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets: list, threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]


def corpus() -> list:
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\vWORDS",
        generate_text(rng, 20_000),
    ]
    texts.append(apply_random_edits(rng, texts[-1], 200))
    for length in (5, 12, 30, 70, 150, 400):
        base_text = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + length // 40))
            for _ in range(12)
        ]
    cluster_text = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 4)) for _ in range(120)
    ]
    texts += [f"{generate_text(rng, rng.randint(1, 30))} {footer}" for _ in range(40)]
    texts.append(generate_text(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
@pytest.mark.parametrize("borders", [(), (1,), (1, 1), (3, 9)])
def test_similar_sets_always_share_a_signature(threshold, borders):
    rng = random.Random(12)
    scheme = PrefixScheme(Fraction(threshold), borders)
    for size in (1, 2, 3, 5, 7, 8, 9, 15, 17, 33, 64, 70):
        vocabulary = [rng.getrandbits(60) for _ in range(size + 1 + size // 6)]
        sets = [
            set(rng.sample(vocabulary, size + rng.randint(0, 1))) for _ in range(12)
        ]
        counts = Counter(token for tokens in sets for token in tokens)
        signatures = []
        for tokens in sets:
            shared = sorted(
                (t for t in tokens if counts[t] > 1), key=lambda t: (counts[t], t)
            )
            signatures.append(
                scheme.signatures(len(tokens), shared, [counts[t] for t in shared])
            )
        assert all(
            signatures[a] & signatures[b]
            for a, b in brute_force_similar_pairs(sets, scheme.threshold)
        )


def test_single_shared_token_yields_candidate_only_if_rare():
    rng = random.Random(13)
    scheme = PrefixScheme(Fraction(4, 5))
    x, y = ([1, *(rng.getrandbits(60) for _ in range(99))] for _ in range(2))
    for frequency, expected in ((2, True), (100, False), (10_000, False)):
        x_signatures, y_signatures = (
            scheme.signatures(100, tokens, [frequency] * 100) for tokens in (x, y)
        )
        assert bool(x_signatures & y_signatures) == expected and len(x_signatures) < 200


@pytest.mark.parametrize("width, threshold", [(4, "0.85"), (5, "0.8")])
def test_groups_match_brute_force(spark, width, threshold):
    sets = [build_shingles(text, width) for text in corpus()]
    component_ids = reference_connected_components(
        range(len(sets)), brute_force_similar_pairs(sets, Fraction(threshold))
    )
    groups = find_similar_groups(
        make_documents_df(spark, corpus()), width, float(threshold)
    ).collect()
    assert sorted(map(tuple, groups)) == [
        (n, len(shingles), component_ids[n]) for n, shingles in enumerate(sets)
    ]


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    sets = [build_shingles(text, 5) for text in corpus()]
    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, corpus()))
    set_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    assert [row["set_id"] for row in members_df.orderBy("doc_id").collect()] == set_ids
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets, Fraction(4, 5))
        if (a, b) == (set_ids[a], set_ids[b])
    ]


def test_handles_exact_threshold_duplicate_ids_null_ids_and_extra_columns(spark):
    texts = ["a b c d", "a b c d", "A b c d e", "a b c x", "a b c d", None, ""]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, 2, 3, None, 4, 5])
    )
    deduped_df = drop_near_duplicates(docs, width=1, threshold=0.8)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row["doc_id"] for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
        5,
    ]


def test_handles_empty_input(spark):
    assert find_similar_groups(make_documents_df(spark, [])).collect() == []
