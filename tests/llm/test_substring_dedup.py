"""Tests for the run-length index and substring deduplication against brute-force references."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from ticketloom.llm import substring_dedup
from ticketloom.llm.arrays import unpack_binary_array
from ticketloom.llm.run_length_index import RunLengthIndex
from ticketloom.llm.substring_dedup import remove_repeated_strings
from ticketloom.llm.tables import store

passage_strategy = st.text("ab\0", min_size=1, max_size=40).map(str.encode)
passage_list_strategy = st.lists(passage_strategy, min_size=1, max_size=6)


def build_index(texts: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex(*unpack_binary_array(pa.array(texts)))


def brute_force_substring_dedup(texts: list, window: int) -> list[tuple]:
    """Return the ID, byte length, removed spans and remaining bytes of each text."""
    seen, records = set(), []
    for doc_id, text in enumerate(texts):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] not in seen:
                seen.add(data[start : start + window])
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + window)
            else:
                spans.append((start, start + window))
        remaining = bytearray(data)
        for start, end in reversed(spans):
            del remaining[start:end]
        records.append((doc_id, len(data), spans, bytes(remaining)))
    return records


def result(df, *args) -> list[tuple]:
    rows = remove_repeated_strings(df, *args).orderBy("doc_id").collect()
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in rows
    ]


@given(passage_list_strategy, st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_index_flags_duplicate_windows_after_first_occurrence(texts, window):
    ngrams = [
        text[start : start + window] for text in texts for start in range(len(text))
    ]
    expected = [
        len(ngram) == window and ngram in ngrams[:n] for n, ngram in enumerate(ngrams)
    ]
    assert build_index(texts).repeats(window).tolist() == expected


@given(passage_list_strategy)
@settings(deadline=None)
def test_matching_statistics_agree_with_suffix_array(texts):
    symbols = [s for n, text in enumerate(texts) for s in (*text, n - len(texts))]
    suffix_array = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    matches, lengths = build_index(texts).matching_statistics()
    for prev_pos, pos in list(zip(suffix_array, suffix_array[1:]))[len(texts) - 1 :]:
        common_prefix = os.path.commonprefix([symbols[prev_pos:], symbols[pos:]])
        assert (matches[pos], lengths[pos]) == (prev_pos, len(common_prefix))


def test_duplicate_texts_add_few_runs():
    text = generate_text(random.Random(7), 300).encode()
    assert (
        len(build_index([text] * 50).run_starts)
        < len(build_index([text]).run_starts) + 60
    )


@pytest.mark.parametrize(
    "window, shard_bytes", [(100, 2**19), (20, 4000)], ids=["whole", "split"]
)
def test_dedup_matches_brute_force(spark, window, shard_bytes):
    rng = random.Random(8)
    base = generate_text(rng, 150)
    footer = generate_text(rng, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(60)),
        *(
            f"{generate_text(rng, 30)} {footer} {generate_text(rng, 5)}"
            for _ in range(150)
        ),
        *(f"<{n}>{base[200 : 200 + n]}</{n}>" for n in range(window - 12, window + 3)),
        *(
            unit * n
            for unit in ("x", "yz", "période ")
            for n in (window - 1, window, window + 1)
        ),
        generate_text(rng, 4000) * 2 + base,
        base[:60],
        base[60:120],
    ]
    rng.shuffle(texts)
    df = with_conflicting_columns(make_documents_df(spark, texts))
    assert result(df, window, shard_bytes) == brute_force_substring_dedup(texts, window)


def test_common_line_does_not_emit_an_anchor_per_overlapping_window(spark, monkeypatch):
    rng, anchor_counts = random.Random(9), []
    # Synthetic pages: a shared line, shorter than the window, surrounded by random hex digits.
    line = generate_text(rng, 40)[:70]
    texts = [
        f"{rng.randbytes(50).hex()}{line}{rng.randbytes(50).hex()}" for _ in range(300)
    ]

    def store_spy(df, purpose):
        stored_df = store(df, purpose)
        if purpose == "anchors":
            anchor_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(substring_dedup, "store", store_spy)
    assert result(
        make_documents_df(spark, texts), 100, 4000
    ) == brute_force_substring_dedup(texts, 100)
    assert 0 < sum(anchor_counts[1:]) < 12 * len(texts)


def test_handles_duplicate_and_null_ids(spark):
    df = make_documents_df(
        spark, ["abcdef", "abcdef", "abc", "xabcdey", "abcdef"], [1, 1, 1, 2, None]
    )
    assert result(df, 4) == [
        (None, 6, [], b"abcdef"),
        (1, 6, [], b"abcdef"),
        (2, 7, [(1, 6)], b"xy"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert result(make_documents_df(spark, [])) == []
