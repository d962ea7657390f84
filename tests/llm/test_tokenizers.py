"""Tests for the encoder, decoder and token counter against the `tokenizers` library."""

import itertools
import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, expr
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from ticketloom.llm.bpe import BatchCodec, BytePairCodec
from ticketloom.llm.rank_file import RankFileEncoder
from ticketloom.llm.token_counts import BatchTokenCounter, token_count
from ticketloom.llm.vocabulary import ChunkCache, Vocabulary, resolve_tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

edge_case_fragment_strategy = st.sampled_from(
    [*"aA'sé1.\n\t\u00a0\u2003\u0301Σ", " ", " ", "<|endoftext|>", "'ll"]
)
text_list_strategy = st.lists(
    st.none()
    | st.text()
    | st.lists(edge_case_fragment_strategy, max_size=20).map("".join),
    max_size=6,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def built(kind: type, name: str):
    return kind(Vocabulary(resolve_tokenizer_path(name)))


def expected_ids(name: str, texts: list) -> list[list[int]]:
    return [
        library(name).encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def long_texts() -> list[str]:
    rng = random.Random(1)
    return [
        generate_text(rng, 30_000),
        generate_text(rng, 3000).replace(" ", ""),
        "a" * 50_001,
        " " * 9999,
    ]


@given(text_list_strategy)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_reference_and_round_trips(texts):
    ids = built(BatchCodec, BYTES).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids(BYTES, texts)
    assert built(BatchCodec, BYTES).decode(ids).to_pylist() == [
        text or "" for text in texts
    ]


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
@settings(deadline=None, max_examples=300)
def test_decoding_arbitrary_ids_matches_reference(ids):
    decoded = built(BatchCodec, BYTES).decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library(BYTES).decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@given(text_list_strategy)
@settings(deadline=None, max_examples=200)
def test_token_counts_match_reference(name, texts):
    counts = built(BatchTokenCounter, name).count(pa.array(texts, pa.string()))
    assert counts.to_pylist() == [len(ids) for ids in expected_ids(name, texts)]


def write_tiny_tokenizer(output_dir, merges: list[tuple[str, str]]) -> str:
    spec = json.loads(resolve_tokenizer_path(BYTES).read_text(encoding="utf-8"))
    tokens = [token for token in spec["model"]["vocab"] if len(token) == 1]
    tokens += sorted({left + right for left, right in merges})
    spec["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    (output_dir / "tiny.json").write_text(json.dumps(spec | {"added_tokens": []}))
    return str(output_dir / "tiny.json")


@pytest.mark.parametrize("seed", range(8))
def test_all_short_words_match_reference_with_random_merges(tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens, [2 ** -len(token) for token in tokens], k=2)
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    path = write_tiny_tokenizer(tmp_path, merges)
    texts = [
        "".join(word)
        for n in range(1, 11)
        for word in itertools.product("ab", repeat=n)
    ]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert BatchCodec(Vocabulary(path)).encode(pa.array(texts)).to_pylist() == expected
    counts = BatchTokenCounter(Vocabulary(path)).count(pa.array(texts))
    assert counts.to_pylist() == [len(ids) for ids in expected]


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="ranked after"):
        Vocabulary(write_tiny_tokenizer(tmp_path, [("ab", "a"), ("a", "b")]))
    with pytest.raises(ValueError, match="word-end"):
        BatchCodec(Vocabulary(resolve_tokenizer_path(WORDS)))


def test_rank_file_encoder_treats_special_tokens_as_plain_text():
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(BYTES)))
    reference.encode_special_tokens = True
    encoded = RankFileEncoder(resolve_tokenizer_path("byte_bpe_50k.tiktoken")).encode(
        pa.array(EDGE_CASE_TEXTS)
    )
    assert encoded.to_pylist() == [
        reference.encode(text or "").ids for text in EDGE_CASE_TEXTS
    ]


def test_chunk_cache_returns_correct_results_when_full():
    chunk_cache = ChunkCache(
        lambda chunks: pa.array(map(len, chunks), pa.int32()), capacity=2
    )
    for chunks in ([b"a", b"bb", b"ccc", b"a"], [], [b"dddd", b"ccc", b"bb"]):
        assert chunk_cache(pa.array(chunks, pa.binary())).to_pylist() == [
            len(chunk) for chunk in chunks
        ]


def test_column_functions_handle_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *long_texts(), "again", "again", "no id"]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    df = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTES))
    result = df.select(
        "text",
        codec.round_trip("text").alias("trip"),
        codec.decode(codec.encode("text")).alias("decoded"),
        token_count(spark, "text", resolve_tokenizer_path(WORDS)).alias("n_tokens"),
    ).collect()
    actual_texts = [row["text"] for row in result]
    assert sorted(actual_texts, key=str) == sorted(texts, key=str)
    assert [row["trip"]["token_ids"] for row in result] == expected_ids(
        BYTES, actual_texts
    )
    assert all(
        row["decoded"] == row["trip"]["decoded"] == (row["text"] or "")
        for row in result
    )
    assert [row["n_tokens"] for row in result] == [
        len(ids) for ids in expected_ids(WORDS, actual_texts)
    ]


def test_handles_null_and_unknown_token_ids_and_empty_input(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTES))
    token_ids_df = spark.range(1).select(
        explode(expr("array(null, array(64, null, -1, 99999, 65))"))
    )
    assert [row[0] for row in token_ids_df.select(codec.decode("col")).collect()] == [
        "",
        "ab",
    ]
    count_col = token_count(spark, "text", resolve_tokenizer_path(WORDS))
    assert (
        make_documents_df(spark, [])
        .select(codec.round_trip("text"), count_col)
        .collect()
        == []
    )
