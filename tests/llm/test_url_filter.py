"""Tests for URL parsing, rule matching, segmentation and classification. All hosts are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.corpora import make_documents_df, with_conflicting_columns
from ticketloom.llm import url_filter
from ticketloom.llm.queries import URL_RULES
from ticketloom.llm.tables import store
from ticketloom.llm.url_filter import (
    fit_url_model,
    classify_urls,
    parse_urls,
    build_rule_table,
    segment,
)

BLOCKED_WORDS = ["casino", "pills", "jackpot", "cheap", "bets", "bonus", "slots"]
ALLOWED_WORDS = [
    "garden",
    "library",
    "museum",
    "recipes",
    "school",
    "weather",
    "history",
]
NEUTRAL_WORDS = ["best", "online", "world", "my", "now"]


@pytest.fixture(scope="module")
def counts(spark):
    corpus_df = make_documents_df(
        spark, [" ".join(BLOCKED_WORDS + ALLOWED_WORDS + NEUTRAL_WORDS)] * 5 + [None]
    )
    return store(url_filter.count_words(corpus_df, "text", also=["example"]), "counts")


def make_pages_df(spark, urls, ids=None):
    return make_documents_df(spark, urls, ids).toDF("page_id", "url")


def collect_verdicts(pages_df, word_counts_df, rules=URL_RULES):
    urls_df = parse_urls(pages_df, word_counts_df)
    model = fit_url_model(urls_df, url_filter.host_contains_any(["casino"]))
    verdicts_df = classify_urls(
        urls_df, build_rule_table(pages_df.sparkSession, rules), model
    )
    return verdicts_df.orderBy("page_id").collect()


def enumerate_segmentations(text: str) -> list[list[str]]:
    split_points = range(1, len(text) + 1)
    return [
        [text[:n], *rest]
        for n in split_points
        for rest in enumerate_segmentations(text[n:])
    ] or [[]]


@given(
    st.text("abc", max_size=8),
    st.dictionaries(st.text("abc", max_size=3), st.integers(1, 99)),
)
def test_viterbi_finds_most_probable_segmentation(text, word_counts):
    def compute_probability(words: list[str]) -> float:
        return math.prod(
            word_counts.get(word, 10.0 ** -len(word)) / 1001 for word in words
        )

    actual = segment(text, word_counts, 1000)
    assert "".join(actual) == text
    assert math.isclose(
        compute_probability(actual),
        max(map(compute_probability, enumerate_segmentations(text))),
    )


def test_parses_hosts_and_paths_and_matches_rules(spark, counts):
    cases = [
        (
            "http://Blog.EXAMPLE.org/es/1?x=/de/",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("https://example.org/en/15#top", "example.org", "/en/15", "example.org/en/1"),
        ("https://example.org/en/25", "example.org", "/en/25", "org/"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("https://example.org?/es/", "example.org", "", None),
        ("https://example.org:80/es/", "example.org:80", "/es/", None),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/"),
        ("://casino.com/fr/\n1", "casino.com", "/fr/\n1", "com/fr/"),
        ("http://É.dotcom/de/", "É.dotcom", "/de/", None),
        ("file:///de/", "", "/de/", None),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    result = collect_verdicts(
        with_conflicting_columns(make_pages_df(spark, [case[0] for case in cases])),
        counts,
    )
    assert [(row["host"], row["path"], row["rule"]) for row in result] == [
        c[1:] for c in cases
    ]
    verdict_by_rule = {host + path: verdict for host, path, verdict in URL_RULES}
    assert [row["verdict"] for row in result] == [
        verdict_by_rule.get(c[3], "allow") for c in cases
    ]


def test_classifies_held_out_hosts_with_concatenated_words(spark, counts):
    rng = random.Random(4)

    def generate_url(topic_words: list[str]) -> str:
        name = "".join(
            rng.sample([*rng.sample(topic_words, 2), rng.choice(NEUTRAL_WORDS)], 3)
        )
        return f"https://{name}.example/{rng.choice(topic_words + NEUTRAL_WORDS)}/{rng.randrange(99)}"

    urls_df = parse_urls(
        make_pages_df(
            spark,
            [
                generate_url(ALLOWED_WORDS if n % 5 else BLOCKED_WORDS)
                for n in range(400)
            ],
        ),
        counts,
    )
    page_id = col("page_id")
    model = fit_url_model(urls_df, when(page_id < 200, page_id % 5 == 0))
    held_out = (
        classify_urls(urls_df, build_rule_table(spark, []), model)
        .filter(page_id >= 200)
        .collect()
    )
    assert all(len(row["host_words"]) == 4 for row in held_out)
    num_correct = sum(
        (row["verdict"] == "block") == (row["page_id"] % 5 == 0) for row in held_out
    )
    assert num_correct >= 0.98 * 200


def test_handles_long_urls_duplicate_rows_and_conflicting_rules(spark, counts):
    long_url = f"http://{'mygarden' * 1000}.net/{'a/' * 20_000}"
    rules = [("net", "/a", "allow"), ("net", "/a", "block"), (None, "/", "block")]
    result = collect_verdicts(
        make_pages_df(spark, [long_url, long_url, "http://b.net/b"], [1, 1, None]),
        counts,
        rules,
    )
    assert [(row["rule"], row["verdict"]) for row in result[1:]] == [
        ("net/a", "block")
    ] * 2
    assert result[1]["host_words"] == ["my", "garden"] * 1000 + ["net"]
    assert (result[0]["page_id"], result[0]["verdict"]) == (None, "allow")


def test_empty_input_returns_no_rows(spark):
    empty_counts_df = spark.createDataFrame(
        pa.table({"word": [""], "count": [1]})
    ).limit(0)
    assert collect_verdicts(make_pages_df(spark, []), empty_counts_df) == []
