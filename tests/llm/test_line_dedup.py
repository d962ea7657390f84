"""Test line deduplication against a brute-force reference."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from ticketloom.llm import line_dedup
from ticketloom.llm.line_dedup import drop_repeated_lines, suspected_lines
from ticketloom.llm.tables import LookupTable


def brute_force_line_dedup(texts: list) -> list[tuple]:
    first_doc_ids, rows = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = re.sub(
                "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\v\f\r")
            )
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def corpus() -> list:
    rng = random.Random(3)
    line_pool = [generate_text(rng, rng.randint(1, 5)) for _ in range(150)] + [
        "",
        "🙂" * 9,
        "🙂" * 10,
    ]
    formatters = [
        str,
        str,
        str.upper,
        " {}\r".format,
        "\v{}\f\t".format,
        "\u00a0{}".format,
    ]

    def generate_document(n_lines: int) -> str:
        return "\n".join(
            rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n_lines)
        )

    footer_texts = [
        generate_document(rng.randint(1, 6)) + "\nthe line in every footer"
        for _ in range(120)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *footer_texts,
        *EDGE_CASE_TEXTS,
        generate_document(40_000),
    ]


def result(docs) -> list[tuple]:
    return sorted(map(tuple, drop_repeated_lines(docs, with_counts=True).collect()))


def test_drops_normalized_duplicate_lines_across_documents(spark):
    texts = [
        "Ten chars.\nshort\nten chars.",
        "short\n TEN CHARS.\t\nÉtonnement",
        "étonnement\n",
    ]
    assert result(make_documents_df(spark, texts)) == [
        (0, texts[0], 3, 0),
        (1, "short\nÉtonnement", 3, 1),
        (2, texts[2], 2, 0),
    ]


@pytest.mark.parametrize(
    "strained", [False, True], ids=["as set", "full filters, no broadcast"]
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, strained):
    if strained:
        monkeypatch.setattr(line_dedup, "LINES_PER_WORD", 10**6)
        monkeypatch.setattr(LookupTable, "broadcast_bytes", -1)
        monkeypatch.setattr(LookupTable, "hot_rows", 50)
    assert result(make_documents_df(spark, corpus())) == brute_force_line_dedup(
        corpus()
    )


def test_prefilter_excludes_nearly_all_unique_lines(spark):
    texts = ["\n".join(f"line {n} of text {m}" for n in range(50)) for m in range(200)]
    candidates_df = suspected_lines(make_documents_df(spark, [*texts, texts[0]]), 10)
    assert 100 <= candidates_df.agg(F.sum(size("line_nos"))).first()[0] < 140


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    line = "a line that repeats"
    docs = make_documents_df(
        spark, ["A lesser text"] + [line] * 5, [1, 1, 1, 2, None, None]
    )
    deduped_df = drop_repeated_lines(with_conflicting_columns(docs))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = deduped_df.orderBy("doc_id").collect()
    assert [row[:2] for row in actual] == [
        (None, line),
        (None, line),
        (1, line),
        (2, ""),
    ]
    assert {value for row in actual for value in row[2:]} == {"extra"}


def test_handles_empty_input(spark):
    assert result(make_documents_df(spark, [])) == []
