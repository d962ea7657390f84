"""Test the corpus queries and pipeline on the sample tables."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import test_substring_dedup, test_tokenizers
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_sql
from ticketloom.llm import queries
from ticketloom.llm.__main__ import main
from ticketloom.llm.tables import store
from ticketloom.llm.training_order import read_layout


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def result(spark, tables, query_name: str) -> list[tuple]:
    return sorted(
        map(tuple, getattr(queries, query_name)(spark, str(tables)).collect())
    )


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def texts(tables) -> list[str]:
    return (
        pq.read_table(tables / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize("name", ["line_dedup", "jaccard_groups", "embedding_dedup"])
def test_query_matches_reference_sql(spark, data_dir, name):
    _, expected = run_sql(data_dir / "sf0.01", queries.load_reference_sql(name))
    assert result(spark, data_dir / "sf0.01", name) == sorted(expected)


def test_substring_dedup_matches_brute_force(spark, tables, texts):
    assert result(spark, tables, "substring_dedup") == [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in test_substring_dedup.brute_force_substring_dedup(
            texts, 100
        )
    ]


def test_token_queries_match_reference_tokenizers(spark, tables, texts):
    piece_ids = test_tokenizers.expected_ids(test_tokenizers.WORDS, texts)
    assert result(spark, tables, "token_counts") == [
        (n, len(texts[n].encode()), len(ids), len(ids) > 2048)
        for n, ids in enumerate(piece_ids)
    ]
    bpe_ids = test_tokenizers.expected_ids(test_tokenizers.BYTES, texts)
    assert result(spark, tables, "bpe_round_trip") == [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(texts[n]))
        for n, ids in enumerate(bpe_ids)
    ]


def test_cli_writes_shards_and_index(spark, tables, texts, tmp_path):
    main(["training_order", "--tables", str(tables), "--output", str(tmp_path)])
    n_tokens = sum(
        len(ids) + 1
        for ids in test_tokenizers.expected_ids(test_tokenizers.BYTES, texts)
    )
    index_df = spark.read.parquet(f"{tmp_path}/training_order.parquet")
    assert index_df.agg(F.sum("n_tokens")).first()[0] == n_tokens
    assert read_layout(f"{tmp_path}/shards").n_tokens == n_tokens


def test_urls_without_matching_rule_are_blocked_by_host_keywords(spark, data_dir):
    verdicts = (
        queries.url_verdicts(spark, str(data_dir / "sf0.01"))
        .filter("rule IS NULL")
        .collect()
    )
    should_block = [
        any(word in row["host"] for word in queries.BLOCKED_WORDS) for row in verdicts
    ]
    assert (
        any(should_block)
        and [row["verdict"] == "block" for row in verdicts] == should_block
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write tables with a test case for each pipeline stage. "grumph" is a synthetic toxic word."""
    sf_dir = tmp_path_factory.mktemp("planted")
    rng = random.Random(17)
    item = generate_text(rng, 25)
    footer = generate_text(rng, 8)
    texts = [generate_text(rng, 150) + " grumph grumph" * (n >= 40) for n in range(60)]
    texts += [
        f"{generate_text(rng, 50)}\n{footer}",
        f"{generate_text(rng, 50)}\n{footer}",
    ]
    texts += [
        apply_random_edits(rng, texts[0], 1),
        f"{generate_text(rng, 80)} {item}",
        None,
        "",
    ]
    texts += [generate_text(rng, 30_000), texts[2], texts[1], "no id"]
    docs = make_documents_df(spark, texts, [*range(68), 1, None]).withColumn(
        "n_chars", length("text")
    )
    with_conflicting_columns(docs).write.parquet(str(sf_dir / "documents.parquet"))
    labels_df = spark.range(59).selectExpr(
        "id AS doc_id", "1 AS quality", "int(id >= 40) AS toxic"
    )
    labels_df.write.parquet(str(sf_dir / "labels.parquet"))
    make_documents_df(spark, [item]).toDF("item_id", "text").write.parquet(
        f"{sf_dir}/benchmark.parquet"
    )
    return str(sf_dir), texts


def test_each_stage_affects_only_expected_documents(spark, planted):
    sf_dir, texts = planted
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    schema = docs.dtypes
    ids = {None, *range(68)}
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
        assert docs.dtypes == schema
        remaining = {row["doc_id"] for row in docs.collect()}
        removed_ids[name], ids = ids - remaining, remaining
    assert list(removed_ids.values()) == [set(range(40, 60)), {67}, {62}, {63}]
    text_by_id = {
        row["doc_id"]: row["text"]
        for row in docs.filter("n_chars = length(text)").collect()
    }
    assert (text_by_id[1], text_by_id[60], text_by_id[61]) == (
        texts[1],
        texts[60],
        texts[61].partition("\n")[0],
    )

    encoded = corpus_pipeline.encode(spark, docs, sf_dir).collect()
    remaining = [text_by_id[row["doc_id"]] for row in encoded]
    expected = test_tokenizers.expected_ids(test_tokenizers.BYTES, remaining)
    assert [row["token_ids"] for row in encoded] == expected
    assert len(encoded) == len(ids) and all(row["decodes_exactly"] for row in encoded)


def test_pipeline_handles_empty_inputs(spark, planted, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{planted[0]}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rerun_reuses_all_stage_checkpoints(spark, planted, tmp_path):
    first_run, rerun = (
        corpus_pipeline.run_with_checkpoints(spark, planted[0], str(tmp_path))
        for _ in "12"
    )
    assert list(first_run) == [name for name, _ in corpus_pipeline.STAGES]
    assert all(
        set(first_run[name].inputFiles()) == set(rerun[name].inputFiles())
        for name in first_run
    )
    retained_ids = {row["doc_id"] for row in rerun["bpe"].select("doc_id").collect()}
    assert retained_ids == {None, *range(40), 60, 61, 64, 65, 66}
