"""Queries that run each corpus operator on a directory of tables, called as `(spark, tables)`.

The tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`. Where an operator
returns full texts or token lists, its query returns their sizes and digests instead.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from ticketloom.llm import url_filter
from ticketloom.llm.bpe import BytePairCodec
from ticketloom.llm.decontamination import contamination_report
from ticketloom.llm.embedding_dedup import near_duplicate_vectors
from ticketloom.llm.jaccard_join import find_similar_groups
from ticketloom.llm.line_dedup import drop_repeated_lines
from ticketloom.llm.rank_file import RankFileEncoder
from ticketloom.llm.substring_dedup import remove_repeated_strings
from ticketloom.llm.tables import store
from ticketloom.llm.text import strip_html_tags
from ticketloom.llm.token_counts import token_count
from ticketloom.llm.toxicity import SeverityModel, fit_severity_model
from ticketloom.llm.training_order import write_training_order
from ticketloom.llm.vocabulary import resolve_tokenizer_path
from ticketloom.sources.scratch import scratch_folder
from ticketloom.sources.tables import read_table

CONTEXT_TOKENS = 2048
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# The pages are unlabelled, so hosts containing these words serve as weak labels for blocked URLs.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL used to validate the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def severity_model(spark: SparkSession, tables: str) -> SeverityModel:
    """Fit a model on the labelled documents: grade 0 is non-toxic, and 1 to 3 rate abuse severity."""
    grades = read_table(spark, tables, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_severity_model(
        read_table(spark, tables, "documents"), grades, top_grades=3
    )


def training_order(
    spark: SparkSession, tables: str, shards: str | None = None
) -> DataFrame:
    """Write all tokens to `shards` (a scratch directory by default) and return one row per slot."""
    return write_training_order(
        read_table(spark, tables, "documents"),
        RankFileEncoder(resolve_tokenizer_path("byte_bpe_50k.tiktoken")),
        shards or scratch_folder(spark, "training-order"),
        key="epoch-0",
        sequence_length=CONTEXT_TOKENS,
    )


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of the remaining text."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    deduped = drop_repeated_lines(documents, min_length=10, with_counts=True)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page's URL using the crawl policy, falling back to a word-based model."""
    pages = read_table(spark, tables, "pages")
    word_counts = url_filter.count_words(
        pages, strip_html_tags("html"), also=BLOCKED_WORDS
    )
    urls = url_filter.parse_urls(pages, store(word_counts, "word-counts"))
    model = url_filter.fit_url_model(urls, url_filter.host_contains_any(BLOCKED_WORDS))
    return url_filter.classify_urls(
        urls, url_filter.build_rule_table(spark, URL_RULES), model
    )


def embedding_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine threshold 0.93)."""
    return near_duplicate_vectors(
        read_table(spark, tables, "embeddings"), threshold=0.93
    )


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and output digest."""
    deduped = remove_repeated_strings(
        read_table(spark, tables, "documents"), window=100
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count bytes and word-piece tokens per document, and flag documents over the context length."""
    counts = read_table(spark, tables, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, "text", resolve_tokenizer_path("word_bpe_49k.json")).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's expected severity with a model fitted on the labelled documents."""
    severity = severity_model(spark, tables).severity(spark).alias("severity")
    scored = read_table(spark, tables, "documents").select("doc_id", severity)
    return scored.select("doc_id", "severity.*")


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    documents = read_table(spark, tables, "documents")
    token_ids = col("trip.token_ids")
    return documents.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def jaccard_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return find_similar_groups(
        read_table(spark, tables, "documents"), width=4, threshold=0.85
    )


def decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the best match."""
    documents, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark)
