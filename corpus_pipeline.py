"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
but the last preserve the input schema. Null text is treated as empty, text is never truncated, and
empty input produces empty output. From line deduplication onward, rows are deduplicated by ID; rows
with a null ID are excluded from comparisons and retained.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from ticketloom.llm.bpe import BytePairCodec
from ticketloom.llm.decontamination import drop_contaminated
from ticketloom.llm.jaccard_join import drop_near_duplicates
from ticketloom.llm.line_dedup import drop_repeated_lines
from ticketloom.llm.queries import BYTE_TOKENIZER, severity_model
from ticketloom.llm.stages import fingerprint_input_files, run_stages
from ticketloom.llm.tables import store
from ticketloom.llm.vocabulary import resolve_tokenizer_path
from ticketloom.sources.scratch import release
from ticketloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model fit on `sf_dir` labels."""
    return docs.filter(~severity_model(spark, sf_dir).severity(spark)["toxic"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that appear in an earlier document, and any documents emptied as a result."""
    deduped_df = drop_repeated_lines(docs, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and whether decoding restores its text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    return docs.select("doc_id", "text", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        "trip.token_ids",
        size("trip.token_ids").cast("long").alias("n_tokens"),
        (col("trip.decoded") == coalesce("text", lit(""))).alias("decodes_exactly"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = store(stage(spark, docs, sf_dir), name)
        release(previous_df)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> dict[str, DataFrame]:
    """Run all stages, checkpoint their outputs in `checkpoint_dir`, and return them by stage name.

    An interrupted run resumes after the last completed stage. If any input file has changed, all
    stages are rerun. Use a new directory after changing the stages or the tokenizer.
    """
    input_dfs = [
        read_table(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    stages = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    return run_stages(
        input_dfs[0], stages, checkpoint_dir, fingerprint_input_files(input_dfs)
    )
