"""Ingestion jobs that split incoming rows into accepted and quarantined records.

The two sets are partitions of one table produced by a single write, so every row is in exactly one
of them and a rerun overwrites both.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from ticketloom.operators.csv_records import parse_records
from ticketloom.operators.validation import with_broken_rules
from ticketloom.sources.csv_files import pinned_splits, read_lines
from ticketloom.sources.scratch import scratch_scope
from ticketloom.sources.tables import overwrite_table

ACCEPTED, QUARANTINED = "accepted", "quarantined"


@dataclass(frozen=True)
class IngestResult:
    """A stored table with the partitions `outcome=accepted` and `outcome=quarantined`."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(col("outcome") == ACCEPTED).drop("outcome")

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.filter(col("outcome") == QUARANTINED).drop("outcome")


def with_outcome(df: DataFrame, is_valid: Column) -> DataFrame:
    """Add the `outcome` partition column, marking each row as accepted or quarantined."""
    return df.withColumn("outcome", when(is_valid, ACCEPTED).otherwise(QUARANTINED))


def _write_with_quarantine(df: DataFrame, is_valid: Column, path: str) -> IngestResult:
    return IngestResult(
        overwrite_table(with_outcome(df, is_valid), path, partition_by=["outcome"])
    )


def ingest_csv(lines: DataFrame, path: str, keep_extra: bool = False) -> IngestResult:
    """Write numbered CSV lines as raw records, quarantining bad ones with their text and reason."""
    return _write_with_quarantine(
        parse_records(lines, keep_extra), col("reject_reason").isNull(), path
    )


def ingest_files(
    spark: SparkSession, folder: str, path: str, keep_extra: bool = False
) -> IngestResult:
    """Run `ingest_csv` directly on a folder of CSV files, without a staging copy."""
    with scratch_scope(), pinned_splits(spark):
        return ingest_csv(read_lines(spark, folder), path, keep_extra)


def validate_incidents(raw: DataFrame, path: str) -> IngestResult:
    """Write raw rows unchanged, quarantining invalid ones with the names of the failed rules."""
    return _write_with_quarantine(
        with_broken_rules(raw), array_size("broken_rules") == 0, path
    )
