"""Streaming ingestion of CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from ticketloom.operators.csv_records import build_file_ledger, parse_records
from ticketloom.operators.dedup import keep_first
from ticketloom.plans.ingest import ACCEPTED, QUARANTINED, with_outcome
from ticketloom.schemas import CSV_RECORDS, LONG, TEXT, schema
from ticketloom.sources.csv_files import (
    index_splits,
    number_lines,
    skipped_files,
    stream_text,
    with_position,
)
from ticketloom.sources.loads import LoadFolder, LoadLog
from ticketloom.streaming.job import StreamJob

_LEDGER_SCHEMA = schema(
    file_name=TEXT,
    accepted=LONG,
    bad_header=LONG,
    bad_line=LONG,
    incident_ids=LONG,
    batch=LONG,
)


class CsvIngestStream(StreamJob):
    """Ingests each file in `landing_folder` exactly once and maintains a per-file ledger."""

    def __init__(self, spark: SparkSession, folder: str, landing_folder: str):
        super().__init__(spark, folder)
        self.landing_folder = landing_folder
        self._records = LoadFolder(spark, f"{folder}/raw", CSV_RECORDS)
        self._ledger = LoadLog(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return the job's input stream and log any files that it will skip."""
        skipped_files(self.spark, self.landing_folder)
        return stream_text(self.spark, self.landing_folder, files_per_batch)

    def accepted(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the accepted raw records with their source file and line number."""
        return self._records.read(batch_ids, f"outcome={ACCEPTED}")

    def quarantined(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the quarantined lines with their text and reject reason."""
        return self._records.read(batch_ids, f"outcome={QUARANTINED}")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Input splits are planned once per batch, so both scans see the same line positions.
        lines = with_position(batch_df)
        splits = index_splits(lines, self.landing_folder)
        records = parse_records(number_lines(lines, splits))
        is_valid = col("reject_reason").isNull()
        self._records.write(with_outcome(records, is_valid), batch_id, ["outcome"])

        # Recompute the counts of a multipart file over every batch that contained one of its parts.
        existing_entries = self._ledger.read().join(splits, "file_name", "left_semi")
        batch_ids = [
            batch_id,
            *(
                row["batch"]
                for row in existing_entries.select("batch").distinct().collect()
            ),
        ]
        stored_records = self.accepted(batch_ids).unionByName(
            self.quarantined(batch_ids)
        )
        ledger = build_file_ledger(
            stored_records.join(splits, "file_name", "left_semi"), splits
        )
        self._ledger.append(ledger.withColumn("batch", lit(batch_id)), batch_id)

    def compact(self) -> None:
        self._ledger.compact()

    def result(self) -> DataFrame:
        return keep_first(self._ledger.read(), ["file_name"], [desc("batch")]).drop(
            "batch"
        )
