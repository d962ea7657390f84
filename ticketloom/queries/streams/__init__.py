"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans.stored_reports import StoredRetention, StoredTrend
from ticketloom.schemas import INCIDENT_FEED, RAW_INCIDENTS
from ticketloom.sources.csv_files import read_text
from ticketloom.sources.line_archive import restore_files
from ticketloom.sources.scratch import scratch_folder
from ticketloom.sources.tables import read_table, table_path
from ticketloom.streaming.csv_ingest import CsvIngestStream
from ticketloom.streaming.incidents import (
    CleanIncidentStream,
    OverdueStream,
    ReportStream,
)
from ticketloom.streaming.inputs import replay_table, state_partitions_for
from ticketloom.streaming.monitors import BreachWindowStream, BurstStream

REPLAY_BATCHES = 3


def _replay_extract(spark: SparkSession, tables: str) -> DataFrame:
    return replay_table(
        spark, table_path(tables, "incidents_raw"), RAW_INCIDENTS, REPLAY_BATCHES
    )


def _replay_feed(spark: SparkSession, tables: str) -> DataFrame:
    return replay_table(
        spark, table_path(tables, "incident_feed"), INCIDENT_FEED, REPLAY_BATCHES
    )


def _state_partitions(
    spark: SparkSession, tables: str, name: str = "incident_feed"
) -> int:
    return state_partitions_for(read_table(spark, tables, name))


def stream_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest CSV files as they arrive and return accepted and rejected line counts per file."""
    scratch_dir = scratch_folder(spark, "csv-stream")
    landing_dir = f"{scratch_dir}/landing"
    restore_files(read_table(spark, tables, "export_lines"), landing_dir)
    file_count = len(read_text(spark, landing_dir).inputFiles())
    job = CsvIngestStream(spark, f"{scratch_dir}/output", landing_dir)
    return job.catch_up(
        job.arrivals(files_per_batch=max(1, math.ceil(file_count / REPLAY_BATCHES)))
    )


def stream_clean_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and deduplicate the streaming feed into a stored table."""
    job = CleanIncidentStream(spark, scratch_folder(spark, "clean-stream"))
    return job.catch_up(_replay_feed(spark, tables), _state_partitions(spark, tables))


def stream_monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the monthly trend report from a stream of raw incidents."""
    job = ReportStream(spark, scratch_folder(spark, "trend-stream"), StoredTrend)
    return job.catch_up(
        _replay_extract(spark, tables),
        _state_partitions(spark, tables, "incidents_raw"),
    )


def stream_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the retention matrix from a stream of raw incidents."""
    job = ReportStream(
        spark, scratch_folder(spark, "retention-stream"), StoredRetention
    )
    return job.catch_up(
        _replay_extract(spark, tables),
        _state_partitions(spark, tables, "incidents_raw"),
    )


def stream_breach_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the feed's breach rate per priority over 24-hour windows sliding every six hours."""
    job = BreachWindowStream(spark, scratch_folder(spark, "breach-stream"))
    return job.catch_up(_replay_feed(spark, tables), _state_partitions(spark, tables))


def stream_user_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect bursts of three or more incidents from one user, such as alert storms."""
    job = BurstStream(spark, scratch_folder(spark, "burst-stream"))
    return job.catch_up(_replay_feed(spark, tables), _state_partitions(spark, tables))


def stream_overdue_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Track open incidents that have exceeded their SLA target."""
    sla_targets = read_table(spark, tables, "sla_targets")
    job = OverdueStream(spark, scratch_folder(spark, "overdue-stream"), sla_targets)
    return job.catch_up(_replay_feed(spark, tables), _state_partitions(spark, tables))
