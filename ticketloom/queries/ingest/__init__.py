"""CSV ingestion queries over the lines archived in the `export_lines` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, lit

from ticketloom.operators.csv_records import to_raw_table
from ticketloom.operators.summaries import unpivot_reports
from ticketloom.plans.ingest import IngestResult, ingest_csv
from ticketloom.plans.reporting import CLEAN_EXPORT, ReportingRun, run_reporting
from ticketloom.schemas import CLEAN_INCIDENTS, INCIDENT_COLUMNS, REPORT_KEYS
from ticketloom.sources.line_archive import archived_lines, restore_files
from ticketloom.sources.scratch import scratch_folder
from ticketloom.sources.tables import read_table


def _ingest_archive(spark: SparkSession, tables: str) -> IngestResult:
    archive = read_table(spark, tables, "export_lines")
    return ingest_csv(
        archived_lines(archive), f"{scratch_folder(spark, 'csv-ingest')}/raw"
    )


def csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each CSV record's file name, line number and parsed columns or reject reason."""
    records = _ingest_archive(spark, tables).rows
    return records.select("file_name", "line_no", "reject_reason", *INCIDENT_COLUMNS)


def csv_raw_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build a raw incident table from the accepted CSV records, numbered in arrival order."""
    return to_raw_table(_ingest_archive(spark, tables).accepted)


def _run_reporting_on_archive(
    spark: SparkSession, tables: str, keep_extra: bool = False
) -> ReportingRun:
    scratch_dir = scratch_folder(spark, "reporting")
    restore_files(read_table(spark, tables, "export_lines"), f"{scratch_dir}/input")
    return run_reporting(
        spark, f"{scratch_dir}/input", f"{scratch_dir}/output", keep_extra=keep_extra
    )


def csv_to_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the reporting job on the archive and return unpivoted reports and the clean row count."""
    run = _run_reporting_on_archive(spark, tables)
    row_count_df = spark.range(1).select(
        lit("all").alias("of"), lit(run.rows[CLEAN_EXPORT]).alias("rows")
    )
    return unpivot_reports(
        run.exports | {CLEAN_EXPORT: row_count_df}, REPORT_KEYS | {CLEAN_EXPORT: ["of"]}
    )


def csv_column_passthrough(spark: SparkSession, tables: str) -> DataFrame:
    """Return the clean export with each row's non-null extra columns as name and value arrays."""
    run = _run_reporting_on_archive(spark, tables, keep_extra=True)
    export_df = run.exports[CLEAN_EXPORT]
    extra_names = lit(list(run.extra_columns)).cast("array<string>").alias("name")
    extra_values = (
        array(export_df.columns[len(CLEAN_INCIDENTS) :])
        .cast("array<string>")
        .alias("value")
    )
    non_null_extras = F.filter(
        arrays_zip(extra_names, extra_values), lambda entry: entry["value"].isNotNull()
    )
    return export_df.select(
        *CLEAN_INCIDENTS.names,
        non_null_extras["name"].alias("extra_names"),
        non_null_extras["value"].alias("extra_values"),
    )
