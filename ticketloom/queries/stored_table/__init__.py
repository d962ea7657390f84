"""Analyst queries that audit the raw table, then rebuild and analyse the stored clean table."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import profiling, summaries, table_analyses, table_cleaning
from ticketloom.plans.table_analysis import run_table_analysis
from ticketloom.queries.inputs import read_raw_incidents, read_table_incidents
from ticketloom.schemas import TIME_COLUMNS
from ticketloom.sources.scratch import scratch_folder
from ticketloom.sources.tables import overwrite_table


def raw_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Run all six raw table audits and return their counts in long format."""
    return profiling.raw_profile(read_raw_incidents(spark, tables))


def duplicate_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw row count, the distinct incident ID count and their difference."""
    return profiling.duplicate_audit(read_raw_incidents(spark, tables))


def blank_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count blank values in each of the raw table's seven key fields."""
    return profiling.blank_audit(read_raw_incidents(spark, tables))


def priority_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per raw priority value, most frequent first."""
    return profiling.value_counts(read_raw_incidents(spark, tables), "priority")


def state_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per raw state value, most frequent first."""
    return profiling.value_counts(read_raw_incidents(spark, tables), "state")


def cohort_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count users and rows per raw cohort label."""
    return profiling.cohort_distribution(read_raw_incidents(spark, tables))


def resolved_missing_date(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw rows that are resolved or closed but have no resolution date."""
    return profiling.resolved_missing_date(read_raw_incidents(spark, tables))


def date_text_rewrite(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite raw date strings in ISO order and extract the date parts of `opened_at`."""
    rewritten_df = table_cleaning.rewrite_dates(read_raw_incidents(spark, tables))
    return rewritten_df.select(
        "ingest_seq", *TIME_COLUMNS, *table_cleaning.CALENDAR_COLUMNS
    )


def label_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize the six raw label columns using the stored table's rules."""
    label_columns = [
        "priority",
        "state",
        "sla_breached",
        "category",
        "assignment_group",
        "location",
    ]
    return table_cleaning.normalize_labels(read_raw_incidents(spark, tables)).select(
        "ingest_seq", *label_columns
    )


def number_coerce(spark: SparkSession, tables: str) -> DataFrame:
    """Coerce each raw row's period, reported hours and reopen count to numeric types."""
    coerced_df = table_cleaning.coerce_numbers(read_raw_incidents(spark, tables))
    return coerced_df.select(
        "ingest_seq", "months_since_onboard", "resolution_hrs", "reopen_count"
    )


def clean_table(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the clean table from the raw table and read it back from storage."""
    path = f"{scratch_folder(spark, 'clean-table')}/clean_table"
    return overwrite_table(read_table_incidents(spark, tables), path)


def clean_verification(spark: SparkSession, tables: str) -> DataFrame:
    """Return the clean table's row, user and cohort counts and its date range."""
    return summaries.clean_verification(read_table_incidents(spark, tables))


def cohort_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the users in each onboarding cohort."""
    return table_analyses.cohort_sizes(read_table_incidents(spark, tables))


def table_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each cohort raising incidents in each of its first twelve months."""
    return table_analyses.table_retention(read_table_incidents(spark, tables))


def retention_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each cohort's active users in month 6 with month 0, largest drop first."""
    return table_analyses.retention_checkpoint(read_table_incidents(spark, tables))


def monthly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly incidents, users, breaches and mean hours, with month-over-month change."""
    return table_analyses.monthly_volume(read_table_incidents(spark, tables))


def table_resolution_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cohort resolution hours and breach rate, using reported hours if dates are missing."""
    return table_analyses.table_resolution_quality(read_table_incidents(spark, tables))


def top_users(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three users by incident count in each cohort, including ties."""
    return table_analyses.top_users(read_table_incidents(spark, tables))


def rolling_breach_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the monthly breach rate and its three-month moving average."""
    return table_analyses.rolling_breach_rate(read_table_incidents(spark, tables))


def group_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly resolution time, breach rate, reopen rate and rank per assignment group."""
    return table_analyses.group_scorecard(read_table_incidents(spark, tables))


def table_analysis_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the table analysis job and return the row count and control total of each analysis."""
    run = run_table_analysis(
        read_raw_incidents(spark, tables), scratch_folder(spark, "table-analysis")
    )
    return run.control_totals()
