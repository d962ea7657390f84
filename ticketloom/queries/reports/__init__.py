"""Reporting queries: clean incidents, the retention, trend and quality reports, and summaries."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import quality, retention, summaries, trends
from ticketloom.plans.reporting import build_report
from ticketloom.queries.inputs import (
    read_clean_incidents,
    read_raw_incidents,
    materialize_clean_incidents,
)
from ticketloom.schemas import CLEAN_INCIDENTS, REPORT_INPUTS
from ticketloom.sources.exports import export_and_read
from ticketloom.sources.scratch import scratch_folder


def _build_retention_wide(clean: DataFrame) -> DataFrame:
    return retention.retention_wide(retention.retention_long(clean))


def clean_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Export the cleaned, deduplicated incidents to CSV and read them back."""
    path = f"{scratch_folder(spark, 'clean-incidents')}/clean_incidents"
    return export_and_read(read_clean_incidents(spark, tables), path, CLEAN_INCIDENTS)


def retention_long(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each cohort's retention over its first twelve months, in long format."""
    return build_report("retention_long", read_clean_incidents(spark, tables))


def retention_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Build the retention matrix with one row per cohort and one column per month."""
    return build_report("retention_wide", read_clean_incidents(spark, tables))


def monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly volume, users, mean hours, breach rate, MoM change and rolling breach rate."""
    return build_report("monthly_trend", read_clean_incidents(spark, tables))


def resolution_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute timestamp-based resolution hours and breach rate of resolved incidents per cohort."""
    return build_report("resolution_quality", read_clean_incidents(spark, tables))


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return a reporting run's incident, user and cohort counts and its month range."""
    return summaries.run_summary(read_clean_incidents(spark, tables))


def run_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows at each stage of a reporting run, from raw input to each export."""
    clean = materialize_clean_incidents(spark, tables, *REPORT_INPUTS)
    return summaries.stage_counts(
        read_raw_incidents(spark, tables),
        clean,
        retention.retention_long(clean),
        trends.monthly_trend(clean),
        quality.resolution_quality(clean),
    )


def retention_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each cohort's retention drop from month 0 to month 6, in percentage points."""
    return retention.retention_drop(
        _build_retention_wide(read_clean_incidents(spark, tables))
    ).orderBy("cohort_month")


def best_retained_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cohort with the smallest retention drop from month 0 to month 6."""
    retention_drops = retention.retention_drop(
        _build_retention_wide(read_clean_incidents(spark, tables))
    )
    return summaries.best_retained_cohort(retention_drops)


def recent_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return volume, breach rate and mean resolution hours for the last six months."""
    return summaries.recent_trend(
        trends.monthly_trend(read_clean_incidents(spark, tables))
    )


def top_breach_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three cohorts by breach rate, with their mean resolution hours."""
    return summaries.top_breach_cohorts(
        quality.resolution_quality(read_clean_incidents(spark, tables))
    )


def key_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return seven key findings from the retention, trend and quality reports."""
    clean = materialize_clean_incidents(spark, tables, *REPORT_INPUTS)
    return summaries.key_findings(
        _build_retention_wide(clean),
        trends.monthly_trend(clean),
        quality.resolution_quality(clean),
    )
