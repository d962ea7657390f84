"""Service desk performance queries: workload, resolution time, breaches and repeat incidents."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import breach_rates, quality, repeats, workload
from ticketloom.queries.inputs import read_clean_incidents, materialize_clean_incidents
from ticketloom.sources.scratch import materialize


def daily_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Count open incidents per priority at the end of each day."""
    return workload.daily_backlog(read_clean_incidents(spark, tables))


def volume_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect daily volume spikes per category against a trailing four-week baseline."""
    return workload.volume_spikes(read_clean_incidents(spark, tables))


def resolution_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 resolution hours per cohort."""
    return quality.resolution_percentiles(read_clean_incidents(spark, tables))


def resolution_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the survival curve (share unresolved after each hour), including open incidents."""
    clean = materialize_clean_incidents(
        spark, tables, "priority", "state", "opened_at", "resolved_at"
    )
    return quality.resolution_survival(clean)


def quality_trend_slopes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute trend slopes for resolution hours and breach rate, per priority and overall."""
    return quality.quality_trend_slopes(read_clean_incidents(spark, tables))


def repeat_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Find incidents that follow another with the same user and category within a week."""
    return repeats.repeat_incidents(read_clean_incidents(spark, tables))


def cohort_breach_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cohort breach rates with 95% confidence intervals and flag significant outliers."""
    report = quality.resolution_quality(read_clean_incidents(spark, tables))
    return breach_rates.cohort_breach_intervals(materialize(report, "quality"))


def breach_rate_change(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each month's breach rate change into priority mix and performance effects."""
    return breach_rates.breach_rate_change(read_clean_incidents(spark, tables))
