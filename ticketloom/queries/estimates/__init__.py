"""Approximate and model-based queries: sketches, predictions, segments and matrix completion."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.models import (
    forecast,
    incident_outcomes,
    matrix_completion,
    segments,
    user_return,
)
from ticketloom.operators import sketches
from ticketloom.operators.retention import retention_long
from ticketloom.queries.inputs import read_clean_incidents, read_raw_incidents
from ticketloom.sources.scratch import scratch_folder
from ticketloom.sources.tables import overwrite_table


def approx_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the retention matrix using approximate distinct counts."""
    return sketches.approx_retention(read_clean_incidents(spark, tables))


def approx_active_users_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct users per month, quarter, year and overall from stored monthly sketches."""
    path = f"{scratch_folder(spark, 'user-sketches')}/monthly_users"
    monthly_sketches = overwrite_table(
        sketches.monthly_user_sketches(read_clean_incidents(spark, tables)), path
    )
    return sketches.active_users_rollup(monthly_sketches)


def approx_resolution_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and tail quantiles of resolution hours per month and priority."""
    return sketches.approx_resolution_quantiles(read_clean_incidents(spark, tables))


def approx_heavy_users(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters (users with at least 0.2% of raw rows) without counting every user."""
    return sketches.find_heavy_users(read_raw_incidents(spark, tables))


def retention_matrix_completion(spark: SparkSession, tables: str) -> DataFrame:
    """Complete the retention matrix by imputing the unobserved cells of recent cohorts."""
    return matrix_completion.complete_retention(
        retention_long(read_clean_incidents(spark, tables))
    )


def breach_risk_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict breach probability at opening time for each incident in the last six months."""
    return incident_outcomes.predict_breach_risk(read_clean_incidents(spark, tables))


def resolution_hours_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict resolution hours at opening time for each incident in the last six months."""
    return incident_outcomes.predict_resolution_hours(
        read_clean_incidents(spark, tables)
    )


def m6_return_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that a user is active in month 6 from their first three months."""
    return user_return.predict_month_six_return(read_clean_incidents(spark, tables))


def user_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Group users into four segments by activity pattern in their first twelve months."""
    return segments.segment_users(read_clean_incidents(spark, tables))


def volume_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each assignment group's volume for the last three months from earlier months."""
    return forecast.forecast_volume(read_clean_incidents(spark, tables))
