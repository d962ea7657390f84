"""Retention variants and user activity queries."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import ranking, retention_variants, user_activity
from ticketloom.queries.inputs import read_clean_incidents
from ticketloom.sources.tables import read_table


def first_order_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the customer retention matrix, with cohorts based on first order month."""
    orders = read_table(spark, tables, "orders")
    return retention_variants.first_activity_retention(
        orders, "o_custkey", "o_orderdate"
    )


def weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly retention, with cohorts based on each user's first incident."""
    return retention_variants.weekly_retention(read_clean_incidents(spark, tables))


def roster_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention over all onboarded users, including those without incidents."""
    roster = read_table(spark, tables, "user_roster")
    return retention_variants.roster_retention(
        read_clean_incidents(spark, tables), roster
    )


def unbounded_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute unbounded (active that month or later) and consecutive-month retention per cohort."""
    return retention_variants.unbounded_retention(read_clean_incidents(spark, tables))


def retention_by_first_incident(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention by the priority and SLA outcome of each user's first incident."""
    return retention_variants.retention_by_first_incident(
        read_clean_incidents(spark, tables)
    )


def user_growth_accounting(spark: SparkSession, tables: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per month."""
    return user_activity.user_growth_accounting(read_clean_incidents(spark, tables))


def user_activity_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each user's activity span, active months, longest streak and longest gap."""
    return user_activity.user_activity_streaks(read_clean_incidents(spark, tables))


def user_volume_deciles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each user decile's share of incident volume."""
    return ranking.user_volume_deciles(read_clean_incidents(spark, tables))


def rolling_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active user counts."""
    return user_activity.rolling_active_users(read_clean_incidents(spark, tables))


def retention_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the retention matrix for each department in the roster."""
    clean = read_clean_incidents(spark, tables)
    roster = read_table(spark, tables, "user_roster")
    return retention_variants.retention_by_attribute(clean, roster, "department")


def pooled_retention_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a pooled retention curve, using only cohorts old enough for each period."""
    return retention_variants.pooled_retention_curve(
        read_clean_incidents(spark, tables)
    )
