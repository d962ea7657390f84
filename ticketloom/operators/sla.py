"""Compare incidents against the SLA target in effect on the day they were opened."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lag, lead, when

from ticketloom.functions.dates import SECONDS_PER_HOUR
from ticketloom.functions.labels import is_breached, is_open
from ticketloom.operators.joins import Lookup
from ticketloom.operators.quality import filter_resolved


def with_sla_target(incidents: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `target_hrs` with an as-of join on priority and opening date; null if no target applied.

    Each incident matches exactly one version: the one in effect, or else the first with null hours.
    """
    version_window = Window.partitionBy("priority").orderBy("valid_from")
    versions = targets.select(
        "priority",
        "valid_from",
        "target_hrs",
        lag("valid_from").over(version_window).alias("previous_from"),
        lead("valid_from").over(version_window).alias("next_from"),
    )

    def opened_on_or_after(date_col: str) -> Column:
        return (col("opened_at").cast("date") >= col(date_col)).eqNullSafe(True)

    is_first_version = col("previous_from").isNull()
    return (
        Lookup(versions, ["priority"])
        .joined_to(incidents, "left")
        .filter(
            (opened_on_or_after("valid_from") | is_first_version)
            & ~opened_on_or_after("next_from")
        )
        .withColumn(
            "target_hrs", when(opened_on_or_after("valid_from"), col("target_hrs"))
        )
        .select(*incidents.columns, "target_hrs")
    )


def sla_flag_audit(clean: DataFrame, targets: DataFrame) -> DataFrame:
    """Count resolved incidents by month, priority and whether the SLA flag matches their hours."""
    exceeds_target = col("resolution_hrs_calc") > col("target_hrs")
    verdict = (
        when(col("target_hrs").isNull(), "no_target")
        .when(col("sla_breached").isNull(), "unflagged")
        .when(is_breached() == exceeds_target, "agrees")
        .when(is_breached(), "false_breach")
        .otherwise("missed_breach")
    )
    return (
        with_sla_target(filter_resolved(clean), targets)
        .groupBy("incident_month", "priority", verdict.alias("verdict"))
        .agg(count("*").alias("incidents"))
    )


def overdue_incidents(
    incidents: DataFrame, targets: DataFrame, now: Column
) -> DataFrame:
    """Return the open incidents whose age exceeds their SLA target as of `now`."""
    age_seconds = (now - col("opened_at")).cast("decimal(20, 6)").cast("double")
    open_incidents = incidents.filter(is_open()).select(
        "incident_id", "priority", "state", "opened_at"
    )
    return (
        with_sla_target(open_incidents, targets)
        .withColumn("age_hrs", age_seconds / SECONDS_PER_HOUR)
        .filter(col("age_hrs") > col("target_hrs"))
    )
