"""Incident state history and late-arrival auditing, derived from the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    make_dt_interval,
    posexplode,
    struct,
    when,
)

from ticketloom.functions.dates import SECONDS_PER_HOUR, seconds_between
from ticketloom.functions.labels import is_open
from ticketloom.functions.months import month_index
from ticketloom.operators.cleaning import DEFAULT_RULES, normalize_values
from ticketloom.operators.hot_keys import HOT_KEY_ROWS, split_hot_keys
from ticketloom.operators.running import RunningAggregator, over_slices, over_window

TRACKED_FIELDS = ("state", "priority", "assignment_group")


def _build_versions(messages: DataFrame, running_agg: RunningAggregator) -> DataFrame:
    keys = ["incident_id"]
    order_by = ["updated_at", "feed_seq"]
    tracked = struct(*TRACKED_FIELDS)
    previous_agg = {"previous": (F.max, struct(*order_by, tracked.alias("tracked")))}
    change_flag = col("opens")
    flagged = (
        running_agg(messages, keys, order_by, previous_agg)
        .withColumn(
            "opens", (~tracked.eqNullSafe(col("previous.tracked"))).cast("long")
        )
        .drop("previous")
    )
    numbered = running_agg(
        flagged, keys, order_by, {"opened_before": (F.sum, change_flag)}
    )
    version = coalesce("opened_before", lit(0)) + change_flag
    # A message that starts a version is also assigned to the previous one to set its `valid_to`.
    versions = when((change_flag == 1) & (version > 1), array(version, version - 1))
    is_member = col("role") == 0
    return (
        numbered.select(
            "*",
            posexplode(versions.otherwise(array(version))).alias("role", "version_no"),
        )
        .groupBy("incident_id", "version_no")
        .agg(
            *(F.max(when(is_member, col(name))).alias(name) for name in TRACKED_FIELDS),
            F.min("updated_at").alias("valid_from"),
            F.max(when(~is_member, col("updated_at"))).alias("valid_to"),
            count_if(is_member).alias("messages"),
        )
    )


def state_history(feed: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of each incident's state, priority and assignment group.

    Messages are ordered by `updated_at`, not by arrival. Those missing `updated_at` or an id are
    skipped. Incidents with more than `hot_rows` messages are distributed across multiple tasks.
    """
    is_valid = (
        col("updated_at").isNotNull() & DEFAULT_RULES.text("incident_id").isNotNull()
    )
    normalized = normalize_values(feed.filter(is_valid))
    messages = normalized.select(
        "incident_id", "updated_at", "feed_seq", *TRACKED_FIELDS
    )
    non_hot, hot = split_hot_keys(messages, ["incident_id"], hot_rows)
    history = _build_versions(
        non_hot.repartition("incident_id").distinct(), over_window
    )
    return (
        history
        if hot is None
        else history.unionByName(_build_versions(hot.distinct(), over_slices))
    )


def late_arrival_audit(feed: DataFrame, late_hours: int = 24) -> DataFrame:
    """Count rows and distinct, untimestamped, late and backdated messages per batch.

    A message is late if its `updated_at` is more than `late_hours` behind that of any message sent
    before it. It is backdated if its incident was opened before the month of the batch.
    """
    messages = (
        normalize_values(feed)
        .withColumn("month", month_index(col("opened_at")))
        .groupBy("feed_seq", "batch_date", "updated_at", "month")
        .agg(count("*").alias("copies"))
    )
    updated_at = col("updated_at")
    with_max_time = over_slices(
        messages, [], ["feed_seq"], {"newest_before": (F.max, updated_at)}
    )
    is_late = col("newest_before") - updated_at > make_dt_interval(
        hours=lit(late_hours)
    )
    backdated_month = when(col("month") < month_index(col("batch_date")), col("month"))
    return with_max_time.groupBy("batch_date").agg(
        F.sum("copies").alias("delivered"),
        count("*").alias("messages"),
        count_if(updated_at.isNull()).alias("untimed"),
        count_if(is_late).alias("late"),
        count(backdated_month).alias("backdated"),
        count_distinct(backdated_month).alias("months_touched"),
    )


def time_in_state(history: DataFrame) -> DataFrame:
    """Aggregate the time incidents spend in each open state, by assignment group.

    Uses only completed intervals from `state_history`. Returns the interval count, incident count,
    total hours and hours per incident.
    """
    seconds = seconds_between(col("valid_from"), col("valid_to")).cast("decimal(18, 0)")
    return (
        history.filter(is_open() & col("valid_to").isNotNull())
        .groupBy("assignment_group", "state")
        .agg(
            count("*").alias("stretches"),
            count_distinct("incident_id").alias("incidents"),
            (F.sum(seconds).cast("double") / SECONDS_PER_HOUR).alias("total_hrs"),
        )
        .withColumn("hrs_per_incident", col("total_hrs") / col("incidents"))
    )
