"""Analyses of the stored clean table.

These follow the table's conventions rather than the reports': ids are verbatim, a null cohort is
its own group, reported hours are the fallback for missing dates, and ties round away from zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    when,
)

from ticketloom.functions.exact_mean import band_sum, magnitude_band, rounded_mean
from ticketloom.functions.labels import is_breached
from ticketloom.functions.rounding import (
    RoundingMode,
    high_precision_ratio,
    percent,
    round_decimal,
    rounded_percent,
)
from ticketloom.operators.quality import filter_resolved
from ticketloom.operators.retention import retention_long
from ticketloom.schemas import HORIZON

HOURS_COLUMN = "calc_resolution_hrs"
ROUNDING_MODE = RoundingMode.AWAY_FROM_ZERO


def cohort_sizes(table: DataFrame) -> DataFrame:
    """Count distinct users per cohort across all periods."""
    sizes = table.groupBy("cohort_month").agg(
        count_distinct("user_id").alias("cohort_size")
    )
    return sizes.orderBy("cohort_month")


def table_retention(table: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the percentage of each cohort's users with an incident, per period below `horizon`."""
    return (
        retention_long(table, horizon, ROUNDING_MODE)
        .withColumnRenamed("months_since_onboard", "month_number")
        .select(
            "cohort_month",
            "cohort_size",
            "month_number",
            "active_users",
            "retention_pct",
        )
        .orderBy("cohort_month", "month_number")
    )


def retention_checkpoint(table: DataFrame, base: int = 0, at: int = 6) -> DataFrame:
    """Compare each cohort's active users in periods `at` and `base`, lowest retention first.

    The two periods' users are counted independently, so retention can exceed 100 percent.
    """
    period = col("months_since_onboard")
    active_users = (
        table.filter(period.isin(base, at) & col("user_id").isNotNull())
        .select("cohort_month", period, "user_id")
        .distinct()
    )
    base_count = count_if(period == base)
    checkpoint_count = count_if(period == at)
    return (
        active_users.groupBy("cohort_month")
        .agg(
            base_count.alias(f"m{base}_users"),
            checkpoint_count.alias(f"m{at}_users"),
            rounded_percent(checkpoint_count, base_count, ROUNDING_MODE).alias(
                f"retention_at_m{at}_pct"
            ),
            (base_count - checkpoint_count).alias(f"users_lost_by_m{at}"),
        )
        .filter(col(f"m{base}_users") > 0)
        .orderBy(f"retention_at_m{at}_pct", "cohort_month")
    )


def _sums_by_band() -> Column:
    """Aggregate each non-null `band` and its `sum` into the map that `rounded_mean` expects."""
    entry = when(col("band").isNotNull(), struct("band", "sum"))
    return map_from_entries(collect_list(entry)).alias("sums")


def monthly_volume(table: DataFrame) -> DataFrame:
    """Return monthly incidents, users, breaches and mean hours, with changes from the previous row.

    Each incident is grouped once by user and once by the magnitude band of its hours, in one pass.
    """
    by_user = col("by_user")
    monthly_stats = (
        table.dropna(subset="incident_month")
        .withColumn("by_user", explode(lit([True, False])))
        .withColumn(HOURS_COLUMN, when(~by_user, col(HOURS_COLUMN)))
        .groupBy(
            "incident_month",
            when(by_user, col("user_id")).alias("user_id"),
            when(~by_user, magnitude_band(HOURS_COLUMN)).alias("band"),
        )
        .agg(
            count_if(by_user).alias("incidents"),
            count_if(by_user & is_breached()).alias("breaches"),
            band_sum(HOURS_COLUMN).alias("sum"),
        )
        .groupBy("incident_month")
        .agg(
            F.sum("incidents").alias("total_incidents"),
            count("user_id").alias("active_users"),
            F.sum("breaches").alias("sla_breached_count"),
            _sums_by_band(),
        )
        .withColumn("avg_resolution_hrs", rounded_mean("sums"))
        .drop("sums")
    )
    month_window = Window.orderBy("incident_month")
    total = col("total_incidents")
    hours = col("avg_resolution_hrs")
    previous_total = lag(total).over(month_window)
    changes = {
        "mom_change_pct": rounded_percent(
            total - previous_total, previous_total, ROUNDING_MODE
        ),
        "resolution_hrs_delta": round_decimal(
            hours - lag(hours).over(month_window), ROUNDING_MODE
        ),
    }
    return monthly_stats.withColumns(changes).orderBy("incident_month")


def rolling_breach_rate(table: DataFrame, smoothing: int = 3) -> DataFrame:
    """Return the monthly breach rate and a rolling mean of the last `smoothing` unrounded rates."""
    monthly_counts = (
        table.dropna(subset="incident_month")
        .groupBy("incident_month")
        .agg(count("*").alias("total"), count_if(is_breached()).alias("breached"))
    )
    rolling_window = Window.orderBy("incident_month").rowsBetween(1 - smoothing, 0)
    breached = col("breached")
    total = col("total")
    # Reducing the scale restores rounding ties in sums of repeating decimals such as 1/3 and 1/6.
    rate_sum = (
        F.sum(high_precision_ratio(breached, total))
        .over(rolling_window)
        .cast("decimal(28, 22)")
    )
    rolling_mean = rounded_percent(
        rate_sum, count("*").over(rolling_window), ROUNDING_MODE
    )
    rates = {
        "breach_rate_pct": rounded_percent(breached, total, ROUNDING_MODE),
        f"rolling_{smoothing}m_breach_pct": rolling_mean,
    }
    return monthly_counts.withColumns(rates).orderBy("incident_month")


def table_resolution_quality(table: DataFrame) -> DataFrame:
    """Return each cohort's resolved incident count, mean, min and max hours, and breach rate."""
    cohorts = (
        filter_resolved(table, HOURS_COLUMN)
        .groupBy("cohort_month", magnitude_band(HOURS_COLUMN))
        .agg(
            band_sum(HOURS_COLUMN).alias("sum"),
            F.min(HOURS_COLUMN).alias("least"),
            F.max(HOURS_COLUMN).alias("most"),
            count_if(is_breached()).alias("breaches"),
        )
        .groupBy("cohort_month")
        .agg(
            F.sum("sum.count").alias("total_resolved"),
            _sums_by_band(),
            round_decimal(F.min("least"), ROUNDING_MODE).alias("min_hrs"),
            round_decimal(F.max("most"), ROUNDING_MODE).alias("max_hrs"),
            F.sum("breaches").alias("breaches"),
        )
    )
    return cohorts.select(
        "cohort_month",
        "total_resolved",
        rounded_mean("sums").alias("avg_resolution_hrs"),
        "min_hrs",
        "max_hrs",
        "breaches",
        rounded_percent(col("breaches"), col("total_resolved"), ROUNDING_MODE).alias(
            "breach_rate_pct"
        ),
    ).orderBy("cohort_month")


def top_users(table: DataFrame, places: int = 3) -> DataFrame:
    """Return each cohort's top users by incident count; ties share a rank and can add extra rows.

    Spark also applies the rank filter before the shuffle, so each task shuffles only its top rows.
    """
    counts = table.groupBy("cohort_month", "user_id").agg(
        count("*").alias("incident_count")
    )
    rank = F.rank().over(
        Window.partitionBy("cohort_month").orderBy(desc("incident_count"))
    )
    return (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= places)
        .select(*counts.columns, col("rank").cast("long").alias("rank_in_cohort"))
        .orderBy("cohort_month", "rank_in_cohort", "user_id")
    )


def group_scorecard(table: DataFrame) -> DataFrame:
    """Return mean hours, breach and reopen rates, and breach rank by month and assignment group."""
    resolved = count("*")
    breaches = count_if(is_breached())
    group_stats = (
        filter_resolved(table, HOURS_COLUMN)
        .dropna(subset="incident_month")
        .groupBy("incident_month", "assignment_group")
        .agg(
            resolved.alias("resolved"),
            avg(HOURS_COLUMN).alias("avg_hrs"),
            percent(breaches, resolved).alias("breach_rate_pct"),
            percent(count_if(col("reopen_count") > 0), resolved).alias(
                "reopen_rate_pct"
            ),
            high_precision_ratio(breaches, resolved).alias("share"),
        )
    )
    rank_window = Window.partitionBy("incident_month").orderBy(desc("share"))
    return group_stats.withColumn(
        "breach_rank", F.rank().over(rank_window).cast("long")
    ).drop("share")
