"""Confidence intervals for breach rates and mix/performance decomposition of monthly changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    least,
    lit,
    sqrt,
    when,
)

from ticketloom.functions.labels import is_breached
from ticketloom.functions.rounding import percent


def cohort_breach_intervals(quality: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute the Wilson interval of each cohort's breach rate and compare it to the overall rate.

    Ranking by rate tends to put the smallest cohorts first. A cohort is `above` or `below` only
    if its whole interval is, and `typical` otherwise. The quality report is read twice.
    """
    n = col("total_resolved")
    breaches = least("sla_breaches", "total_resolved")
    cohorts = quality.filter(n > 0)
    overall_rate = cohorts.select(percent(F.sum(breaches), F.sum(n))).scalar()
    centre = breaches + z**2 / 2
    margin = z * sqrt(breaches * (1 - breaches / n) + z**2 / 4)
    bounds = {
        "low_pct": when(breaches > 0, percent(centre - margin, n + z**2)).otherwise(
            0.0
        ),
        "high_pct": when(breaches < n, percent(centre + margin, n + z**2)).otherwise(
            100.0
        ),
        "overall_pct": overall_rate,
    }
    standing = (
        when(col("low_pct") > col("overall_pct"), "above")
        .when(col("high_pct") < col("overall_pct"), "below")
        .otherwise("typical")
    )
    return cohorts.withColumns(bounds).select(
        "cohort_month", n, "breach_rate_pct", *bounds, standing.alias("standing")
    )


def breach_rate_change(clean: DataFrame) -> DataFrame:
    """Decompose each month's change in breach rate from the previous month with incidents.

    `mix_pp` comes from shifts in the priority mix and `performance_pp` from per-priority rates.
    Both use two-month averages as weights so that they sum to `change_pp`. A priority that is
    absent from one month contributes to the mix effect only. The rate matches the trend report
    before rounding: all breaches divided by the number of incidents with a non-null id.
    """
    counts = (
        clean.dropna(subset="incident_month")
        .groupBy("incident_month", "priority")
        .agg(
            count("incident_id").alias("incidents"),
            count_if(is_breached()).alias("breaches"),
        )
        .withColumn(
            "month_total", F.sum("incidents").over(Window.partitionBy("incident_month"))
        )
    )
    incidents = col("incidents")
    breaches = col("breaches")
    month_total = col("month_total")
    ranked = counts.filter(month_total > 0).withColumns(
        {
            "share": incidents / month_total,
            "rate": percent(breaches, incidents),
            "points": percent(breaches, month_total),
            "place": dense_rank().over(Window.orderBy("incident_month")),
        }
    )

    def get_lagged(name: str, lag: int) -> Column:
        return F.max(when(col("months_back") == lag, col(name)))

    share, prev_share = (coalesce(get_lagged("share", lag), lit(0.0)) for lag in (0, 1))
    rate = coalesce(get_lagged("rate", 0), get_lagged("rate", 1))
    prev_rate = coalesce(get_lagged("rate", 1), get_lagged("rate", 0))
    contribution, prev_contribution = (
        coalesce(get_lagged("points", lag), lit(0.0)) for lag in (0, 1)
    )
    mix_effect = coalesce((share - prev_share) * (rate + prev_rate) / 2, lit(0.0))
    metrics = {
        "breach_rate_pct": contribution,
        "change_pp": contribution - prev_contribution,
        "mix_pp": mix_effect,
        "performance_pp": contribution - prev_contribution - mix_effect,
    }
    return (
        ranked.withColumn("months_back", explode(lit([0, 1])))
        .groupBy((col("place") + col("months_back")).alias("step"), "priority")
        .agg(
            get_lagged("incident_month", 0).alias("incident_month"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        .groupBy("step")
        .agg(
            F.max("incident_month").alias("incident_month"),
            *(F.sum(n).alias(n) for n in metrics),
        )
        .filter((col("step") > 1) & col("incident_month").isNotNull())
        .drop("step")
    )
