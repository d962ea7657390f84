"""Resolution time metrics: the quality report, percentiles, survival curves and trend slopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    product,
    try_divide,
    when,
)

from ticketloom.functions.dates import SECONDS_PER_HOUR, seconds_between
from ticketloom.functions.labels import is_breached, is_done, is_open
from ticketloom.functions.months import month_index
from ticketloom.functions.rounding import (
    RoundingMode,
    to_hundredths,
    round_decimal,
    rounded_percent,
    rounded_ratio,
)

PERCENTILES = (50, 90, 99)


def filter_resolved(
    clean: DataFrame, hours_col: str = "resolution_hrs_calc"
) -> DataFrame:
    """Return resolved or closed incidents with non-null hours, including negative values."""
    return clean.filter(is_done() & col(hours_col).isNotNull())


def quality_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the quality report from each cohort's counts and total, minimum and maximum hours."""
    rounding = RoundingMode.TO_EVEN
    resolved = col("total_resolved")
    breaches = col("sla_breaches")
    return totals.select(
        *by,
        "cohort_month",
        resolved,
        rounded_ratio(col("hour_hundredths"), col("rows") * 100, rounding).alias(
            "avg_hrs"
        ),
        round_decimal(col("least_hours"), rounding).alias("min_hrs"),
        round_decimal(col("most_hours"), rounding).alias("max_hrs"),
        breaches,
        rounded_percent(breaches, resolved, rounding).alias("breach_rate_pct"),
    )


def resolution_quality(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the resolved count, mean/min/max resolution hours and SLA breach rate per cohort.

    Hours are derived from timestamps only. Incidents with no SLA flag still count towards the
    breach rate's denominator.
    """
    hours = col("resolution_hrs_calc")
    totals = (
        filter_resolved(clean)
        .filter(col("cohort_month").isNotNull())
        .groupBy(*by, "cohort_month")
        .agg(
            count("*").alias("rows"),
            count("incident_id").alias("total_resolved"),
            count_if(is_breached()).alias("sla_breaches"),
            F.sum(to_hundredths(hours)).alias("hour_hundredths"),
            F.min(hours).alias("least_hours"),
            F.max(hours).alias("most_hours"),
        )
    )
    return quality_from_totals(totals, by)


def resolution_percentiles(
    clean: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of resolution hours per cohort.

    Percentiles are computed from a histogram. Hours have two decimal places, so the histogram size
    is bounded by the cohort's longest duration, regardless of its incident count.
    """
    histogram = (
        filter_resolved(clean)
        .filter(col("cohort_month").isNotNull())
        .groupBy("cohort_month", col("resolution_hrs_calc").alias("hours"))
        .count()
    )
    window = Window.partitionBy("cohort_month").orderBy("hours")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window),
            "last": F.sum("count").over(full_window) - 1,
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("up_to") > position, col("hours")))

    def interpolate(percentile: int) -> Column:
        scaled_rank = col("last") * percentile
        position = call_function("div", scaled_rank, lit(100))
        lower = value_at(position)
        upper = coalesce(value_at(position + 1), lower)
        return (lower + (upper - lower) * F.max(scaled_rank % 100) / 100).alias(
            f"p{percentile}_hrs"
        )

    return cumulative.groupBy("cohort_month").agg(
        F.sum("count").alias("resolved"), *map(interpolate, percentiles)
    )


def resolution_survival(clean: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of incidents unresolved after each whole hour, per priority.

    Open incidents are right-censored at the latest `opened_at` in the data. Finding that timestamp
    scans `clean` a second time, so it should be materialized.
    """
    censor_time = clean.select(F.max("opened_at")).scalar()
    end_time = when(is_done(), col("resolved_at")).when(is_open(), censor_time)
    durations = clean.select(
        "priority",
        "state",
        seconds_between(col("opened_at"), end_time).alias("seconds"),
    ).dropna(subset="seconds")
    elapsed_hrs = greatest(ceil(col("seconds") / SECONDS_PER_HOUR), lit(0))
    histogram = durations.groupBy("priority", elapsed_hrs.alias("elapsed_hrs")).agg(
        count("*").alias("ending"), count_if(is_done()).alias("resolved")
    )
    priority_window = Window.partitionBy("priority")
    at_risk = F.sum("ending").over(priority_window.orderBy(desc("elapsed_hrs")))
    survival_prob = product(1 - col("resolved") / col("at_risk"))
    return (
        histogram.select(
            "priority", "elapsed_hrs", at_risk.alias("at_risk"), "resolved"
        )
        .filter(col("resolved") > 0)
        .withColumn(
            "unresolved_share",
            survival_prob.over(priority_window.orderBy("elapsed_hrs")),
        )
    )


def quality_trend_slopes(clean: DataFrame) -> DataFrame:
    """Fit monthly least-squares slopes of resolution hours and breach rate, by priority and `All`.

    Each incident is one observation. The regression only needs monthly sums, which are kept as
    exact integers.
    """
    monthly = (
        filter_resolved(clean)
        .groupBy("priority", month_index(col("opened_at")).alias("month"))
        .agg(
            count("*").alias("points"),
            F.sum(to_hundredths(col("resolution_hrs_calc"))).alias("hours"),
            count_if(is_breached()).alias("breaches"),
        )
    )
    x = col("month").cast("decimal(6, 0)")
    n_points = col("points")
    n, sum_x = F.sum(n_points), F.sum(x * n_points)
    denominator = (n * F.sum(x * x * n_points) - sum_x * sum_x).cast("double")

    def slope(y: Column) -> Column:
        return try_divide(
            (n * F.sum(x * y) - sum_x * F.sum(y)).cast("double"), denominator
        )

    return (
        monthly.withColumn("priority", explode(array("priority", lit("All"))))
        .groupBy("priority")
        .agg(
            n.alias("resolved"),
            count_distinct("month").alias("months"),
            (slope(col("hours")) / 100).alias("hours_per_month"),
            (slope(col("breaches")) * 100).alias("breach_pp_per_month"),
        )
    )
