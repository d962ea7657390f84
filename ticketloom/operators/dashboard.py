"""Dashboard datasets derived from the reports: KPI cards, heatmap colours and chart series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    format_string,
    inline,
    lit,
    posexplode,
    rint,
    struct,
    when,
)

from ticketloom.functions.rounding import percent
from ticketloom.operators.joins import combine_by_key
from ticketloom.schemas import HORIZON

# Heatmap colours at 0, 50 and 100 percent retention: red, yellow, green.
HEATMAP_COLOUR_SCALE = ("#D73027", "#FEE08B", "#1A9850")

# Map each dashboard chart to the report columns it plots.
RETENTION_CHARTS = {"cohort_size": ["cohort_size"]}
TREND_CHARTS = {
    "volume_and_breach": ["total_incidents", "rolling_3m_breach_pct"],
    "monthly_change": ["mom_incident_change_pct"],
    "rolling_breach": ["rolling_3m_breach_pct"],
}
QUALITY_CHARTS = {
    "hours_and_breach": ["avg_hrs", "breach_rate_pct"],
    "bubble": ["avg_hrs", "breach_rate_pct", "total_resolved"],
}


def dashboard_measures(
    wide_df: DataFrame,
    trend_df: DataFrame,
    quality_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the dashboard KPIs from the reports' rounded values, without further rounding.

    `overall_breach_rate` is weighted by monthly volume, while `avg_breach_rate` is unweighted.
    `total_active_users` sums monthly active users, so it counts user-months, not distinct users.
    """
    incidents = F.sum("total_incidents")
    overall_rate = coalesce(percent(F.sum("sla_breached_count"), incidents), lit(0.0))
    trend_kpis = trend_df.groupBy(*by).agg(
        incidents.alias("total_incidents"),
        overall_rate.alias("overall_breach_rate"),
        avg("breach_rate_pct").alias("avg_breach_rate"),
        avg("avg_resolution_hrs").alias("avg_monthly_resolution_hrs"),
        F.sum("active_users").alias("total_active_users"),
    )
    quality_kpis = quality_df.groupBy(*by).agg(
        avg("avg_hrs").alias("avg_cohort_resolution_hrs")
    )
    percentages = array(*(f"M{period}" for period in range(HORIZON)))
    cells = wide_df.select(
        *by, "cohort_size", posexplode(percentages).alias("period", "pct")
    )
    initial_cohort_size = when(col("period") == 0, col("cohort_size"))
    retention_kpis = cells.groupBy(*by).agg(
        F.sum(initial_cohort_size).alias("total_users"),
        count(initial_cohort_size).alias("cohorts"),
        avg("pct").alias("avg_retention_pct"),
    )
    return combine_by_key(trend_kpis, quality_kpis, retention_kpis, by=by)


def _interpolate_colour(start: str, end: str, offset: Column) -> Column:
    """Interpolate from `start` (`offset` 0) to `end` (500), rounding each channel half up."""
    channels = [
        floor((offset * (high - low) + (low * 500 + 250)) / 500)
        for low, high in zip(
            bytes.fromhex(start[1:]), bytes.fromhex(end[1:]), strict=True
        )
    ]
    return format_string("#%02X%02X%02X", *channels)


def retention_heatmap(
    long_df: DataFrame, scale: Sequence[str] = HEATMAP_COLOUR_SCALE
) -> DataFrame:
    """Assign each retention cell a `#RRGGBB` colour on the linear three-colour `scale`."""
    low, middle, high = scale
    permille = rint(col("retention_pct") * 10).cast("long")
    color = when(permille <= 500, _interpolate_colour(low, middle, permille)).otherwise(
        _interpolate_colour(middle, high, permille - 500)
    )
    return long_df.dropna(subset="retention_pct").select(
        "cohort_month", "months_since_onboard", "retention_pct", color.alias("color")
    )


def _chart_points(
    report: DataFrame, label_col: str, charts: dict[str, list[str]]
) -> DataFrame:
    points = [
        struct(
            lit(chart).alias("chart"),
            col(label_col).alias("label"),
            lit(series).alias("series"),
            col(series).cast("double").alias("figure"),
        )
        for chart, series_cols in charts.items()
        for series in series_cols
    ]
    return report.select(inline(array(*points)))


def chart_series(
    wide_df: DataFrame, trend_df: DataFrame, quality_df: DataFrame
) -> DataFrame:
    """Return all chart points in long format: `chart`, `label`, `series` and `figure`."""
    chart_dfs = [
        _chart_points(wide_df, "cohort_month", RETENTION_CHARTS),
        _chart_points(trend_df, "incident_month", TREND_CHARTS),
        _chart_points(quality_df, "cohort_month", QUALITY_CHARTS),
    ]
    return reduce(DataFrame.unionByName, chart_dfs)
