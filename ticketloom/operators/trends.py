"""The monthly trend report and its year-over-year comparison.

The window functions run after aggregation, over one row per calendar month, so their size depends
on the date range rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lag,
    lit,
    substring,
    when,
)

from ticketloom.functions.evaluation import built_once
from ticketloom.functions.labels import is_breached
from ticketloom.functions.months import label_to_index
from ticketloom.functions.rounding import (
    RoundingMode,
    to_hundredths,
    percent,
    rounded_percent,
    rounded_ratio,
)
from ticketloom.schemas import MONTHLY_TREND


@built_once
def trend_addends() -> dict[str, Column]:
    """Return the per-incident expressions that are summed into the monthly totals."""
    hours = col("resolution_hrs_calc")
    return {
        "total_incidents": col("incident_id").isNotNull().cast("long"),
        "sla_breached_count": when(is_breached(), 1).otherwise(0),
        "timed_incidents": hours.isNotNull().cast("long"),
        "hour_hundredths": to_hundredths(hours),
    }


@built_once
def _trend_columns(smoothing: int, by: tuple[str, ...]) -> list[dict[str, Column]]:
    """Return the report's derived columns as ordered steps, each depending on the previous one."""
    rounding_mode = RoundingMode.TO_EVEN
    month_window = Window.partitionBy(*by).orderBy("incident_month")
    rolling_window = month_window.rowsBetween(1 - smoothing, 0)
    total = col("total_incidents")
    previous = col("previous")
    rate = col("breach_rate_pct")

    def rounded_mean(hundredths_sum_col: str, count_col: str) -> Column:
        return rounded_ratio(
            col(hundredths_sum_col), col(count_col) * 100, rounding_mode
        )

    return [
        {
            "avg_resolution_hrs": rounded_mean("hour_hundredths", "timed_incidents"),
            "breach_rate_pct": rounded_percent(
                col("sla_breached_count"), total, rounding_mode
            ),
        },
        {
            "previous": lag(total).over(month_window),
            "recent_sum": F.sum(to_hundredths(rate)).over(rolling_window),
            "recent_count": count(rate).over(rolling_window),
        },
        {
            "mom_incident_change_pct": rounded_percent(
                total - previous, previous, rounding_mode
            ),
            f"rolling_{smoothing}m_breach_pct": rounded_mean(
                "recent_sum", "recent_count"
            ),
        },
    ]


def trend_from_totals(
    totals: DataFrame, smoothing: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Build the trend report from monthly `active_users` and sums of `trend_addends`."""
    for step in _trend_columns(smoothing, tuple(by)):
        totals = totals.withColumns(step)
    return totals.select(
        *by, *MONTHLY_TREND.names[:-1], f"rolling_{smoothing}m_breach_pct"
    )


def monthly_trend(
    clean: DataFrame, smoothing: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate incidents, active users, SLA breaches and mean resolution hours by opening month.

    Months without incidents have no row, so the month-over-month change uses the previous row. The
    rolling breach rate is the mean of the last `smoothing` published (already rounded) rates.
    """
    sum_exprs = [F.sum(expr).alias(name) for name, expr in trend_addends().items()]
    totals = (
        clean.filter(col("incident_month").isNotNull())
        .groupBy(*by, "incident_month")
        .agg(count_distinct("user_id").alias("active_users"), *sum_exprs)
    )
    return trend_from_totals(totals, smoothing, by)


def yoy_change(trend: DataFrame) -> DataFrame:
    """Compare monthly and yearly incident volume with the same calendar months a year earlier.

    Uses a range frame because twelve months is not twelve rows when months are missing.
    """
    month = col("incident_month")
    prior_year_window = Window.orderBy(label_to_index(month)).rangeBetween(-12, -12)
    periods = create_map(lit("month"), month, lit("year"), substring(month, 1, 4))
    current = col("current_incidents")
    prior = col("prior_incidents")
    return (
        trend.withColumn("prior", F.sum("total_incidents").over(prior_year_window))
        .select("total_incidents", "prior", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("total_incidents").alias("current_incidents"),
            F.sum("prior").alias("prior_incidents"),
        )
        .withColumn("yoy_change_pct", percent(current - prior, prior))
    )
