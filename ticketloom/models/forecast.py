"""Monthly incident volume per assignment group, forecast for the latest months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    create_map,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from ticketloom.sources.scratch import materialize

RECENT_MONTHS = 3
HISTORY_MONTHS = 12
# Deviations from the historical share within sqrt(NOISE_VARIANCES) standard deviations are ignored.
NOISE_VARIANCES = 2.0


def forecast_volume(clean: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Return each group's forecast and actual volume, holding out the last `months_ahead` months.

    Total volume is assumed to stay at its recent level. Each group's baseline is its share of that
    total over the preceding year, adjusted toward its recent count to the extent that the deviation
    exceeds Poisson noise. This smooths small groups while adapting quickly to new or retired ones.
    """
    month = col("incident_month")
    incidents = col("count")
    keys = ["assignment_group", "incident_month"]
    counts = materialize(
        clean.dropna(subset=keys).groupBy(*keys).count(), "group-volumes"
    )
    newest_first = counts.groupBy(month).sum("count").orderBy(month.desc())
    totals = dict(newest_first.limit(months_ahead + HISTORY_MONTHS).collect())
    held_out = list(totals)[:months_ahead]
    history = list(totals)[months_ahead:]
    recent = history[:RECENT_MONTHS]
    recent_share = sum(map(totals.get, recent)) / max(1, sum(map(totals.get, history)))

    def sum_volume(months: list[str]) -> Column:
        return F.sum(when(month.isin(months), incidents).otherwise(0))

    baseline = sum_volume(history) * recent_share
    deviation = sum_volume(recent) - baseline
    weight = greatest(
        1 - try_divide(baseline * NOISE_VARIANCES, deviation**2), lit(0.0)
    )
    forecast = (baseline + weight * deviation) / max(1, len(recent))
    actuals = create_map(
        *(part for m in held_out for part in (lit(m), sum_volume([m])))
    )
    return (
        counts.groupBy("assignment_group")
        .agg(
            bool_or(~month.isin(held_out)).alias("trained"),
            actuals.cast("map<string, bigint>").alias("actuals"),
            forecast.alias("forecast_incidents"),
        )
        .filter("trained")
        .select(
            "assignment_group",
            explode("actuals").alias("incident_month", "actual_incidents"),
            "forecast_incidents",
        )
    )
