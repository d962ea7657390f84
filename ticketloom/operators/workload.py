"""Daily service desk workload: backlog and volume spikes.

Both metrics aggregate by day first, so their windows are bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    lower,
    posexplode,
    sqrt,
    unix_date,
    when,
)

from ticketloom.functions.labels import is_done, is_open


def daily_backlog(clean: DataFrame) -> DataFrame:
    """Count opened, resolved and outstanding incidents per priority and day with activity.

    Open incidents stay in the backlog. A resolution date before the opening date is clamped to it.
    """
    opened = col("opened_at").cast("date")
    resolved = col("resolved_at").cast("date")
    event_dates = when(is_open(), array(opened)).when(
        is_done() & resolved.isNotNull(), array(opened, greatest(opened, resolved))
    )
    is_resolution = col("move") == 1
    running_window = Window.partitionBy("priority").orderBy("backlog_date")
    return (
        clean.filter(opened.isNotNull())
        .select("priority", posexplode(event_dates).alias("move", "backlog_date"))
        .groupBy("priority", "backlog_date")
        .agg(
            count_if(~is_resolution).alias("opened"),
            count_if(is_resolution).alias("resolved"),
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("resolved")).over(running_window)
        )
    )


def volume_spikes(
    clean: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_incidents: int = 5,
) -> DataFrame:
    """Find days when a category's volume is over `z_threshold` standard deviations above baseline.

    The baseline covers the preceding `baseline_days`, and a category needs that much history. Days
    without incidents count as 0. The comparison uses squared integers, so floating-point error
    never flags a day exactly at the threshold.
    """
    day = unix_date("spike_date")
    category_window = Window.partitionBy("category").orderBy(day)
    baseline_window = category_window.rangeBetween(-baseline_days, -1)
    count = col("incidents").cast("decimal(13, 0)")
    daily = (
        clean.dropna(subset=["category", "opened_at"])
        .groupBy(
            lower("category").alias("category"),
            col("opened_at").cast("date").alias("spike_date"),
        )
        .agg(F.count("*").alias("incidents"))
        .withColumns(
            {
                "age": day - F.min(day).over(category_window),
                "total": coalesce(F.sum(count).over(baseline_window), lit(0)),
                "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
            }
        )
    )
    total = col("total")
    scaled_excess = count * baseline_days - total
    scaled_variance = col("squares") * baseline_days - total * total
    return daily.filter(
        (col("age") >= baseline_days)
        & (count >= min_incidents)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
    ).select(
        "category",
        "spike_date",
        "incidents",
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )
