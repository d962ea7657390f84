"""Deciles of counts, computed from a histogram to avoid a global sort.

N rows yield at most sqrt(2N) distinct counts, so the histogram stays small while the ranked rows,
including ties, remain distributed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from ticketloom.functions.rounding import percent

DECILES = 10


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def user_volume_deciles(clean: DataFrame) -> DataFrame:
    """Bucket users into deciles by descending incident count, with each decile's share of volume.

    Users with equal counts are interchangeable, so a histogram bin that spans a decile boundary is
    split arithmetically without ranking individual users.
    """
    per_user = (
        clean.dropna(subset="user_id").groupBy("user_id").agg(count("*").alias("level"))
    )
    window = Window.orderBy(desc("level"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    user_count = col("count")
    incident_count = col("level")
    histogram = (
        per_user.groupBy(incident_count)
        .count()
        .withColumns(
            {
                "end": F.sum(user_count).over(window),
                "all_users": F.sum(user_count).over(full_window),
                "all_incidents": F.sum(user_count * incident_count).over(full_window),
            }
        )
    )
    end = col("end")
    total_users = col("all_users")
    bucket = col("part")
    start = end - user_count

    def bucket_start(index: Column) -> Column:
        return _div(index * total_users + (DECILES - 1), lit(DECILES))

    buckets = sequence(
        _div(start * DECILES, total_users), _div((end - 1) * DECILES, total_users)
    )
    overlap = least(end, bucket_start(bucket + 1)) - greatest(
        start, bucket_start(bucket)
    )
    deciles = (
        histogram.withColumn("part", explode(buckets))
        .filter(overlap > 0)
        .groupBy((bucket + 1).alias("decile"), "all_incidents")
        .agg(
            F.sum(overlap).alias("users"),
            F.sum(overlap * incident_count).alias("incidents"),
            F.min(incident_count).alias("min_incidents"),
            F.max(incident_count).alias("max_incidents"),
        )
    )
    cumulative = F.sum("incidents").over(Window.orderBy("decile"))
    total = col("all_incidents")
    shares = {
        "share_pct": percent(col("incidents"), total),
        "cumulative_share_pct": percent(cumulative, total),
    }
    return deciles.withColumns(shares).drop("all_incidents")
