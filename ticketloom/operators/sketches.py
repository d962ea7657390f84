"""Approximate metrics from fixed-size sketches, for when shuffling all users is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    substring,
    when,
    xxhash64,
)

from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.functions.rounding import percent
from ticketloom.operators.cleaning import DEFAULT_RULES
from ticketloom.operators.quality import PERCENTILES, filter_resolved
from ticketloom.operators.user_activity import filter_valid_activity
from ticketloom.schemas import HORIZON

# A HyperLogLog sketch with 2^15 registers has a 0.6 percent standard error and uses at most 32 kB.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
USER_BUCKETS = 2**16


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", SKETCH_BITS).alias("users")


def approx_retention(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Estimate the long retention matrix; tasks shuffle one sketch per cell instead of user ids."""
    period = col("months_since_onboard")
    period_in_horizon = when(period.between(0, horizon - 1), period).alias(
        "months_since_onboard"
    )
    cohort_sketch = hll_union_agg("users").over(Window.partitionBy("cohort_month"))
    cohort_size = col("cohort_size")
    active_users = least(hll_sketch_estimate("users"), cohort_size)
    return (
        clean.dropna(subset="cohort_month")
        .groupBy("cohort_month", period_in_horizon)
        .agg(_user_sketch())
        .withColumn("cohort_size", hll_sketch_estimate(cohort_sketch))
        .dropna(subset="months_since_onboard")
        .select("cohort_month", period, active_users.alias("active_users"), cohort_size)
        .withColumn("retention_pct", percent(col("active_users"), cohort_size))
    )


def monthly_user_sketches(clean: DataFrame) -> DataFrame:
    """Return the exact incident count and a mergeable user sketch for each month."""
    by_month = filter_valid_activity(clean).groupBy("incident_month")
    return by_month.agg(count("*").alias("incidents"), _user_sketch())


def active_users_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to incident and user counts by month, quarter, year and overall."""
    month = col("incident_month")
    year = substring(month, 1, 4)
    quarter = ceil(substring(month, 6, 2).cast("int") / 3)
    periods = {
        "month": month,
        "quarter": format_string("%s-Q%d", year, quarter),
        "year": year,
        "all": lit("all"),
    }
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    return (
        sketches.select(
            "incidents", "users", explode(period_by_grain).alias("grain", "period")
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
    )


def approx_resolution_quantiles(
    clean: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of resolution hours per month and priority, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        "resolution_hrs_calc", probabilities, QUANTILE_ACCURACY
    )
    return (
        filter_resolved(clean)
        .groupBy("incident_month", "priority")
        .agg(
            count("*").alias("resolved"),
            *(
                quantiles[i].alias(f"p{percentile}_hrs")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_users(raw: DataFrame, k: int = 500) -> DataFrame:
    """Return row counts for heavy hitters: users with at least 1/`k` of the rows with a user id.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket also meets
    the threshold, and at most `k` buckets can, so the second pass only counts users in those.
    """
    user_id = col("user_id")
    bucket = when(user_id.isNotNull(), pmod(xxhash64(user_id), USER_BUCKETS))
    users = raw.select(DEFAULT_RULES.text("user_id").alias("user_id"))
    heavy_buckets = (
        users.groupBy(bucket.alias("bucket"))
        .agg(count(user_id).alias("rows"))
        .withColumn("total", F.sum("rows").over(Window.partitionBy()))
        .filter(col("rows") * k >= greatest("total", lit(1)))
        .collect()
    )
    total_rows = heavy_buckets[0]["total"] if heavy_buckets else 0
    return (
        block_filter_pushdown(users)
        .filter(bucket.isin([row["bucket"] for row in heavy_buckets]))
        .groupBy(user_id)
        .agg(count("*").alias("rows_estimate"))
        .filter(col("rows_estimate") * k >= total_rows)
    )
