"""Cohort retention matrix, computed from the cohort and period supplied with each incident.

Each user's activity is aggregated into a bitmask of periods. Cohort sizes and all cells are then
computed in one pass without a join, and a user with any number of incidents is shuffled as one
small row. `by` lists extra grouping columns, such as a dashboard view, with one matrix per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    getbit,
    lit,
    posexplode,
    when,
)

from ticketloom.functions.evaluation import built_once
from ticketloom.functions.rounding import RoundingMode, round_decimal, rounded_percent
from ticketloom.schemas import HORIZON, RETENTION_LONG

MAX_HORIZON = 62


def period_mask(period: Column, horizon: int = HORIZON) -> Column:
    """Aggregate to a long with bit `p` set if the group has a row in period `p` below `horizon`."""
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be between 1 and {MAX_HORIZON}, not {horizon}")
    bit = call_function("shiftleft", lit(1).cast("long"), period.try_cast("int"))
    return bit_or(when(period.between(0, horizon - 1), bit).otherwise(0))


def bit_counts(mask: Column, horizon: int = HORIZON) -> Column:
    """Aggregate bitmasks into an array of set-bit counts, one per period."""
    return array(*(F.sum(getbit(mask, lit(period))) for period in range(horizon)))


@built_once
def _retention_pct(ties: RoundingMode) -> Column:
    return rounded_percent(col("active_users"), col("cohort_size"), ties)


def with_retention_pct(
    cells: DataFrame, ties: RoundingMode = RoundingMode.TO_EVEN
) -> DataFrame:
    """Add `retention_pct`: `active_users` as a rounded percentage of `cohort_size`."""
    return cells.withColumn("retention_pct", _retention_pct(ties))


def retention_long(
    clean: DataFrame,
    horizon: int = HORIZON,
    ties: RoundingMode = RoundingMode.TO_EVEN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return active users and retention for each cohort and period that has an incident.

    Cohort size includes users from all periods, even those outside the horizon, so period 0 can be
    below 100 percent and retention can increase between periods.
    """
    user_masks = (
        clean.filter(col("cohort_month").isNotNull())
        .groupBy(*by, "cohort_month", "user_id")
        .agg(period_mask(col("months_since_onboard"), horizon).alias("periods"))
    )
    known_user_mask = when(col("user_id").isNotNull(), col("periods")).otherwise(0)
    cohorts = user_masks.groupBy(*by, "cohort_month").agg(
        count("user_id").alias("cohort_size"),
        bit_or("periods").alias("occupied"),
        bit_counts(known_user_mask, horizon).alias("active"),
    )
    cells = (
        cohorts.select("*", posexplode("active").alias("period", "active_users"))
        .filter(getbit("occupied", "period") == 1)
        .withColumn("months_since_onboard", col("period").cast("long"))
    )
    return with_retention_pct(cells, ties).select(*by, *RETENTION_LONG.names)


def retention_wide(
    long_df: DataFrame, horizon: int = HORIZON, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot the long matrix to one row per cohort and `M<period>` columns, null where missing."""
    periods = list(range(horizon))
    return (
        long_df.filter(col("retention_pct").isNotNull())
        .groupBy(*by, "cohort_month", "cohort_size")
        .pivot("months_since_onboard", periods)
        .agg(F.max("retention_pct"))
        .withColumnsRenamed({str(period): f"M{period}" for period in periods})
        .select(
            *by, "cohort_month", *(f"M{period}" for period in periods), "cohort_size"
        )
    )


def retention_drop_pp(base: int = 0, at: int = 6) -> Column:
    """Return the retention drop between two periods of the wide matrix, in percentage points."""
    return round_decimal(col(f"M{base}") - col(f"M{at}"), RoundingMode.TO_EVEN)


def retention_drop(wide_df: DataFrame, base: int = 0, at: int = 6) -> DataFrame:
    """Return each cohort's retention drop between two periods, skipping cohorts missing either."""
    return wide_df.dropna(subset=[f"M{base}", f"M{at}"]).select(
        "cohort_month",
        col(f"M{base}").alias(f"m{base}_pct"),
        col(f"M{at}").alias(f"m{at}_pct"),
        retention_drop_pp(base, at).alias("drop_pp"),
    )
