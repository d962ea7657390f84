"""Impute unobserved cells of the retention matrix as cohort level times period factor.

This is the quasi-independence model of an incomplete table: the fit preserves the observed total of
every cohort and period. Cohorts observed in the same periods can be pooled, so Spark aggregates the
matrix to at most 4,095 such patterns and only the twelve period factors are solved for.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from ticketloom.functions.rounding import percent
from ticketloom.operators.retention import period_mask
from ticketloom.schemas import HORIZON
from ticketloom.sources.scratch import materialize

MAX_STEPS = 100_000
TOLERANCE = 1e-13


def _fit_period_factors(user_counts: np.ndarray) -> np.ndarray:
    """Fit period factors to a pattern-by-period matrix of user counts, where 0 means unobserved.

    Each iteration applies proportional fitting to the period totals, which always improves the fit
    but can converge slowly, then takes a bounded Newton step if that reduces the error.
    """
    observed = user_counts > 0
    row_totals = user_counts.sum(axis=1, keepdims=True)
    totals = user_counts.sum(axis=0)
    scale = np.maximum(totals, 1)

    def predict(factors: np.ndarray) -> np.ndarray:
        weights = observed * factors
        return row_totals * weights / weights.sum(axis=1, keepdims=True)

    def compute_error(factors: np.ndarray) -> float:
        return np.linalg.norm((predict(factors).sum(axis=0) - totals) / scale)

    factors = np.ones(HORIZON)
    for _ in range(MAX_STEPS):
        factors *= np.divide(
            totals, predict(factors).sum(axis=0), np.ones(HORIZON), where=totals > 0
        )
        if compute_error(factors) < TOLERANCE:
            return factors
        fitted = predict(factors)
        hessian = np.diag(fitted.sum(axis=0)) - fitted.T @ (fitted / row_totals)
        step = np.linalg.lstsq(hessian, totals - fitted.sum(axis=0), rcond=TOLERANCE)[0]
        step /= max(1.0, np.abs(step).max())
        factors = min(
            (factors * np.exp(step * step_size) for step_size in (1, 0.5, 0.1, 0)),
            key=compute_error,
        )
    raise ArithmeticError(f"the period factors did not converge in {MAX_STEPS} steps")


def _find_connected_periods(patterns: list[int]) -> list[int]:
    """Return each period's connected component as a bitmask, linking periods observed together."""
    components = [1 << period for period in range(HORIZON)]
    for pattern in patterns:
        merged = sum({mask for mask in components if mask & pattern})
        components = [merged if mask & pattern else mask for mask in components]
    return components


def complete_retention(retention_long: DataFrame) -> DataFrame:
    """Return fitted and observed users for every cohort and period connected by observed cells."""
    period = col("months_since_onboard")
    users = col("active_users")
    per_cohort = (
        retention_long.filter(users > 0)
        .groupBy("cohort_month", "cohort_size")
        .agg(
            period_mask(period).alias("pattern"),
            F.sum(users).alias("total"),
            map_from_entries(collect_list(struct(period, users))).alias("observed"),
        )
    )
    cohorts = materialize(per_cohort, "observed-cohorts")
    summary = (
        cohorts.select("pattern", explode("observed").alias("period", "users"))
        .groupBy("pattern", "period")
        .sum("users")
        .collect()
    )
    row_by_pattern = {
        pattern: row
        for row, pattern in enumerate(sorted({cell[0] for cell in summary}))
    }
    user_counts = np.zeros((len(row_by_pattern), HORIZON))
    for pattern, column, count in summary:
        user_counts[row_by_pattern[pattern], column] = count

    factors = lit(_fit_period_factors(user_counts).tolist())
    components = lit(_find_connected_periods(list(row_by_pattern)))
    observed_weight = aggregate(
        sort_array(map_keys("observed")),
        lit(0.0),
        lambda acc, index: acc + factors[index],
    )
    fitted = col("level") * factors[period]
    return (
        cohorts.withColumn("level", col("total") / observed_weight)
        .withColumn("months_since_onboard", explode(sequence(lit(0), lit(HORIZON - 1))))
        .filter(col("pattern").bitwiseAND(components[period]) != 0)
        .select(
            "cohort_month",
            period.cast("long"),
            try_element_at("observed", period.cast("long")).alias("observed_users"),
            fitted.alias("fitted_users"),
            percent(fitted, col("cohort_size")).alias("fitted_pct"),
        )
    )
