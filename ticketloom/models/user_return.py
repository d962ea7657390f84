"""Predict whether a user will be active in month 6 from their first three months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, when

from ticketloom.functions.months import label_to_index, month_index
from ticketloom.models.linear import (
    estimate_probability,
    blend_with_baseline,
    get_latest_values,
)
from ticketloom.operators.retention import period_mask
from ticketloom.sources.scratch import materialize

EARLY_PERIODS = 3
TARGET_PERIOD = 6
HELD_OUT_COHORTS = 6

# Thresholds for cumulative "at least N early incidents" flags, so similar counts share features.
_VOLUME_BUCKET_BOUNDARIES = (2, 3, 4, 5, 8, 16)


def predict_month_six_return(
    clean: DataFrame, held_out_cohorts: int = HELD_OUT_COHORTS
) -> DataFrame:
    """Predict return probability for early-active users in the latest cohorts that reach month 6.

    The model is trained on older cohorts. The features are the number of early incidents and which
    early months had activity.
    """
    period = col("months_since_onboard")
    per_member = clean.groupBy("cohort_month", "user_id").agg(
        count_if(period.between(0, EARLY_PERIODS - 1)).alias("early_incidents"),
        period_mask(period, EARLY_PERIODS).alias("early_pattern"),
        bool_or(period == TARGET_PERIOD).cast("long").alias("actual"),
        F.max("opened_at").alias("last_opened"),
    )
    members = materialize(per_member, "cohort-members")
    last_month = members.select(month_index(F.max("last_opened"))).first()[0]
    is_mature_cohort = label_to_index(col("cohort_month")) + TARGET_PERIOD <= lit(
        last_month
    )
    volume = col("early_incidents")
    volume_flags = {
        f"at_least_{threshold}": when(volume >= threshold, True)
        for threshold in _VOLUME_BUCKET_BOUNDARIES
    }
    is_eligible = col("user_id").isNotNull() & is_mature_cohort & (volume > 0)
    features_df = members.filter(is_eligible).withColumns(
        {**volume_flags, "volume": least(volume, lit(5))}
    )
    is_held_out = col("cohort_month").isin(
        get_latest_values(features_df, "cohort_month", held_out_cohorts)
    )
    scored = blend_with_baseline(
        estimate_probability,
        features_df.filter(~is_held_out),
        features_df.filter(is_held_out),
        features=["early_pattern", *volume_flags],
        label="actual",
        group="volume",
        period="cohort_month",
    )
    return scored.select(
        "cohort_month",
        "user_id",
        volume,
        "actual",
        col("estimate").alias("return_probability"),
    )
