"""Predict an incident's SLA breach risk and resolution time when it is opened.

Models are trained on earlier months and score the latest, held-out months. Features are limited to
what is known when a ticket is opened.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, lower, weekday, when

from ticketloom.functions.labels import is_breached, is_done
from ticketloom.models.linear import (
    estimate_probability,
    estimate_value,
    blend_with_baseline,
    get_latest_values,
)
from ticketloom.schemas import FREE_TEXT_COLUMNS
from ticketloom.sources.scratch import materialize

HELD_OUT_MONTHS = 6
FEATURES = ("priority", *FREE_TEXT_COLUMNS, "on_weekend")


def _split_train_test(
    clean: DataFrame, outcome: Column, held_out_months: int
) -> tuple[DataFrame, DataFrame]:
    """Return earlier incidents with a non-null `outcome`, and all incidents in held-out months."""
    features_df = clean.dropna(subset=["incident_id", "opened_at"]).select(
        "incident_id",
        "incident_month",
        "priority",
        col("assignment_group").alias("team"),
        *(lower(name).alias(name) for name in FREE_TEXT_COLUMNS),
        (weekday("opened_at") >= 5).alias("on_weekend"),
        outcome.alias("outcome"),
    )
    incidents = materialize(features_df, "incident-features")
    is_held_out = col("incident_month").isin(
        get_latest_values(incidents, "incident_month", held_out_months)
    )
    return incidents.filter(~is_held_out).dropna(subset="outcome"), incidents.filter(
        is_held_out
    )


def predict_breach_risk(
    clean: DataFrame, held_out_months: int = HELD_OUT_MONTHS
) -> DataFrame:
    """Return each held-out incident's breach probability and actual flag (1, 0 or null)."""
    train_df, test_df = _split_train_test(
        clean, is_breached().cast("long"), held_out_months
    )
    scored = blend_with_baseline(
        estimate_probability,
        train_df,
        test_df,
        FEATURES,
        "outcome",
        "team",
        "incident_month",
    )
    return scored.select(
        "incident_id",
        "incident_month",
        col("outcome").alias("actual"),
        col("estimate").alias("breach_probability"),
    )


def predict_resolution_hours(
    clean: DataFrame, held_out_months: int = HELD_OUT_MONTHS
) -> DataFrame:
    """Return each held-out incident's predicted resolution hours and, where valid, actual hours.

    Durations have a long tail, so the model is fitted to ln(1 + hours).
    """
    hours = col("resolution_hrs_calc")
    train_df, test_df = _split_train_test(
        clean, when(is_done() & (hours >= 0), hours), held_out_months
    )
    log_train_df = train_df.withColumn("log_hours", log1p("outcome"))
    scored = blend_with_baseline(
        estimate_value,
        log_train_df,
        test_df,
        FEATURES,
        "log_hours",
        "priority",
        "incident_month",
    )
    return scored.select(
        "incident_id",
        "incident_month",
        col("outcome").alias("actual_hrs"),
        greatest(expm1("estimate"), lit(0.0)).alias("predicted_hrs"),
    )
