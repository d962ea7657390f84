"""Reconciliation checks: table vs. report cleaning, tickets vs. roster, and hours vs. dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    nullif,
    row_number,
    split,
    struct,
    when,
)

from ticketloom.functions.evaluation import isolate_codegen
from ticketloom.functions.labels import is_done
from ticketloom.functions.months import month_index, month_label
from ticketloom.functions.numbers import parse_strict_decimal
from ticketloom.functions.text import is_blank
from ticketloom.operators.cleaning import (
    DEFAULT_RULES,
    normalize_values,
    with_month_and_hours,
)
from ticketloom.operators.dedup import keep_first
from ticketloom.operators.table_cleaning import normalize_table_values

COMPARED_FIELDS = (
    "user_id",
    "cohort_month",
    "months_since_onboard",
    "priority",
    "state",
    "sla_breached",
    "incident_month",
)

# The two cleaning pipelines round ties differently, which alone can make hours differ by 0.01.
HOURS_TOLERANCE = 0.015


def _diff_cleaned_fields(raw: DataFrame) -> DataFrame:
    """Return each row's raw id and the fields that differ between the two cleaning pipelines."""
    table_df = normalize_table_values(raw.withColumn("verbatim", struct(*raw.columns)))
    table_fields = struct("incident_id", *COMPARED_FIELDS, "calc_resolution_hrs")
    paired = with_month_and_hours(
        normalize_values(table_df.select("verbatim.*", table_fields.alias("table")))
    )
    differs = {
        name: ~col(name).eqNullSafe(col(f"table.{name}")) for name in COMPARED_FIELDS
    }
    table_hrs = col("table.calc_resolution_hrs")
    report_hrs = col("resolution_hrs_calc")
    differs["hours"] = coalesce(
        F.abs(table_hrs - report_hrs) > HOURS_TOLERANCE,
        table_hrs.isNull() != report_hrs.isNull(),
    )
    diffs = concat_ws(
        ",", *(when(condition, name) for name, condition in differs.items())
    )
    return paired.select(
        "ingest_seq", "table.incident_id", isolate_codegen(diffs).alias("fields")
    )


def cleaning_rule_diff(raw: DataFrame) -> DataFrame:
    """Report rows kept by only one cleaning pipeline, and field mismatches in rows kept by both.

    Both pipelines keep at most the first ingested row per raw id, so they can share one scan and
    one deduplication, and their outputs never need to be joined.
    """
    candidates = keep_first(_diff_cleaned_fields(raw), ["incident_id"], ["ingest_seq"])
    id_window = Window.partitionBy(DEFAULT_RULES.text("incident_id")).orderBy(
        "ingest_seq"
    )
    in_table = ~is_blank(col("incident_id"))
    in_reports = col("spelling") == 1
    differences = (
        when(in_table & in_reports, nullif("fields", lit("")))
        .when(in_table, "only_in_table")
        .when(in_reports, "only_in_reports")
    )
    return candidates.withColumn("spelling", row_number().over(id_window)).select(
        "ingest_seq", explode(split(differences, ",")).alias("difference")
    )


def cohort_assignment_audit(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Find users with ticket/roster mismatches, multiple cohorts or no onboarding date.

    Tickets are pre-aggregated by user, cohort, period and day, so a high-volume user's join input
    grows with active days rather than ticket count.
    """
    day = col("day")
    onboarded = col("onboarded_on")
    cohort = col("cohort_month")
    daily_counts = (
        clean.dropna(subset="user_id")
        .withColumn("day", col("opened_at").cast("date"))
        .groupBy("user_id", "cohort_month", "months_since_onboard", "day")
        .count()
    )
    roster_cohorts = roster.select(
        "user_id",
        onboarded,
        lit(True).alias("listed"),
        month_label(onboarded).alias("expected"),
    )
    mismatch_checks = {
        "wrong_cohort": cohort != col("expected"),
        "wrong_period": col("months_since_onboard")
        != month_index(day) - month_index(onboarded),
        "before_onboarding": day < onboarded,
    }
    mismatch_counts = [
        F.sum(when(condition, col("count")).when(onboarded.isNotNull(), 0)).alias(name)
        for name, condition in mismatch_checks.items()
    ]
    users = (
        daily_counts.join(roster_cohorts, "user_id", "left")
        .groupBy(
            "user_id",
            col("listed").isNotNull().alias("in_roster"),
            col("expected").alias("roster_cohort"),
        )
        .agg(
            F.sum("count").alias("incidents"),
            count_distinct(cohort).alias("cohort_labels"),
            *mismatch_counts,
        )
    )
    has_mismatch = greatest(*mismatch_checks) > 0
    missing_onboarding_date = col("roster_cohort").isNull()
    return users.filter(
        missing_onboarding_date | (col("cohort_labels") > 1) | has_mismatch
    )


def reported_hours_audit(clean: DataFrame, tolerance_hrs: float = 0.1) -> DataFrame:
    """Compare reported and computed hours, counting resolved incidents per month and verdict.

    A difference under 24 hours is classified as `time_missing` if either timestamp is exactly
    midnight. Date-only values parse to midnight, which also causes most negative durations.
    """

    def is_midnight(name: str) -> Column:
        return col(name) == col(name).cast("date").cast("timestamp_ntz")

    computed = col("resolution_hrs_calc")
    reported = col("reported")
    diff = F.round(F.abs(reported - computed), 6)
    verdict = (
        when(computed.isNull() & reported.isNull(), "neither")
        .when(computed.isNull(), "reported_only")
        .when(reported.isNull(), "dates_only")
        .when(diff <= tolerance_hrs, "agrees")
        .when(
            (diff < 24) & (is_midnight("opened_at") | is_midnight("resolved_at")),
            "time_missing",
        )
        .otherwise("disagrees")
    )
    return (
        clean.filter(is_done())
        .withColumn("reported", parse_strict_decimal(col("resolution_hrs")))
        .groupBy("incident_month", verdict.alias("verdict"))
        .agg(
            count("*").alias("incidents"),
            count_if(computed < 0).alias("negative_durations"),
        )
    )
