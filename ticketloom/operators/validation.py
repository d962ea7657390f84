"""Validation of raw rows against known data quality issues in ticket exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    struct,
    when,
)

from ticketloom.functions.labels import UNKNOWN, is_done
from ticketloom.functions.months import is_month_label
from ticketloom.operators.cleaning import DEFAULT_RULES, normalize_values
from ticketloom.operators.joins import Lookup, prefilter_by_keys
from ticketloom.schemas import INCIDENT_COLUMNS
from ticketloom.sources.scratch import materialize


def _validation_rules() -> dict[str, Column]:
    """Return named violation predicates on normalized values; `first_seq` marks duplicate IDs."""
    incident_id = col("incident_id")
    opened = col("opened_at")
    resolved = col("resolved_at")
    return {
        "missing_id": incident_id.isNull(),
        "duplicate_id": col("ingest_seq") > col("first_seq"),
        "missing_user": col("user_id").isNull(),
        "bad_cohort": ~is_month_label(col("cohort_month")),
        "bad_opened_at": opened.isNull(),
        "done_without_date": is_done() & resolved.isNull(),
        "negative_duration": resolved < opened,
        "unknown_priority": col("priority") == UNKNOWN,
        "unknown_state": col("state") == UNKNOWN,
    }


def with_broken_rules(raw: DataFrame) -> DataFrame:
    """Return raw rows unchanged, plus `broken_rules`: a possibly empty array of failed rule names.

    Duplicate IDs are found from a narrow two-column projection, and only those IDs are joined back.
    Full rows are shuffled only if there are too many duplicate IDs to broadcast.
    """
    join_key = DEFAULT_RULES.text("incident_id").alias("key")
    duplicate_ids = (
        raw.groupBy(join_key)
        .agg(F.min("ingest_seq").alias("first_seq"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    first_seq_lookup = Lookup(materialize(duplicate_ids, "repeated-ids"), ["key"])
    joined = first_seq_lookup.joined_to(raw.select("*", join_key), "left")
    normalized = normalize_values(joined.withColumn("verbatim", struct(*raw.columns)))
    violations = array(
        *(
            when(condition, name).otherwise("")
            for name, condition in _validation_rules().items()
        )
    )
    return normalized.select(
        "verbatim.*", array_remove(violations, "").alias("broken_rules")
    )


def explode_violations(validated: DataFrame) -> DataFrame:
    """Return one row per rule violation, with the normalized incident ID."""
    return validated.select(
        "ingest_seq",
        explode("broken_rules").alias("rule_name"),
        DEFAULT_RULES.text("incident_id").alias("incident_id"),
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return duplicated incidents and the columns in which their normalized values differ.

    Duplicates are found from the ID column alone, so most full rows avoid the shuffle. Conflicts
    are detected by comparing min and max, so any number of duplicates is aggregated map-side.
    """
    keyed = raw.withColumn("key", DEFAULT_RULES.text("incident_id"))
    duplicate_ids = (
        keyed.groupBy("key").agg(count("key").alias("rows")).filter(col("rows") > 1)
    )
    candidates = normalize_values(
        prefilter_by_keys(keyed, materialize(duplicate_ids, "repeated-ids"), ["key"])
    )

    def name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    compare_cols = sorted(set(INCIDENT_COLUMNS) - {"incident_id"})
    return (
        candidates.groupBy("incident_id")
        .agg(
            count("incident_id").alias("copies"),
            F.min("ingest_seq").alias("kept_seq"),
            F.max("ingest_seq").alias("last_seq"),
            concat_ws(",", *map(name_if_differing, compare_cols)).alias(
                "differing_columns"
            ),
        )
        .filter(col("copies") > 1)
    )
