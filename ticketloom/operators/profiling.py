"""Data profiling of the raw table, before cleaning and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    trim,
    when,
)

from ticketloom.functions.labels import DONE_STATES
from ticketloom.functions.text import ascii_upper, is_blank, is_missing_date

KEY_FIELDS = (
    "user_id",
    "cohort_month",
    "opened_at",
    "resolved_at",
    "priority",
    "state",
    "resolution_hrs",
)


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Count rows, distinct incident ids and duplicates. Rows with a null id count as duplicates."""
    counts = raw.agg(
        count("*").alias("total_rows"),
        count_distinct("incident_id").alias("unique_incident_ids"),
    )
    return counts.withColumn(
        "duplicates", col("total_rows") - col("unique_incident_ids")
    )


def blank_audit(raw: DataFrame, columns: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Return one row of `null_<column>` counts of null or blank values. `N/A` is not blank."""
    return raw.agg(
        *(count_if(is_blank(col(name))).alias(f"null_{name}") for name in columns)
    )


def value_counts(raw: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each raw value in `column`, most frequent first."""
    return raw.groupBy(column).agg(count("*").alias("cnt")).orderBy(desc("cnt"), column)


def cohort_distribution(raw: DataFrame) -> DataFrame:
    """Count distinct users and rows for each raw cohort label."""
    return (
        raw.groupBy("cohort_month")
        .agg(count_distinct("user_id").alias("users"), count("*").alias("incidents"))
        .orderBy("cohort_month")
    )


def _is_resolved_without_date() -> Column:
    is_done = ascii_upper(trim("state")).isin(*(state.upper() for state in DONE_STATES))
    return is_missing_date(col("resolved_at")) & is_done


def resolved_missing_date(raw: DataFrame) -> DataFrame:
    """Return a single-row count of the resolved or closed rows with no resolution date."""
    return raw.agg(count_if(_is_resolved_without_date()).alias("resolved_missing_date"))


def _audit_entry(
    audit: str, item: Column | str | None = None, member: Column | None = None
) -> Column:
    """Build a struct assigning a row to an audit item; `member` feeds the distinct count."""
    return struct(
        lit(audit).alias("audit"),
        lit(item).cast("string").alias("item"),
        lit(member).cast("string").alias("member"),
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Run all audits above in one scan, in long format: `audit`, `item`, `measure` and `n`."""
    null_checks = [
        (is_blank(col(name)), _audit_entry("blanks", name)) for name in KEY_FIELDS
    ]
    null_checks.append(
        (_is_resolved_without_date(), _audit_entry("resolved_missing_date"))
    )
    entries = array(
        _audit_entry("ids", member=col("incident_id")),
        _audit_entry("cohorts", col("cohort_month"), col("user_id")),
        _audit_entry("priority", col("priority")),
        _audit_entry("state", col("state")),
        *(when(condition, entry) for condition, entry in null_checks),
    )
    default_entries = array(_audit_entry("ids"), *(entry for _, entry in null_checks))
    defaults = raw.sparkSession.range(1).select(
        inline(default_entries), lit(0).alias("weight")
    )
    item_counts = (
        raw.select(inline(entries), lit(1).alias("weight"))
        .filter(col("audit").isNotNull())
        .unionByName(defaults)
        .groupBy("audit", "item")
        .agg(F.sum("weight").alias("rows"), count_distinct("member").alias("members"))
    )

    def to_map(**counts: Column) -> Column:
        return map_from_arrays(lit(list(counts)), array(*counts.values()))

    audit = col("audit")
    total = col("rows")
    distinct = col("members")
    id_counts = to_map(
        total_rows=total, unique_incident_ids=distinct, duplicates=total - distinct
    )
    measures = (
        when(audit == "ids", id_counts)
        .when(audit == "cohorts", to_map(users=distinct, incidents=total))
        .otherwise(to_map(rows=total))
    )
    return item_counts.select("audit", "item", explode(measures).alias("measure", "n"))
