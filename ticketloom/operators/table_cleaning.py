"""Cleaning rules for the stored table that analysts query.

The output stays close to the source: ids are kept verbatim, dates are reformatted as strings even
when invalid, and reported hours are the fallback when a date is missing. `cleaning` defines the
stricter rules for the reports, and `reconciliation` shows where the two differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, trim, when

from ticketloom.functions import dates
from ticketloom.functions.evaluation import built_once, isolate_codegen
from ticketloom.functions.labels import UNKNOWN, VOCABULARIES
from ticketloom.functions.numbers import decimal_prefix, integer_prefix
from ticketloom.functions.rounding import RoundingMode
from ticketloom.functions.text import ascii_upper, is_blank, is_missing_date
from ticketloom.operators.dedup import drop_blank_keys, keep_first
from ticketloom.schemas import INCIDENT_COLUMNS, require_columns

CALENDAR_COLUMNS = ("incident_month", "incident_year", "incident_month_num")
TABLE_COLUMNS = (*INCIDENT_COLUMNS, *CALENDAR_COLUMNS, "calc_resolution_hrs")


def _isolate_codegen(**columns: Column) -> dict[str, Column]:
    return {name: isolate_codegen(value) for name, value in columns.items()}


@built_once
def _iso_date_columns() -> dict[str, Column]:
    resolved_at = col("resolved_at")
    reformatted = coalesce(
        dates.rewrite_as_iso(resolved_at, dates.RESOLVED_AT_FORMATS), resolved_at
    )
    return _isolate_codegen(
        opened_at=dates.rewrite_as_iso(col("opened_at"), dates.OPENED_AT_FORMATS),
        resolved_at=when(~is_missing_date(resolved_at), reformatted),
    )


@built_once
def _timestamp_columns() -> dict[str, Column]:
    return _isolate_codegen(
        _opened=dates.read_iso(col("opened_at")),
        _resolved=dates.read_iso(col("resolved_at")),
    )


@built_once
def _calendar_columns() -> dict[str, Column]:
    valid_opened_at = when(col("_opened").isNotNull(), col("opened_at"))
    return _isolate_codegen(
        incident_month=substring(valid_opened_at, 1, 7),
        incident_year=substring(valid_opened_at, 1, 4),
        incident_month_num=substring(valid_opened_at, 6, 2),
    )


@built_once
def _label_columns() -> dict[str, Column]:
    def clean_free_text(name: str) -> Column:
        return coalesce(trim(name), lit(UNKNOWN))

    standardized = {
        name: vocabulary.standardize(trim(name), ascii_upper)
        for name, vocabulary in VOCABULARIES.items()
    }
    return _isolate_codegen(
        **standardized,
        category=ascii_upper(clean_free_text("category")),
        assignment_group=clean_free_text("assignment_group"),
        location=clean_free_text("location"),
    )


@built_once
def _numeric_columns() -> dict[str, Column]:
    reported_hours = col("resolution_hrs")
    return _isolate_codegen(
        months_since_onboard=integer_prefix(col("months_since_onboard")),
        resolution_hrs=when(~is_blank(reported_hours), decimal_prefix(reported_hours)),
        reopen_count=coalesce(integer_prefix(col("reopen_count")), lit(0)),
    )


@built_once
def _resolution_hours_columns() -> dict[str, Column]:
    has_missing_date = col("opened_at").isNull() | col("resolved_at").isNull()
    fallback_hours = when(has_missing_date, col("resolution_hrs"))
    elapsed_hours = dates.hours_between(
        col("_opened"), col("_resolved"), RoundingMode.AWAY_FROM_ZERO
    )
    return _isolate_codegen(calc_resolution_hrs=coalesce(elapsed_hours, fallback_hours))


def _with_date_columns(raw: DataFrame) -> DataFrame:
    return (
        raw.withColumns(_iso_date_columns())
        .withColumns(_timestamp_columns())
        .withColumns(_calendar_columns())
    )


def rewrite_dates(raw: DataFrame) -> DataFrame:
    """Reformat both date strings as ISO and add calendar columns where `opened_at` is valid.

    If the format is unrecognized, `opened_at` becomes null and `resolved_at` is left unchanged.
    """
    return _with_date_columns(raw).drop(*_timestamp_columns())


def normalize_labels(raw: DataFrame) -> DataFrame:
    """Standardize priority, state and SLA flag; trim and fill nulls in the free-text labels."""
    return raw.withColumns(_label_columns())


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Parse period, reported hours and reopen count from the numeric prefix of each string."""
    return raw.withColumns(_numeric_columns())


def normalize_table_values(raw: DataFrame) -> DataFrame:
    """Apply all normalization rules to every raw row and add `calc_resolution_hrs`.

    Hours are computed from the two dates. They fall back to the reported hours when a date is
    missing, but not when it is present and unparseable.
    """
    require_columns(raw, INCIDENT_COLUMNS)
    normalized = coerce_numbers(normalize_labels(_with_date_columns(raw)))
    return normalized.withColumns(_resolution_hours_columns()).drop(
        *_timestamp_columns()
    )


def clean_table(raw: DataFrame, arrival: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Clean and deduplicate on verbatim, non-blank incident id, keeping the first by `arrival`."""
    normalized = normalize_table_values(drop_blank_keys(raw, "incident_id"))
    return keep_first(normalized, ["incident_id"], arrival).select(*TABLE_COLUMNS)
