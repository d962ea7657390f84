"""Tests for table and report cleaning, using synthetic dirty values and hand-computed results."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_raw_df, collect_rows, get_stage_metrics
from ticketloom.functions.labels import VOCABULARIES, Vocabulary
from ticketloom.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_incidents,
    normalize_values,
)
from ticketloom.operators.reconciliation import cleaning_rule_diff
from ticketloom.operators.table_cleaning import clean_table

MARCH_4 = datetime(2023, 3, 4, 9, 30)

# Cases per column: (raw value, expected stored table value, expected report value).
CLEANING_CASES = {
    "user_id": [("TBD", "TBD", None), (" u\xa0", " u\xa0", "u"), ("", "", None)],
    "opened_at": [
        ("04/03/2023 09:30", "2023-03-04 09:30:00", MARCH_4),
        ("04-03-2023", "2023-04-03 00:00:00", datetime(2023, 4, 3)),
        ("04/03/2023", None, datetime(2023, 3, 4)),
        ("4/3/2023  9:30", None, MARCH_4),
        ("2023-13-45", "2023-13-45 00:00:00", None),
    ],
    "months_since_onboard": [("3.7", 3, 3), ("3x", 3, 0), ("", 0, 0), (None, None, 0)],
    "priority": [(" p2 ", "2 - High", "2 - High"), ("\tP1", "Unknown", "1 - Critical")],
    "category": [(None, "UNKNOWN", None), ("", "", None), (" nét ", "NéT", "nét")],
    "location": [(None, "Unknown", None), (" N/A", "N/A", None)],
    "resolution_hrs": [("", None, None), ("N/A", 0.0, None), ("12h", 12.0, "12h")],
    "reopen_count": [(None, 0, None), ("never", 0, "never"), ("2x", 2, "2x")],
}


def collect_table_and_report_values(raw_df, table_column, report_column):
    table_rows = collect_rows(clean_table(raw_df).orderBy("incident_id"), table_column)
    report_rows = collect_rows(
        clean_incidents(raw_df).orderBy("incident_id"), report_column
    )
    return [left + right for left, right in zip(table_rows, report_rows, strict=True)]


@pytest.mark.parametrize("column", CLEANING_CASES)
def test_cleans_column_values(spark, column):
    raw_df = make_raw_df(spark, [{column: case[0]} for case in CLEANING_CASES[column]])
    assert collect_table_and_report_values(raw_df, column, column) == [
        case[1:] for case in CLEANING_CASES[column]
    ]


def test_reported_hours_fallback_applies_only_to_missing_dates_in_table_cleaning(spark):
    expected_hours = {
        "2023-03-05 10:00:00": (24.5, 24.5),
        "05-03-2023 10:00": (24.5, None),
        "05/03/2023 10:00": (None, 24.5),
        "N/A": (7.5, None),
        "TBD": (None, None),
        "2023-03-04": (-9.5, -9.5),
        "2023-03-04 09:31:30": (0.03, 0.02),
    }
    raw_df = make_raw_df(
        spark,
        [{"opened_at": str(MARCH_4), "resolved_at": end} for end in expected_hours],
    )
    assert collect_table_and_report_values(
        raw_df, "calc_resolution_hrs", "resolution_hrs_calc"
    ) == list(expected_hours.values())


def test_dedup_keeps_entire_earliest_record_across_partitions(spark):
    duplicates = [
        {"incident_id": "A", "ingest_seq": 500 - n, "user_id": f"u{n}"}
        for n in range(200)
    ]
    raw_df = make_raw_df(
        spark, [*duplicates, {"incident_id": "A", "ingest_seq": 7, "user_id": None}]
    )
    assert collect_table_and_report_values(
        raw_df.repartition(5), "user_id", "user_id"
    ) == [(None, None)]


def test_table_and_report_cleaning_differ_on_malformed_ids(spark):
    raw_df = make_raw_df(
        spark, [{"incident_id": key} for key in ["", " ", "N/A", None, " A", "A"]]
    )
    assert_same_rows(
        clean_table(raw_df).select("incident_id"), [("N/A",), (" A",), ("A",)]
    )
    report_df = clean_incidents(raw_df).select("incident_id", "ingest_seq")
    assert_same_rows(report_df, [(None, 1), ("A", 5)])
    expected_diff = [(1, "only_in_reports"), (3, "only_in_table"), (6, "only_in_table")]
    assert_same_rows(cleaning_rule_diff(raw_df), expected_diff)


@pytest.mark.parametrize("clean", [clean_incidents, clean_table])
def test_error_lists_missing_columns(spark, clean):
    with pytest.raises(ValueError, match="user_id, state"):
        clean(make_raw_df(spark, [{}]).drop("state", "user_id"))


def test_custom_rules_override_defaults(spark):
    rules = CleaningRules(
        missing_words=["-"],
        layouts=["M/d/yyyy"],
        vocabularies=VOCABULARIES | {"priority": Vocabulary({"Low": ["P4"]}, "Other")},
    )
    raw_values = {
        "user_id": "-",
        "number": "TBD",
        "opened_at": "3/4/2023",
        "priority": "p4",
    }
    clean_df = clean_incidents(make_raw_df(spark, [raw_values]), rules=rules)
    assert collect_rows(clean_df, *raw_values) == [
        (None, "TBD", datetime(2023, 3, 4), "Low")
    ]


def test_reusing_spelling_corrections_triggers_no_spark_stages(spark):
    corrections_df = spark.sql(
        "SELECT 'category' column_name, 'netwrk' alias_label, 'Network' spelling"
    )
    rules = DEFAULT_RULES.extended(respellings=corrections_df)
    raw_df = make_raw_df(
        spark, [{"category": "NETWRK", "location": "netwrk"}, {"category": None}]
    )
    labels_df = normalize_values(raw_df, rules).select("category", "location")
    assert_same_rows(labels_df, [("Network", "netwrk"), (None, "Campus")])
    assert not get_stage_metrics(spark, lambda: normalize_values(raw_df, rules))
