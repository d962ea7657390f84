"""Tests for queries on a synthetic six-ticket dataset against manually calculated results."""

from datetime import date, datetime

import pytest

from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, messages, collect_rows, make_tickets
from ticketloom.queries.catalogue import QUERIES

JAN = "2025-01"
FEB = "2025-02"
MAR = "2025-03"
APR = "2025-04"
HIGH, CRITICAL = "2 - High", "1 - Critical"

# Ticket defaults: user u1, priority P2, closed, opened at 9:30 and resolved at 11:30 on 10 January.
TICKETS = [
    {"sla_breached": "Yes", "resolution_hrs": "2.0"},
    {"incident_id": "i0001", "user_id": "late", "priority": "high"},
    {"user_id": "u2", "priority": "P1", "resolved_at": "N/A"}
    | {"assignment_group": "Crew", "reopen_count": "1"},
    {"months_since_onboard": "2"}
    | {"opened_at": "03/04/2025 08:00", "resolved_at": "2025-04-03 12:00:00"},
    {
        "user_id": "u2",
        "months_since_onboard": "1",
        "priority": "P1",
        "sla_breached": "Yes",
    }
    | {"opened_at": "2025-02-05 10:00:00", "resolved_at": "", "resolution_hrs": " "}
    | {"state": "New"},
    {"user_id": "u3", "cohort_month": FEB, "resolution_hrs": "3"}
    | {"opened_at": "2025-02-05 12:00:00", "resolved_at": "2025-02-05"},
]


def july(day: int, hour: int) -> datetime:
    return datetime(2025, 7, day, hour)


JULY_3_BATCH = {"batch_date": date(2025, 7, 3)}
FEED = [
    {"incident_id": "A", "state": "New", "updated_at": july(1, 8)},
    {"incident_id": "A", "state": "In Progress", "updated_at": july(3, 8)}
    | JULY_3_BATCH,
    {"incident_id": "A", "state": "New", "updated_at": july(1, 9)} | JULY_3_BATCH,
    {"incident_id": "A", "sla_breached": "Yes", "updated_at": july(3, 14)}
    | JULY_3_BATCH,
    {"incident_id": "B", "opened_at": "2025-07-02"} | JULY_3_BATCH,
]

EXPECTED = {
    "duplicate_audit": [(6, 5, 1)],
    "blank_audit": [(0, 0, 0, 1, 0, 0, 1)],
    "priority_counts": [("P2", 3), ("P1", 2), ("high", 1)],
    "state_counts": [("Closed", 5), ("New", 1)],
    "cohort_distribution": [(JAN, 3, 5), (FEB, 1, 1)],
    "resolved_missing_date": [(1,)],
    "raw_profile": [
        ("ids", None, "total_rows", 6),
        ("ids", None, "unique_incident_ids", 5),
        ("ids", None, "duplicates", 1),
        *(("blanks", name, "rows", 1) for name in ("resolved_at", "resolution_hrs")),
        *(
            ("blanks", name, "rows", 0)
            for name in ("user_id", "cohort_month", "opened_at")
        ),
        *(("blanks", name, "rows", 0) for name in ("priority", "state")),
        *(
            ("priority", name, "rows", n)
            for name, n in (("P2", 3), ("P1", 2), ("high", 1))
        ),
        *(("state", name, "rows", n) for name, n in (("Closed", 5), ("New", 1))),
        *(("cohorts", JAN, name, n) for name, n in (("users", 3), ("incidents", 5))),
        *(("cohorts", FEB, name, 1) for name in ("users", "incidents")),
        ("resolved_missing_date", None, "rows", 1),
    ],
    "monthly_volume": [
        (JAN, 2, 2, 1, 4.8, None, None),
        (FEB, 2, 2, 1, -12.0, 0.0, -16.8),
        (APR, 1, 1, 0, 4.0, -50.0, 16.0),
    ],
    "table_resolution_quality": [
        (JAN, 3, 4.5, 2.0, 7.5, 1, 33.3),
        (FEB, 1, -12.0, -12.0, -12.0, 0, 0.0),
    ],
    "group_scorecard": [
        (JAN, "Desk", 1, 2.0, 100.0, 0.0, 1),
        (JAN, "Crew", 1, 7.5, 0.0, 100.0, 2),
        (FEB, "Desk", 1, -12.0, 0.0, 0.0, 1),
        (APR, "Desk", 1, 4.0, 0.0, 0.0, 1),
    ],
    "sliced_measures": [
        (1, 5, 40.0, 33.33, -2.0, 5, -4.5, 3, 2, 75.0),
        (2, 2, 50.0, 50.0, None, 2, None, 1, 1, 100.0),
        (3, None, 0.0, None, None, None, None, None, 0, None),
    ],
    "ambiguous_date_repair": [
        (4, datetime(2025, 4, 3, 8), "swapped", datetime(2025, 3, 4, 8))
    ],
    "cohort_assignment_audit": [
        ("u1", True, JAN, 2, 1, 0, 1, 0),
        ("u2", True, JAN, 2, 1, 0, 0, 1),
        ("u3", False, None, 1, 1, None, None, None),
    ],
    "roster_retention": [
        (JAN, 0, 3, 2, 66.67),
        (JAN, 1, 3, 1, 33.33),
        (JAN, 2, 3, 0, 0.0),
        (JAN, 3, 3, 1, 33.33),
        *((JAN, month, 3, None, None) for month in range(4, 12)),
    ],
    "unbounded_retention": [
        (JAN, 0, 2, 2, 2, 100.0),
        (JAN, 1, 2, 2, 1, 100.0),
        (JAN, 2, 2, 1, 0, 50.0),
        *((JAN, month, 2, 0, 0, 0.0) for month in range(3, 12)),
        (FEB, 0, 1, 1, 1, 100.0),
        *((FEB, month, 1, 0, 0, 0.0) for month in range(1, 12)),
    ],
    "retention_by_first_incident": [
        (CRITICAL, "No", 1, 1, 1, 100.0),
        *((CRITICAL, "No", month, 1, 0, 0.0) for month in (2, 3)),
        *((HIGH, flag, month, 1, 0, 0.0) for flag in ("Yes", "No") for month in (1, 2)),
        (HIGH, "Yes", 3, 1, 1, 100.0),
    ],
    "retention_by_department": [
        *(("Sales", JAN, month, 1, 1, 100.0) for month in (0, 2)),
        *(("Legal", JAN, month, 1, 1, 100.0) for month in (0, 1)),
        ("Unknown", FEB, 0, 1, 1, 100.0),
    ],
    "pooled_retention_curve": [
        (0, 3, 3, 100.0),
        *((month, 3, 1, 33.33) for month in (1, 2)),
        (3, 2, 0, 0.0),
    ],
    "user_growth_accounting": [
        (JAN, 2, 2, 0, 0, 0),
        (FEB, 2, 1, 1, 0, 1),
        (MAR, 0, 0, 0, 0, 2),
        (APR, 1, 0, 0, 1, 0),
    ],
    "daily_backlog": [
        (CRITICAL, date(2025, 2, 5), 1, 0, 1),
        *((HIGH, date(2025, *day), 1, 1, 0) for day in ((1, 10), (2, 5), (4, 3))),
    ],
    "reported_hours_audit": [
        (JAN, "agrees", 1, 0),
        (JAN, "reported_only", 1, 0),
        (FEB, "time_missing", 1, 1),
        (APR, "disagrees", 1, 0),
    ],
    "cohort_breach_intervals": [
        (JAN, 2, 50.0, 9.45, 90.55, 33.33, "typical"),
        (FEB, 1, 0.0, 0.0, 79.35, 33.33, "typical"),
    ],
    "breach_rate_change": [(FEB, 50.0, 0.0, 0.0, 0.0), (APR, 0.0, -50.0, -50.0, 0.0)],
    "state_history": [
        ("A", 1, "New", HIGH, "Desk", july(1, 8), july(3, 8), 2),
        ("A", 2, "In Progress", HIGH, "Desk", july(3, 8), july(3, 14), 1),
        ("A", 3, "Closed", HIGH, "Desk", july(3, 14), None, 1),
    ],
    "late_arrival_audit": [
        (date(2025, 7, 1), 1, 1, 0, 0, 1, 1),
        (date(2025, 7, 3), 5, 4, 1, 1, 3, 1),
    ],
    "time_in_state": [
        ("Desk", "New", 1, 1, 48.0, 48.0),
        ("Desk", "In Progress", 1, 1, 6.0, 6.0),
    ],
}


@pytest.fixture(scope="module")
def desk(tmp_path_factory) -> str:
    feed = messages(FEED)
    roster = [("u1", 1, "Sales"), ("u2", 20, "Legal"), ("u9", 2, "Sales")]
    tables = {
        "incidents_raw": make_tickets(TICKETS),
        "incident_feed": [*feed, feed[3]],
        "user_roster": [
            {
                "user_id": user,
                "onboarded_on": date(2025, 1, day),
                "department": department,
            }
            for user, day, department in roster
        ],
        "saved_views": [
            {"view_id": 1},
            {"view_id": 2, "priorities": [CRITICAL]},
            {"view_id": 3, "from_month": "2026-01"},
        ],
    }
    return str(write_tables(tmp_path_factory.mktemp("desk"), tables))


def round_floats(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(round(v, 2) if isinstance(v, float) else v for v in row) for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, desk, name):
    assert_same_rows(
        round_floats(collect_rows(QUERIES[name](spark, desk))), EXPECTED[name]
    )


def test_cube_computes_grand_total_and_priority_subtotals(spark, desk):
    cube_df = QUERIES["slicer_cube"](spark, desk).filter(
        "grouped_by IN ('', 'priority')"
    )
    assert_same_rows(
        cube_df.select("priority", "incidents", "users", "breaches", "avg_hrs"),
        [(None, 5, 3, 2, -2.0), (HIGH, 3, 2, 1, -2.0), (CRITICAL, 2, 1, 1, None)],
    )


@pytest.mark.parametrize("name", ["monthly_volume", "table_resolution_quality"])
def test_large_reported_hours_cancel_without_precision_loss(spark, tmp_path, name):
    rows = make_tickets(
        {"resolved_at": "", "resolution_hrs": hours}
        for hours in ("1e18", "30", "-1e18")
    )
    result_df = QUERIES[name](
        spark, str(write_tables(tmp_path, {"incidents_raw": rows}))
    )
    assert collect_rows(result_df, "avg_resolution_hrs") == [(10.0,)]


def test_breach_rate_decomposition_matches_monthly_trend(spark, tmp_path):
    null_id_row = {"incident_id": None, "sla_breached": "Yes", "priority": "Low"}
    rows = make_tickets(
        [{}, {"opened_at": "2025-02-01"}, null_id_row | {"opened_at": "2025-02-01"}]
    )
    tables_dir = str(write_tables(tmp_path, {"incidents_raw": rows}))
    assert collect_rows(QUERIES["monthly_trend"](spark, tables_dir), "breach_rate_pct")[
        1
    ] == (100.0,)
    change_df = QUERIES["breach_rate_change"](spark, tables_dir)
    assert collect_rows(change_df) == [(FEB, 100.0, 100.0, 0.0, 100.0)]


def test_top_users_includes_all_ties_in_large_cohort(spark, tmp_path):
    rows = make_tickets({"user_id": f"u{n % 500}"} for n in range(501))
    top_df = QUERIES["top_users"](
        spark, str(write_tables(tmp_path, {"incidents_raw": rows}))
    )
    assert collect_rows(top_df, "rank_in_cohort") == [(1,)] + [(2,)] * 499
