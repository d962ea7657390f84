"""Tests for reports and analyses against manually calculated results."""

from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, make_clean_df, make_raw_df, collect_rows
from ticketloom.operators import dashboard, slicers, summaries, table_analyses
from ticketloom.operators.quality import (
    resolution_percentiles,
    resolution_quality,
    resolution_survival,
)
from ticketloom.operators.ranking import user_volume_deciles
from ticketloom.operators.retention import (
    retention_drop,
    retention_long,
    retention_wide,
)
from ticketloom.operators.table_cleaning import clean_table
from ticketloom.operators.trends import monthly_trend, yoy_change
from ticketloom.operators.workload import volume_spikes
from ticketloom.queries.catalogue import QUERIES
from ticketloom.schemas import RETENTION_LONG


def make_clean_table_df(spark, overrides):
    return clean_table(make_raw_df(spark, overrides))


def active(user, period, cohort="2025-01"):
    return {
        "user_id": user,
        "months_since_onboard": str(period),
        "cohort_month": cohort,
    }


def make_month_tickets(month, total, breached=0):
    flags = ["Yes"] * breached + ["No"] * (total - breached)
    return [{"opened_at": f"{month}-05", "sla_breached": flag} for flag in flags]


def test_cohort_size_counts_all_periods_and_retention_can_rise(spark):
    rows = [
        active("a", 0),
        active("a", 0),
        active("a", 6),
        active("b", 6),
        active("c", 12),
    ]
    long_df = retention_long(
        make_clean_df(spark, [*rows, active(None, 3), active("d", 0, None)])
    )
    assert_same_rows(
        long_df,
        [
            ("2025-01", 0, 1, 3, 33.3),
            ("2025-01", 3, 0, 3, 0.0),
            ("2025-01", 6, 2, 3, 66.7),
        ],
    )
    wide_df = retention_wide(long_df)
    assert collect_rows(wide_df) == [
        ("2025-01", 33.3, None, None, 0.0, None, None, 66.7, *[None] * 5, 3)
    ]
    assert collect_rows(retention_drop(wide_df)) == [("2025-01", 33.3, 66.7, -33.4)]
    checkpoint_df = table_analyses.retention_checkpoint(
        make_clean_table_df(spark, rows)
    )
    assert collect_rows(checkpoint_df) == [("2025-01", 1, 2, 200.0, -1)]


def test_retention_horizon_is_configurable(spark):
    clean_df = make_clean_df(spark, [active("a", 0), active("a", 40), active("b", 64)])
    wide_df = retention_wide(retention_long(clean_df, horizon=41), horizon=41)
    assert collect_rows(wide_df, "M0", "M39", "M40") == [(50.0, None, 50.0)]
    with pytest.raises(ValueError, match="horizon"):
        retention_long(clean_df, horizon=100)


def test_reports_round_half_even_and_table_analyses_round_half_up(spark):
    rows = [active("a", 1), *(active(f"u{n}", 12) for n in range(15))]
    assert collect_rows(
        retention_long(make_clean_df(spark, rows)), "retention_pct"
    ) == [(6.2,)]
    analysis_df = table_analyses.table_retention(make_clean_table_df(spark, rows))
    assert collect_rows(analysis_df, "retention_pct") == [(6.3,)]


def test_rolling_average_uses_rounded_rates_in_report_and_exact_rates_in_table(spark):
    rows = (
        make_month_tickets("2025-01", 1)
        + make_month_tickets("2025-02", 3, 2)
        + make_month_tickets("2025-04", 3, 2)
    )
    trend_df = monthly_trend(make_clean_df(spark, rows)).orderBy("incident_month")
    assert collect_rows(
        trend_df, "mom_incident_change_pct", "rolling_3m_breach_pct"
    ) == [
        (None, 0.0),
        (200.0, 33.4),
        (0.0, 44.5),
    ]
    analysis_df = table_analyses.rolling_breach_rate(make_clean_table_df(spark, rows))
    assert collect_rows(analysis_df, "rolling_3m_breach_pct") == [
        (0.0,),
        (33.3,),
        (44.4,),
    ]


def test_rolling_average_of_repeating_decimals_rounds_half_up(spark):
    rows = (
        make_month_tickets("2025-01", 3, 1)
        + make_month_tickets("2025-02", 3, 1)
        + make_month_tickets("2025-03", 48, 13)
    )
    analysis_df = table_analyses.rolling_breach_rate(make_clean_table_df(spark, rows))
    assert collect_rows(analysis_df, "rolling_3m_breach_pct")[-1] == (31.3,)


def test_missing_id_counts_toward_breaches_but_not_total_incidents(spark):
    rows = [{"incident_id": "N/A", "sla_breached": "Yes"}, {"sla_breached": "Yes"}]
    clean_df = make_clean_df(spark, rows)
    assert collect_rows(
        monthly_trend(clean_df), "total_incidents", "breach_rate_pct"
    ) == [(1, 200.0)]
    missing_id_quality_df = resolution_quality(make_clean_df(spark, rows[:1]))
    assert collect_rows(missing_id_quality_df) == [
        ("2025-01", 0, 2.0, 2.0, 2.0, 1, None)
    ]


def test_year_on_year_compares_calendar_months(spark):
    rows = (
        make_month_tickets("2023-01", 10)
        + make_month_tickets("2023-02", 7)
        + make_month_tickets("2024-01", 15)
    )
    yoy_df = yoy_change(monthly_trend(make_clean_df(spark, rows)))
    assert_same_rows(
        yoy_df.dropna(),
        [("month", "2024-01", 15, 10, 50.0), ("year", "2024", 15, 10, 50.0)],
    )


def test_top_users_includes_ties(spark):
    rows = [{"user_id": user} for user in "aaaaabbbbcccddde"]
    top_df = table_analyses.top_users(make_clean_table_df(spark, rows))
    assert collect_rows(top_df, "user_id", "rank_in_cohort") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 3),
    ]


def test_deciles_split_ties_and_omit_empty_buckets(spark):
    deciles_df = user_volume_deciles(
        make_clean_df(spark, [{"user_id": user} for user in "aabc"])
    )
    assert collect_rows(deciles_df, "decile", "users", "cumulative_share_pct") == [
        (1, 1, 50.0),
        (4, 1, 75.0),
        (7, 1, 100.0),
    ]


def test_summaries_break_ties_by_earliest_cohort(spark):
    rows = [active("a", period, cohort) for cohort in "DBAC" for period in (0, 6)]
    clean_df = make_clean_df(spark, rows)
    wide_df = retention_wide(retention_long(clean_df))
    quality_df = resolution_quality(clean_df)
    top_df = summaries.top_breach_cohorts(quality_df)
    assert collect_rows(top_df, "place", "cohort_month") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]
    assert collect_rows(
        summaries.best_retained_cohort(retention_drop(wide_df)), "cohort_month"
    ) == [("A",)]
    findings_df = summaries.key_findings(wide_df, monthly_trend(clean_df), quality_df)
    assert {subject for (subject,) in collect_rows(findings_df, "subject")} == {
        None,
        "A",
        "2025-01",
    }


def test_dashboard_reports_weighted_and_unweighted_breach_rates(spark):
    clean_df = make_clean_df(
        spark, make_month_tickets("2025-01", 1, 1) + make_month_tickets("2025-02", 3)
    )
    measures_df = dashboard.dashboard_measures(
        retention_wide(retention_long(clean_df)),
        monthly_trend(clean_df),
        resolution_quality(clean_df),
    )
    columns = [
        "overall_breach_rate",
        "avg_breach_rate",
        "total_active_users",
        "total_users",
    ]
    assert collect_rows(measures_df, *columns) == [(25.0, 50.0, 2, 1)]


def test_heatmap_matches_color_scale(spark):
    colors = {0.0: "#D73027", 25.0: "#EB8859", 50.0: "#FEE08B", 100.0: "#1A9850"}
    long_df = spark.createDataFrame(
        [("c", 0, 0, 0, pct) for pct in [*colors, None]], RETENTION_LONG
    )
    assert (
        dict(
            collect_rows(dashboard.retention_heatmap(long_df), "retention_pct", "color")
        )
        == colors
    )


def test_slice_incidents_filters_by_selected_values(spark):
    clean_df = make_clean_df(
        spark, [{"priority": "P1"}, {"priority": "P1", "state": "New"}, {}]
    )
    filters = {"priority": ["1 - Critical"], "state": ["Closed"], "location": []}
    filtered_df = slicers.slice_incidents(clean_df, **filters)
    assert collect_rows(filtered_df, "incident_id") == [("i0001",)]


def test_percentiles_use_linear_interpolation(spark):
    end_times = ["10:30", "10:30", "12:30", "19:30"]
    clean_df = make_clean_df(
        spark, [{"resolved_at": f"2025-01-10 {end}:00"} for end in end_times]
    )
    assert_same_rows(resolution_percentiles(clean_df), [("2025-01", 4, 2.0, 7.9, 9.79)])


def test_survival_curve_counts_open_incidents_as_at_risk(spark):
    rows = [
        {"resolved_at": "2025-01-10 09:30:01"},
        {"resolved_at": "2025-01-10 14:30:00"},
        {"state": "New"},
        {"state": "Cancelled", "opened_at": "2025-01-10 12:30:00"},
    ]
    survival_df = resolution_survival(make_clean_df(spark, rows))
    assert_same_rows(
        survival_df, [("2 - High", 1, 3, 1, 2 / 3), ("2 - High", 5, 1, 1, 0.0)]
    )


@pytest.mark.parametrize(("incidents", "flagged"), [(5, False), (6, True)])
def test_spike_is_flagged_only_above_threshold(spark, incidents, flagged):
    daily_counts = [1, 3] * 14 + [incidents]
    tickets = [
        {"opened_at": str(date(2025, 1, 1) + timedelta(days=day))}
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    spikes_df = volume_spikes(make_clean_df(spark, tickets))
    assert (
        collect_rows(spikes_df)
        == [("network", date(2025, 1, 29), 6, 2.0, 1.0)] * flagged
    )


SORT_KEYS = {
    "cohort_sizes": ["cohort_month"],
    "table_retention": ["cohort_month", "month_number"],
    "retention_checkpoint": ["retention_at_m6_pct"],
    "monthly_volume": ["incident_month"],
    "table_resolution_quality": ["cohort_month"],
    "top_users": ["cohort_month", "rank_in_cohort"],
    "rolling_breach_rate": ["incident_month"],
    "retention_long": ["cohort_month", "months_since_onboard"],
    "retention_wide": ["cohort_month"],
    "monthly_trend": ["incident_month"],
    "resolution_quality": ["cohort_month"],
    "retention_drop": ["cohort_month"],
    "recent_trend": ["incident_month"],
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_are_sorted_with_nulls_first(spark, data_dir, name):
    rows = QUERIES[name](spark, str(data_dir / "sf0.001")).collect()
    keys = [
        [(row[key] is not None, row[key]) for key in SORT_KEYS[name]] for row in rows
    ]
    assert len(keys) > 1 and keys == sorted(keys)
