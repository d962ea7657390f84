"""Test sketches against exact results, and models against simple baselines on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, make_clean_df, collect_rows, run_sql
from ticketloom.models import linear
from ticketloom.models.forecast import forecast_volume
from ticketloom.models.incident_outcomes import (
    predict_breach_risk,
    predict_resolution_hours,
)
from ticketloom.models.matrix_completion import complete_retention
from ticketloom.models.segments import segment_users
from ticketloom.queries import estimates
from ticketloom.queries.catalogue import QUERIES
from ticketloom.queries.inputs import read_clean_incidents
from ticketloom.queries.statements import has_statement, build_statement
from ticketloom.schemas import RETENTION_LONG

COHORT_PERIOD_KEYS = ["cohort_month", "months_since_onboard"]


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.1")


def run_reference_query(tables: str, query_name: str) -> pd.DataFrame:
    columns, rows = run_sql(tables, build_statement(query_name))
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


@pytest.fixture(scope="module")
def clean(tables):
    return run_reference_query(tables, "clean_incidents")


def assert_close_counts(estimated: pd.Series, exact: pd.Series) -> None:
    assert sorted(estimated.index) == sorted(exact.index)
    assert ((estimated[exact.index] - exact).abs() <= np.maximum(0.05 * exact, 2)).all()


def mean_squared_error(predicted: pd.Series, actual: pd.Series) -> float:
    assert predicted.notna().all()
    return ((predicted - actual) ** 2).mean()


def predict_group_means(
    train_df: pd.DataFrame, test_df: pd.DataFrame, group_col: str, label_col: str
) -> pd.Series:
    return (
        test_df[group_col]
        .map(train_df.groupby(group_col)[label_col].mean())
        .fillna(train_df[label_col].mean())
    )


def split_train_test_by_time(
    df: pd.DataFrame, time_col: str, n_test_periods: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_holdout = df[time_col].isin(sorted(df[time_col].unique())[-n_test_periods:])
    return df[~is_holdout], df[is_holdout]


def test_approx_retention_is_within_tolerance(spark, tables):
    approx_df = (
        estimates.approx_retention(spark, tables)
        .toPandas()
        .set_index(COHORT_PERIOD_KEYS)
    )
    exact_df = run_reference_query(tables, "retention_long").set_index(
        COHORT_PERIOD_KEYS
    )
    assert_close_counts(approx_df.active_users, exact_df.active_users)
    assert_close_counts(approx_df.cohort_size, exact_df.cohort_size)
    assert np.allclose(
        approx_df.retention_pct, 100 * approx_df.active_users / approx_df.cohort_size
    )


def test_sketch_rollup_approximates_distinct_user_counts(spark, tables, clean):
    valid_df = clean.dropna(subset=["user_id", "opened_at"])
    year = valid_df.incident_month.str[:4]
    periods = {
        "month": valid_df.incident_month,
        "quarter": year + "-Q" + valid_df.opened_at.dt.quarter.astype(str),
        "year": year,
        "all": "all",
    }
    expanded_df = pd.concat(
        valid_df.assign(grain=grain, period=period) for grain, period in periods.items()
    )
    users_by_period = expanded_df.groupby(["grain", "period"]).user_id
    rollup_df = estimates.approx_active_users_rollup(spark, tables).toPandas()
    rollup_df = rollup_df.set_index(["grain", "period"])
    assert rollup_df.incidents.to_dict() == users_by_period.size().to_dict()
    assert_close_counts(rollup_df.users_estimate, users_by_period.nunique())


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = run_reference_query(tables, "resolved_incidents").groupby(
        ["incident_month", "priority"]
    )
    result = collect_rows(estimates.approx_resolution_quantiles(spark, tables))
    assert len(result) == groups.ngroups
    for month, priority, n_resolved, *values in result:
        hours = groups.get_group((month, priority)).resolution_hrs_calc.to_numpy()
        assert n_resolved == len(hours)
        for quantile, value in zip([0.5, 0.9, 0.99], values, strict=True):
            assert value in hours
            assert (hours < value).sum() <= (quantile + 0.005) * n_resolved + 1
            assert (hours <= value).sum() >= (quantile - 0.005) * n_resolved - 1


def test_breach_risk_model_beats_group_rate_baseline(spark, tables, clean):
    df = (
        clean.dropna(subset=["incident_id", "opened_at"])
        .set_index("incident_id")
        .sort_index()
    )
    df["label"] = df.sla_breached.map({"Yes": 1, "No": 0})
    train_df, test_df = split_train_test_by_time(df, "incident_month", 6)
    scored_df = (
        estimates.breach_risk_model(spark, tables).toPandas().set_index("incident_id")
    )
    assert scored_df.actual.sort_index().equals(test_df.label)
    assert scored_df.breach_probability.between(0, 1).all()
    baseline_mse = mean_squared_error(
        predict_group_means(train_df, test_df, "assignment_group", "label"),
        test_df.label,
    )
    assert (
        mean_squared_error(scored_df.breach_probability, test_df.label) < baseline_mse
    )


def test_resolution_hours_model_beats_priority_mean_baseline(spark, tables, clean):
    df = (
        clean.dropna(subset=["incident_id", "opened_at"])
        .set_index("incident_id")
        .sort_index()
    )
    has_valid_resolution = df.state.isin(["Resolved", "Closed"]) & (
        df.resolution_hrs_calc >= 0
    )
    df["label"] = np.log1p(df.resolution_hrs_calc.where(has_valid_resolution))
    train_df, test_df = split_train_test_by_time(df, "incident_month", 6)
    scored_df = (
        estimates.resolution_hours_model(spark, tables)
        .toPandas()
        .set_index("incident_id")
    )
    assert np.log1p(scored_df.actual_hrs).sort_index().equals(test_df.label)
    baseline_mse = mean_squared_error(
        predict_group_means(train_df, test_df, "priority", "label"), test_df.label
    )
    assert (
        mean_squared_error(np.log1p(scored_df.predicted_hrs), test_df.label)
        < baseline_mse
    )


def test_return_model_is_within_tolerance_of_early_volume_baseline(
    spark, tables, clean
):
    last_cohort = str(pd.Period(clean.incident_month.dropna().max()) - 6)
    period = clean.months_since_onboard
    members_df = (
        clean.assign(early=period.between(0, 2), label=(period == 6).astype(int))
        .groupby(["cohort_month", "user_id"])
        .agg(
            early=("early", "sum"),
            label=("label", "max"),
            cohort=("cohort_month", "first"),
        )
    )
    members_df = members_df[
        (members_df.early > 0) & members_df.cohort.between("0001-01", last_cohort)
    ]
    train_df, test_df = split_train_test_by_time(
        members_df.assign(volume=members_df.early.clip(upper=5)), "cohort", 6
    )
    scored_df = estimates.m6_return_model(spark, tables).toPandas()
    scored_df = scored_df.set_index(["cohort_month", "user_id"]).sort_index()
    assert scored_df.actual.equals(test_df.label) and scored_df.early_incidents.equals(
        test_df.early
    )
    baseline_mse = mean_squared_error(
        predict_group_means(train_df, test_df, "volume", "label"), test_df.label
    )
    assert (
        mean_squared_error(scored_df.return_probability, test_df.label)
        <= 1.03 * baseline_mse
    )


def test_forecast_is_within_tolerance_of_recent_mean_baseline(spark, tables, clean):
    keys = ["assignment_group", "incident_month"]
    train_df, test_df = split_train_test_by_time(
        clean.dropna(subset=keys), "incident_month", 3
    )
    recent_mean = (
        split_train_test_by_time(train_df, "incident_month", 3)[1]
        .groupby(keys[0])
        .size()
        / 3
    )
    forecast_df = (
        estimates.volume_forecast(spark, tables).toPandas().set_index(keys, drop=False)
    )
    actual = test_df.groupby(keys).size().reindex(forecast_df.index, fill_value=0)
    assert len(forecast_df) == 3 * train_df.assignment_group.nunique()
    assert (
        forecast_df.actual_incidents.equals(actual)
        and (forecast_df.forecast_incidents >= 0).all()
    )
    baseline_error = (
        (forecast_df.assignment_group.map(recent_mean).fillna(0) - actual).abs().sum()
    )
    assert (forecast_df.forecast_incidents - actual).abs().sum() <= 1.3 * baseline_error


def test_forecast_does_not_train_on_holdout_rows(spark):
    history = [{"opened_at": f"2025-{month:02d}-01"} for month in range(1, 9)] * 4
    holdout_spike = [
        {"opened_at": "2025-08-02", "assignment_group": group}
        for group in ["Desk", "New"] * 9
    ]
    assert_same_rows(
        forecast_volume(make_clean_df(spark, history + holdout_spike)),
        [
            ("Desk", "2025-06", 4, 4.0),
            ("Desk", "2025-07", 4, 4.0),
            ("Desk", "2025-08", 13, 4.0),
        ],
    )


def test_breach_risk_does_not_train_on_holdout_labels(spark, awkward_dir):
    clean_df = read_clean_incidents(spark, str(awkward_dir))
    scored_df = predict_breach_risk(clean_df)
    holdout_start = scored_df.agg(F.min("incident_month")).first()[0]
    modified_label = when(
        col("incident_month") < holdout_start, col("sla_breached")
    ).otherwise("Yes")
    rescored_df = predict_breach_risk(
        clean_df.withColumn("sla_breached", modified_label)
    )
    before, after = (
        dict(collect_rows(df, "incident_id", "breach_probability"))
        for df in (scored_df, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize("seed", range(3))
def test_models_stay_within_tolerance_of_baseline_with_noise_features(spark, seed):
    rng = np.random.default_rng(seed)
    n = 2000 + 200 * seed
    priority = rng.integers(4, size=n)
    group_ids = rng.integers(36 if seed else 3, size=n)
    df = pd.DataFrame(
        {
            "incident_id": np.arange(n),
            "incident_month": [f"2025-{1 + i % 12:02d}" for i in range(n)],
            "opened_at": pd.Timestamp(2025, 1, 1)
            + pd.to_timedelta(rng.integers(7, size=n), "D"),
            "priority": priority.astype(str),
            "assignment_group": [
                f"{'tT'[group_id % 2]}{group_id // 2}" for group_id in group_ids
            ],
            "category": rng.integers(12, size=n).astype(str),
            "location": rng.integers(40, size=n).astype(str),
            "state": "Closed",
            "sla_breached": np.where(
                rng.random(n) < 0.2 + 0.2 * (group_ids % 3), "Yes", "No"
            ),
            "resolution_hrs_calc": np.exp(rng.normal(2 + 0.5 * priority)),
        }
    )
    clean_df = spark.createDataFrame(df)
    risks = (
        predict_breach_risk(clean_df)
        .toPandas()
        .set_index("incident_id")
        .breach_probability
    )
    hours = (
        predict_resolution_hours(clean_df)
        .toPandas()
        .set_index("incident_id")
        .predicted_hrs
    )
    for predicted, label, group_col in [
        (risks, (df.sla_breached == "Yes").astype(float), "assignment_group"),
        (np.log1p(hours), np.log1p(df.resolution_hrs_calc), "priority"),
    ]:
        train_df, test_df = split_train_test_by_time(
            df.assign(label=label), "incident_month", 6
        )
        baseline_mse = mean_squared_error(
            predict_group_means(train_df, test_df, group_col, "label"), test_df.label
        )
        assert mean_squared_error(predicted, test_df.label) <= 1.02 * baseline_mse


def test_fit_raises_when_max_iterations_is_reached(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        predict_breach_risk(read_clean_incidents(spark, str(awkward_dir)))


def test_breach_risk_handles_single_class_or_empty_training_set(spark):
    rows = [{"opened_at": f"2025-{month:02d}-01"} for month in range(1, 8)]
    assert (
        collect_rows(
            predict_breach_risk(make_clean_df(spark, rows)), "breach_probability"
        )
        == [(0.0,)] * 6
    )
    assert collect_rows(predict_breach_risk(make_clean_df(spark, rows[1:]))) == []


def test_segment_inertia_is_no_worse_than_bucketing_by_active_months(
    spark, tables, clean
):
    first_year_df = clean[clean.months_since_onboard.between(0, 11)]
    vectors = pd.crosstab(
        first_year_df.user_id, first_year_df.months_since_onboard
    ).clip(upper=1)
    segments_df = estimates.user_segments(spark, tables).toPandas().set_index("user_id")
    assert segments_df.activity.to_dict() == vectors.astype(str).sum(axis=1).to_dict()
    assert segments_df.groupby("activity").segment.nunique().max() == 1
    mean_active_months = vectors.sum(axis=1).groupby(segments_df.segment).mean()
    assert list(mean_active_months.sort_values().index) == [1, 2, 3, 4]

    def compute_inertia(cluster_ids: pd.Series) -> float:
        return (
            ((vectors - vectors.groupby(cluster_ids).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(segments_df.segment) <= compute_inertia(
        (vectors.sum(axis=1) - 1) // 3
    )


@pytest.mark.parametrize("patterns", [1, 3, 4, 5])
def test_segment_count_matches_distinct_patterns_up_to_four(spark, patterns):
    user_periods = [
        (n, period) for n in range(patterns) for period in range(12) if period != n
    ]
    rows = [
        {"user_id": f"u{n}", "months_since_onboard": str(period)}
        for n, period in user_periods
    ]
    segments = collect_rows(segment_users(make_clean_df(spark, rows)), "segment")
    assert set(segments) == {(n + 1,) for n in range(min(patterns, 4))}


def test_matrix_completion_preserves_observed_marginal_totals(spark, tables):
    cells_df = estimates.retention_matrix_completion(spark, tables).toPandas()
    observed_df = cells_df.dropna(subset="observed_users")
    assert (
        len(observed_df)
        == (run_reference_query(tables, "retention_long").active_users > 0).sum()
        < len(cells_df)
    )
    for dimension in COHORT_PERIOD_KEYS:
        totals_df = observed_df.groupby(dimension)[
            ["observed_users", "fitted_users"]
        ].sum()
        assert np.allclose(totals_df.fitted_users, totals_df.observed_users, rtol=1e-10)
    fitted_df = cells_df.pivot(
        index=COHORT_PERIOD_KEYS[0],
        columns=COHORT_PERIOD_KEYS[1],
        values="fitted_users",
    )
    assert np.linalg.matrix_rank(fitted_df.to_numpy()) == 1


def test_matrix_completion_spans_weak_links_but_not_disconnected_components(spark):
    observed = {
        ("a", 0): 10**6,
        ("a", 1): 1,
        ("b", 1): 10**6,
        ("b", 2): 2 * 10**6,
        ("c", 7): 5,
    }
    cells = [
        (*cell, n_users, 10**7, 0.0)
        for cell, n_users in (observed | {("c", 0): 0}).items()
    ]
    result_df = complete_retention(spark.createDataFrame(cells, RETENTION_LONG))
    fitted = {
        row[:2]: row[2]
        for row in collect_rows(result_df, *COHORT_PERIOD_KEYS, "fitted_users")
    }
    assert fitted == pytest.approx(observed | {("a", 2): 2, ("b", 0): 10**12}, rel=1e-6)


ESTIMATE_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == estimates.__name__
]


@pytest.mark.parametrize(
    "name", [name for name in ESTIMATE_QUERIES if not has_statement(name)]
)
def test_estimates_handle_edge_case_and_empty_tables(
    spark, tmp_path, awkward_dir, name
):
    result_df = QUERIES[name](spark, str(awkward_dir))
    assert (
        np.isfinite(result_df.toPandas().iloc[:, -1].astype(float)).all()
        and not result_df.isEmpty()
    )
    empty_df = QUERIES[name](spark, str(write_tables(tmp_path, {})))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
