"""Test the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from tests.support import make_clean_df, get_query_plan, get_stage_metrics
from ticketloom.operators import quality, retention, slicers, trends
from ticketloom.operators.cleaning import clean_incidents
from ticketloom.operators.csv_records import parse_records
from ticketloom.operators.reconciliation import cleaning_rule_diff
from ticketloom.operators.table_analyses import top_users
from ticketloom.operators.table_cleaning import clean_table
from ticketloom.operators.validation import with_broken_rules
from ticketloom.session import temporary_settings
from ticketloom.sources.line_archive import archived_lines
from ticketloom.sources.tables import read_table

JIT_LIMIT_BYTES = 8000


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return read_table(spark, str(awkward_dir), "incidents_raw")


@pytest.mark.parametrize(
    ("report", "columns", "shuffles"),
    [
        (retention.retention_long, "user_id cohort_month months_since_onboard", 3),
        (trends.monthly_trend, "user_id opened_at resolved_at sla_breached", 4),
        (
            quality.resolution_quality,
            "cohort_month opened_at resolved_at state sla_breached",
            2,
        ),
    ],
)
def test_report_uses_single_scan_with_column_pruning(raw, report, columns, shuffles):
    plan = get_query_plan(report(clean_incidents(raw)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "ingest_seq",
        "incident_id",
        *columns.split(),
    ]
    assert len(re.findall(r"\) Exchange", plan)) == shuffles
    assert "Join" not in plan


@pytest.mark.parametrize("clean", [clean_incidents, clean_table])
def test_partial_deduplication_runs_before_shuffle(raw, clean):
    assert re.search(
        r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", get_query_plan(clean(raw))
    )


def test_cube_aggregates_exploded_rows_before_shuffle(raw):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(slicers.slicer_cube(clean_incidents(raw))),
        re.M,
    )
    nodes_from_explode = plan_nodes[plan_nodes.index("Generate") :]
    assert nodes_from_explode.count("Exchange") == 1
    assert (
        nodes_from_explode[: nodes_from_explode.index("Exchange")].count(
            "HashAggregate"
        )
        == 3
    )


def test_cube_task_count_scales_with_exploded_row_count(spark, monkeypatch):
    monkeypatch.setattr(slicers, "COPIES_PER_TASK", 320, raising=False)
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    n_users = 20 * n_tasks
    cube_df = slicers.slicer_cube(
        make_clean_df(spark, [{"user_id": f"u{n}"} for n in range(n_users)])
    )
    cells = []
    stages = get_stage_metrics(spark, lambda: cells.extend(cube_df.collect()))
    assert [(cell.incidents, cell.users) for cell in cells] == [(n_users, n_users)] * 16
    assert (
        max(stage.numCompleteTasks() for stage in stages if stage.shuffleReadRecords())
        == n_tasks
    )


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("incidents_raw", clean_incidents),
        ("incidents_raw", clean_table),
        ("incidents_raw", cleaning_rule_diff),
        ("incidents_raw", with_broken_rules),
        ("export_lines", lambda archive_df: parse_records(archived_lines(archive_df))),
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_dir, table, step):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen_output = get_query_plan(
            step(read_table(spark, str(awkward_dir), table)), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_LIMIT_BYTES
    )


def test_validation_does_not_shuffle(raw):
    assert not re.search(r"\) Exchange", get_query_plan(with_broken_rules(raw)))


def test_top_users_applies_partial_rank_limit_before_shuffle(raw):
    plan = get_query_plan(top_users(clean_table(raw)))
    assert re.search(r"rank\(.*\), 3, Partial", plan) and "Join" not in plan
