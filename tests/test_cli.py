"""End-to-end CLI tests that chain jobs as a user would."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    to_csv_text,
    messages,
    collect_rows,
    make_tickets,
    write_parquet,
)
from ticketloom.cli import main
from ticketloom.queries.catalogue import QUERIES
from ticketloom.schemas import INCIDENT_FEED
from ticketloom.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    def run_command(line: str) -> str:
        main(line.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def files(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "desk.csv").write_text(
        to_csv_text(make_tickets([{}, {"user_id": "u2"}]))
    )
    return tmp_path / "in"


def test_list_prints_every_query_with_description(run):
    entries = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        QUERIES
    )


@pytest.mark.parametrize(
    "line",
    ["stream overdue --landing in", "report --input in --format parquet --keep-extra"],
)
def test_rejects_invalid_option_combinations(line):
    with pytest.raises(SystemExit):
        main(f"{line} --output out".split())


def test_dashboard_reads_report_exports(run, files, tmp_path):
    assert "top_breach_cohorts" in run(
        f"report --input {files} --output {tmp_path}/out --format multiline-csv"
    )
    assert "overall_breach_rate" in run(f"dashboard --exports {tmp_path}/out/exports")


def test_ingest_query_feed_and_stream_run_end_to_end(spark, run, files, tmp_path):
    run(f"ingest --input {files} --tables {tmp_path}")
    run(f"query cohort_sizes --tables {tmp_path} --output {tmp_path}/out")
    assert collect_rows(read_table(spark, f"{tmp_path}/out", "cohort_sizes")) == [
        ("2025-01", 2)
    ]

    updates = messages([{"opened_at": "2025-06-30"}])
    feed_dir = tmp_path / "incident_feed.parquet"
    write_parquet(feed_dir / "0.parquet", updates, INCIDENT_FEED)
    feed_output = run(
        f"feed --tables {tmp_path} --output {tmp_path}/a --keep latest --compact"
    )
    assert "2025-06" in feed_output
    assert "i0001" in run(
        f"stream clean --landing {feed_dir} --output {tmp_path}/b --compact"
    )


def test_custom_rules_apply_to_report_and_feed(run, files, tmp_path):
    dirty_values = {"priority": "p4", "opened_at": "30.6.2025", "category": "netwrok"}
    (files / "desk.csv").write_text(
        to_csv_text(make_tickets([dirty_values] + [{}] * 20))
    )
    write_parquet(
        tmp_path / "incident_feed.parquet", messages([{}, dirty_values]), INCIDENT_FEED
    )
    rules = {
        "aliases": {"priority": {"4 - Low": ["P4"]}},
        "layouts": ["d.M.yyyy"],
        "respellings": f"{tmp_path}/respellings.parquet",
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    run(f"ingest --input {files} --tables {tmp_path}")
    run(f"aliases --tables {tmp_path} --output {tmp_path}")
    options = f"--rules {tmp_path}/rules.json --output {tmp_path}"
    run(f"report --input {files} {options}/a")
    run(
        f"feed --tables {tmp_path} --keep latest --exports {tmp_path}/b/exports {options}/b"
    )
    for job in "ab":
        clean_csv = "".join(
            part.read_text() for part in tmp_path.glob(f"{job}/exports/clean*/*.csv")
        )
        assert (
            clean_csv.count(
                "2025-06-30 00:00:00,2025-01-10 11:30:00,4 - Low,Closed,Network"
            )
            == 1
        )
        assert (
            "\n2025-06,1,"
            in (tmp_path / job / "exports" / "monthly_trend.csv").read_text()
        )


def test_validation_accepts_or_quarantines_every_row_unchanged(
    spark, run, awkward_dir, tmp_path
):
    run(f"validate --tables {awkward_dir} --output {tmp_path}")
    raw_df = read_table(spark, str(awkward_dir), "incidents_raw")
    validated_df = read_table(spark, str(tmp_path), "checked_incidents")
    assert_same_rows(validated_df.select(*raw_df.columns), raw_df)
    outcomes_df = validated_df.selectExpr(
        "outcome", "size(broken_rules) > 0"
    ).distinct()
    assert_same_rows(outcomes_df, [("accepted", False), ("quarantined", True)])
