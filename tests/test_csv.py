"""Tests for CSV ingestion and export. All file contents, including corrupt lines, are synthetic."""

import gzip
import logging
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, to_csv_text, collect_rows, make_tickets
from ticketloom.operators.csv_records import to_raw_table, parse_records
from ticketloom.plans.ingest import ingest_csv
from ticketloom.plans.reporting import EXPORT_NAMES, refresh_dashboard, run_reporting
from ticketloom.schemas import DOUBLE, INCIDENT_COLUMNS, LONG, TEXT, TIME, schema
from ticketloom.session import temporary_settings
from ticketloom.sources.csv_files import ARRIVAL_ORDER, read_lines, read_multiline_csv
from ticketloom.sources.exports import (
    export_and_read,
    publish_report,
    read_export,
    write_export,
)
from ticketloom.sources.line_archive import restore_files


def test_lines_are_numbered_across_splits(spark, tmp_path):
    rows = make_tickets([{}] * 600)
    (tmp_path / "big file.csv").write_text(to_csv_text(rows))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_text(rows[:3]).encode())
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        records_df = parse_records(read_lines(spark, str(tmp_path)))
        actual = collect_rows(records_df, "file_name", "line_no", "incident_id")
    expected = [
        (file_name, line_no, row["incident_id"])
        for file_name, file_rows in [
            ("big file.csv", rows),
            ("packed.csv.gz", rows[:3]),
        ]
        for line_no, row in enumerate(file_rows, start=2)
    ]
    assert_same_rows(actual, expected)


def test_read_lines_accepts_single_file_path(spark, tmp_path):
    (tmp_path / "one.csv").write_text(to_csv_text(make_tickets([{}])))
    assert collect_rows(
        read_lines(spark, str(tmp_path / "one.csv")), *ARRIVAL_ORDER
    ) == [
        ("one.csv", "", 1),
        ("one.csv", "", 2),
    ]


def test_ingest_maps_columns_by_header_quarantines_bad_rows_and_is_idempotent(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    rows = make_tickets([{"user_id": " NULL", "location": 'a "b", c', "category": ""}])
    (input_dir / "a.csv").write_text(
        "\ufeff" + to_csv_text(rows, INCIDENT_COLUMNS[::-1]) + "\n \nx,y\n"
    )
    (input_dir / "b.csv").write_text("incident_id\ni9\n")
    for _ in range(2):
        result = ingest_csv(read_lines(spark, str(input_dir)), str(tmp_path / "raw"))
    accepted = collect_rows(result.accepted, "user_id", "location", "category")
    assert accepted == [(" NULL", 'a "b", c', "")]
    assert_same_rows(
        result.quarantined.select(
            "file_name", "line_no", "reject_reason", "rejected_text"
        ),
        [("a.csv", 5, "bad_line", "x,y"), ("b.csv", 2, "bad_header", "i9")],
    )


def test_restore_splits_large_file_into_parts_and_preserves_order(spark, tmp_path):
    rows = make_tickets([{}] * 40)
    lines = [
        (file_name, line_no, line_text)
        for file_name, file_rows in [("a", rows[:35]), ("a.b", rows[35:])]
        for line_no, line_text in enumerate(
            to_csv_text(file_rows).splitlines(), start=1
        )
    ]
    archive_df = spark.createDataFrame(
        lines[::-1], "file_name string, line_no long, line_text string"
    )
    restore_files(archive_df, str(tmp_path / "files"), lines_per_part=3)
    assert sorted(
        len(list(file_dir.iterdir())) for file_dir in tmp_path.glob("files/file=*")
    ) == [3, 13]
    result = ingest_csv(
        read_lines(spark, str(tmp_path / "files")), str(tmp_path / "raw")
    )
    ordered_df = to_raw_table(result.accepted).orderBy("ingest_seq")
    assert collect_rows(ordered_df, "incident_id") == [
        (row["incident_id"],) for row in rows
    ]


def test_multiline_csv_preserves_line_breaks_empty_strings_and_order(spark, tmp_path):
    locations = ["two\nlines", "", "NULL"]
    (tmp_path / "a.csv").write_text(
        to_csv_text(make_tickets({"location": location} for location in locations))
    )
    df = read_multiline_csv(spark, str(tmp_path)).orderBy(*ARRIVAL_ORDER)
    assert collect_rows(df, "location") == [(location,) for location in locations]


@examples(max_examples=5, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(',"\\\r\n\t #a\x00é\ufeff😀', min_size=1), min_size=50, max_size=200
    )
)
def test_export_round_trip_is_lossless(spark, tmp_path_factory, texts):
    export_schema = schema(text=TEXT, n=LONG, time=TIME, hours=DOUBLE, last=TEXT)
    timestamps = [datetime(1, 1, 1), datetime(2025, 3, 9, 2, 30), None]
    rows = [
        (text, n, timestamps[n % 3], n * 1e6 / 7, text)
        for n, text in enumerate([*texts, None])
    ]
    path = str(tmp_path_factory.mktemp("export") / "rows")
    assert_same_rows(
        export_and_read(
            spark.createDataFrame(rows, export_schema), path, export_schema
        ),
        rows,
    )


def test_export_writes_nulls_as_empty_fields_and_validates_header_on_read(
    spark, tmp_path
):
    df = spark.createDataFrame([(None, 1)], "a string, b long")
    write_export(df.coalesce(1), f"{tmp_path}/x")
    assert [part.read_text() for part in tmp_path.glob("x/*.csv")] == ["a,b\n,1\n"]
    with pytest.raises(ValueError, match="has the columns"):
        read_export(spark, f"{tmp_path}/x", schema(b=LONG, a=TEXT))


def test_reporting_job_overwrites_output_of_interrupted_run(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    first_batch = make_tickets(
        [{"sla_breached": "Yes"}, {"months_since_onboard": "6"}, {"user_id": "u2"}]
    )
    (input_dir / "1.csv").write_text(to_csv_text(first_batch))
    (input_dir / "2.csv").write_text(
        to_csv_text(make_tickets([{"user_id": "late"}]), INCIDENT_COLUMNS[::-1])
    )
    (output_dir / "exports" / "clean_incidents").mkdir(parents=True)
    for stale_file in ("monthly_trend.csv", "clean_incidents/part-99999.csv"):
        (output_dir / "exports" / stale_file).write_text("incident_month\n1999-01\n")

    with caplog.at_level(logging.INFO, "ticketloom"):
        result = run_reporting(spark, str(input_dir), str(output_dir))

    assert collect_rows(result.exports["monthly_trend"]) == [
        ("2025-01", 3, 2, 1, 2.0, 33.3, None, 33.3)
    ]
    assert {name: collect_rows(df) for name, df in result.summary.items()} == {
        "totals": [(3, 2, 1, "2025-01", "2025-01")],
        "retention_drop": [("2025-01", 100.0, 50.0, 50.0)],
        "recent_trend": [("2025-01", 3, 33.3, 2.0)],
        "top_breach_cohorts": [(1, "2025-01", 33.3, 2.0)],
    }
    assert result.exports["clean_incidents"].count() == 3
    assert {path.name for path in output_dir.glob("exports/[!.]*")} == set(
        EXPORT_NAMES.values()
    )
    expected_messages = {
        "read 4 rows",
        "removed 1 duplicates",
        "exported 2 rows of retention_long",
    }
    assert expected_messages <= set(caplog.messages)
    assert collect_rows(
        refresh_dashboard(spark, f"{output_dir}/exports"), "total_incidents"
    ) == [(3,)]


def test_publish_report_writes_single_sorted_file_and_overwrites_on_rerun(
    spark, tmp_path
):
    rows = [
        ("é", 1, 1e7),
        ('a "b",\nc', None, -0.0),
        ("#Z", 10**12, None),
        (" x", 0, -2.5),
    ]
    report_df = spark.createDataFrame(rows, "label string, n long, hours double")
    for df, expected_body in [
        (
            report_df,
            ' x,0,-2.5\n#Z,1000000000000,\n"a ""b"",\nc",,0.0\né,1,10000000.0\n',
        ),
        (report_df.limit(0), ""),
    ]:
        publish_report(df, ["label"], f"{tmp_path}/report.csv")
        assert (
            tmp_path / "report.csv"
        ).read_bytes().decode() == f"label,n,hours\n{expected_body}"


def test_every_input_file_is_read_or_reported_as_skipped(spark, tmp_path, caplog):
    skipped_files = ["_branch.csv", ".late.csv", "b.csv._COPYING_", "desk/_part"]
    (tmp_path / "in" / "desk").mkdir(parents=True)
    for name in ["a.csv", "desk/_SUCCESS", *skipped_files]:
        (tmp_path / "in" / name).write_text(to_csv_text(make_tickets([{}])))
    result = run_reporting(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert result.rows["raw"] == 1
    assert sorted(result.skipped_files) == sorted(
        f"file:{tmp_path}/in/{name}" for name in skipped_files
    )
    assert sum(record.levelno == logging.WARNING for record in caplog.records) == len(
        skipped_files
    )


def test_read_lines_raises_if_splits_change_between_scans(spark, tmp_path):
    (tmp_path / "a.csv").write_text(to_csv_text(make_tickets([{}] * 200)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_lines(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="split anew"):
        lines_df.collect()
