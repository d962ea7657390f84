"""Tests for streaming jobs, including out-of-order input and recovery from mid-batch failures."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import SCHEMAS, generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_csv_text,
    messages,
    collect_rows,
    count_rows_read,
    stopping_in,
    make_tickets,
    write_parquet,
)
from ticketloom.plans.stored_reports import StoredRetention, StoredTrend
from ticketloom.schemas import INCIDENT_FEED
from ticketloom.session import temporary_settings
from ticketloom.sources.loads import LoadFolder
from ticketloom.sources.tables import read_table
from ticketloom.streaming.csv_ingest import CsvIngestStream
from ticketloom.streaming.incidents import (
    CleanIncidentStream,
    OverdueStream,
    ReportStream,
)
from ticketloom.streaming.inputs import replay_table, stream_folder
from ticketloom.streaming.monitors import BreachWindowStream, BurstStream

# Reference SQL name -> (job class, extra arguments, source table, table whose write fails).
JOBS = {
    "stream_clean_incidents": (CleanIncidentStream, [], "incident_feed", "changes"),
    "stream_monthly_trend": (
        ReportStream,
        [StoredTrend],
        "incidents_raw",
        "monthly_trend",
    ),
    "stream_retention": (ReportStream, [StoredRetention], "incidents_raw", "totals"),
    "stream_breach_windows": (BreachWindowStream, [], "incident_feed", "windows"),
    "stream_user_bursts": (BurstStream, [], "incident_feed", "bursts"),
    "stream_overdue_incidents": (OverdueStream, None, "incident_feed", "overdue"),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def targets(spark, awkward_dir):
    return read_table(spark, str(awkward_dir), "sla_targets")


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_recovers_after_failure(
    spark, tmp_path, awkward_dir, targets, name
):
    job_cls, job_args, source, failing_table = JOBS[name]
    unordered_rows = generate_edge_case_tables()[source]
    for n in range(3):
        write_parquet(
            tmp_path / "in" / f"{n}.parquet", unordered_rows[n::3], SCHEMAS[source]
        )

    def run_job():
        job = job_cls(
            spark, f"{tmp_path}/out", *([targets] if job_args is None else job_args)
        )
        stream_df = stream_folder(spark, f"{tmp_path}/in", SCHEMAS[source], 1)
        job.start(stream_df, compact_every=2).awaitTermination()
        return job.result()

    with stopping_in(failing_table, 2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    assert_matches_reference_sql(run_job(), awkward_dir, name)


def write_input_file(spark, job, landing_dir, rows):
    """Write a backdated input file and run the job, which must not skip the file as too old."""
    feed_seq = rows[0]["feed_seq"]
    mtime = datetime(2025, 12 - feed_seq, 1).timestamp()
    write_parquet(landing_dir / f"{feed_seq}.parquet", rows, INCIDENT_FEED)
    os.utime(landing_dir / f"{feed_seq}.parquet", (mtime, mtime))
    return job.catch_up(stream_folder(spark, str(landing_dir), INCIDENT_FEED, 1))


def test_late_arriving_incident_merges_two_bursts(spark, tmp_path):
    times = [
        "09:00:00",
        "09:10:00",
        "09:20:00",
        "10:20:00",
        "10:20:00",
        "10:50:00",
        "11:20:01",
    ]
    rows = messages(
        {"opened_at": f"2025-07-01 {time}"} for time in [*times, "09:50:00"]
    )
    job = BurstStream(spark, f"{tmp_path}/out")
    assert collect_rows(
        write_input_file(spark, job, tmp_path / "in", rows[:-1]), "incidents"
    ) == [(3,), (3,)]
    assert collect_rows(write_input_file(spark, job, tmp_path / "in", rows[-1:])) == [
        ("u1", datetime(2025, 7, 1, 9), datetime(2025, 7, 1, 10, 50), 7)
    ]
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()


@pytest.mark.parametrize("minutes", [60, 20], ids=["many bursts", "one endless burst"])
def test_burst_batch_reads_only_nearby_dates(spark, tmp_path, monkeypatch, minutes):
    monkeypatch.setattr(LoadFolder, "rows_per_page", 100)

    def measure_rows_read(num_rows: int) -> int:
        times = [
            datetime(2025, 7, 1) - n * timedelta(minutes=minutes)
            for n in range(num_rows)
        ]
        rows = messages(
            {"opened_at": str(time)} for time in [datetime(2025, 7, 1, 0, 9), *times]
        )
        job = BurstStream(spark, f"{tmp_path}/{num_rows}/out")
        landing_dir = tmp_path / str(num_rows) / "in"
        write_input_file(spark, job, landing_dir, rows[1:])
        return count_rows_read(
            spark, lambda: write_input_file(spark, job, landing_dir, rows[:1])
        )

    assert measure_rows_read(12_000) < 2 * measure_rows_read(1_200)


def test_batch_of_new_incidents_avoids_full_store_scan(spark, tmp_path):
    rows = messages([{}] * 2000)
    job = CleanIncidentStream(spark, f"{tmp_path}/out")
    write_input_file(spark, job, tmp_path / "in", rows[5:])
    assert (
        count_rows_read(
            spark, lambda: write_input_file(spark, job, tmp_path / "in", rows[:10])
        )
        < 100
    )
    assert job.result().count() == 2000


def test_setting_state_partitions_leaves_session_conf_unchanged(spark, tmp_path):
    rows = messages([{"updated_at": datetime(2025, 7, 1, 6)}])
    write_parquet(tmp_path / "in" / "0.parquet", rows, INCIDENT_FEED)
    original_conf = spark.conf.getAll
    stream_df = stream_folder(spark, f"{tmp_path}/in", INCIDENT_FEED, 1)
    windows_df = BreachWindowStream(spark, f"{tmp_path}/out").catch_up(
        stream_df, partitions=3
    )
    starts = [
        (datetime(2025, 7, 1, 6) - timedelta(hours=offset),)
        for offset in (0, 6, 12, 18)
    ]
    assert_same_rows(windows_df.select("window_start"), starts)
    assert len(list(tmp_path.glob("out/checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


def test_overdue_incidents_update_with_event_time_and_resolutions(
    spark, tmp_path, targets
):
    urgent = {"priority": "P1", "state": "New", "opened_at": "2025-07-01"}
    rows = messages(
        [
            urgent | {"incident_id": "A", "updated_at": datetime(2025, 7, 1, 5)},
            urgent | {"incident_id": "B", "opened_at": "2025-07-01 00:30:00"},
            urgent
            | {
                "incident_id": "A",
                "updated_at": datetime(2025, 7, 1, 5),
                "state": "Closed",
            },
            {"incident_id": None, "updated_at": datetime(2025, 7, 1, 6)},
        ]
    )
    job = OverdueStream(spark, f"{tmp_path}/out", targets)
    for batch, expected in [(rows[:2], ("A", 5.0)), (rows[2:], ("B", 5.5))]:
        overdue_df = write_input_file(spark, job, tmp_path / "in", batch)
        assert collect_rows(overdue_df, "incident_id", "age_hrs") == [expected]


def test_csv_ingest_is_exactly_once_with_part_files_and_restart(spark, tmp_path):
    landing_dir = tmp_path / "in"
    (landing_dir / "parts.csv").mkdir(parents=True)
    (landing_dir / "parts.csv" / "0").write_text(
        to_csv_text(make_tickets([{}, {}])) + "cut short\n"
    )
    (landing_dir / "parts.csv" / "1").write_text(
        to_csv_text(make_tickets([{}, {"incident_id": ""}]))
    )
    (landing_dir / "header.csv").write_text(to_csv_text([]))
    job = CsvIngestStream(spark, f"{tmp_path}/out", str(landing_dir))
    with stopping_in("ledger", write=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(job.arrivals(files_per_batch=1))
    ledger_df = job.catch_up(job.arrivals(files_per_batch=1))
    assert_same_rows(ledger_df, [("parts.csv", 4, 0, 1, 2), ("header.csv", 0, 0, 0, 0)])
    job.compact()
    assert job.result().count() == 2 and not list(tmp_path.glob("out/ledger/load=*"))
    assert job.accepted().count() == 4
    assert collect_rows(job.quarantined(), "rejected_text") == [("cut short",)]


def test_replay_delivers_all_rows_in_multiple_batches(spark, tmp_path, awkward_dir):
    stream_df = replay_table(
        spark, f"{awkward_dir}/incident_feed.parquet", INCIDENT_FEED, batches=3
    )
    batch_sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: batch_sizes.append(df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        generate_edge_case_tables()["incident_feed"]
    )
