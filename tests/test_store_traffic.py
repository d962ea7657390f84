"""Tests that the incident store shuffles full rows only when it must compare record versions."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    count_shuffle_bytes,
    make_feed_df,
    make_raw_df,
    collect_rows,
    get_stage_metrics,
)
from ticketloom.operators.cleaning import clean_incidents
from ticketloom.operators.dedup import split_duplicate_candidates
from ticketloom.operators.joins import Lookup
from ticketloom.session import temporary_settings
from ticketloom.sources.loads import IndexedLog, LoadLog
from ticketloom.sources.tables import read_table, overwrite_table, table_path

INCIDENTS, NOISE = 1_000, 500
# Shuffling every row must exceed this many bytes, because the random payload is incompressible.
HALF_STORE_SIZE = INCIDENTS * NOISE // 2


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(LoadLog, "rows_per_part", 300)
    monkeypatch.setattr(Lookup, "broadcast_bytes", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return str(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def extract(spark, tables):
    """Create synthetic tickets with random hex locations and a duplicate of the first ID."""
    rng = random.Random(1)
    rows = [
        {"user_id": f"u{n}", "location": rng.randbytes(NOISE).hex()}
        for n in range(INCIDENTS)
    ]
    raw_df = make_raw_df(spark, [*rows, {"incident_id": " i0001"}])
    return overwrite_table(raw_df.coalesce(2), table_path(tables, "incidents_raw"))


@pytest.fixture(scope="module")
def feed(spark):
    return make_feed_df(
        spark, [{"incident_id": "i0002", "user_id": "moved"}, {"incident_id": "new"}]
    )


def get_record_versions(rows, *ids: str) -> list[tuple]:
    return sorted(
        (r.incident_id, r.origin, r.origin_seq) for r in rows if r.incident_id in ids
    )


def test_in_place_cleaning_matches_default_cleaning(spark, awkward_dir):
    raw_df = read_table(spark, str(awkward_dir), "incidents_raw")
    assert_same_rows(clean_incidents(raw_df, in_place=True), clean_incidents(raw_df))


def load_and_collect_rows(loader, extract_df, feed_df) -> list:
    """Load the store and return its rows, asserting that most of the data is not shuffled."""
    rows = []

    def load_and_read() -> None:
        loader.catch_up(extract_df, feed_df)
        rows.extend(loader.store.current().collect())

    assert count_shuffle_bytes(loader.spark, load_and_read) < HALF_STORE_SIZE
    assert len(rows) == INCIDENTS + 1
    return rows


def test_index_sort_uses_bounded_memory_and_lookup_prunes_files(
    spark, tmp_path, monkeypatch
):
    num_rows = 2_000_000
    df = spark.range(num_rows, numPartitions=4)
    indexed_log = IndexedLog(spark, str(tmp_path), df.schema, ["id"])
    monkeypatch.setattr(LoadLog, "rows_per_part", num_rows // 4)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        stages = get_stage_metrics(spark, lambda: indexed_log.append(df, 0, num_rows))
    assert (
        max(s.peakExecutionMemory() + s.memoryBytesSpilled() for s in stages)
        < 110 * num_rows
    )
    pruned_df = indexed_log.parts_with(spark.range(7, 8))
    assert len(pruned_df.inputFiles()) == 1
    assert collect_rows(pruned_df.filter("id = 7")) == [(7,)]


def test_duplicate_key_detection_shuffles_few_bytes_per_row(spark):
    num_rows = 200_000
    df = spark.range(num_rows, numPartitions=2).union(spark.range(1))
    assert (
        count_shuffle_bytes(spark, lambda: split_duplicate_candidates(df, df["id"]))
        < 10 * num_rows
    )
    duplicates_df, unique_df = split_duplicate_candidates(df, df["id"])
    assert collect_rows(duplicates_df) == [(0,), (0,)]
    assert unique_df.count() == num_rows - 1
