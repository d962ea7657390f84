"""Test that skew handling, which spreads hot keys across tasks, does not change results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from ticketloom.operators.cleaning import clean_incidents
from ticketloom.operators.feed_history import late_arrival_audit, state_history
from ticketloom.operators.hot_keys import split_hot_keys
from ticketloom.operators.joins import Lookup, prefilter_by_keys
from ticketloom.operators.repeats import repeat_incidents
from ticketloom.operators.running import over_slices
from ticketloom.queries.catalogue import QUERIES
from ticketloom.session import temporary_settings
from ticketloom.sources.tables import read_table


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_over_slices_computes_running_aggregates_across_partitions(spark):
    rng = random.Random(0)
    groups = {
        key: rng.choices(range(100), k=n)
        for key, n in [(None, 90), ("a", 400), ("b", 1)]
    }
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value long"
    )
    aggregates = {"total": (F.sum, col("value")), "peak": (F.max, col("value"))}
    expected = [
        (key, n, *metrics)
        for key, values in groups.items()
        for n, metrics in enumerate(
            zip(values, [None, *accumulate(values)], [None, *accumulate(values, max)])
        )
    ]
    assert_same_rows(over_slices(df, ["key"], ["n"], aggregates), expected)


def test_split_hot_keys_isolates_all_rows_of_keys_above_threshold(spark):
    df = spark.createDataFrame(
        [(None,)] * 5 + [("a",)] * 4 + [("b",)] * 3, "key string"
    )
    regular_df, hot_df = split_hot_keys(df, ["key"], hot_rows=3)
    assert (collect_rows(regular_df), hot_df.count()) == ([("b",)] * 3, 9)
    assert split_hot_keys(df, ["key"], hot_rows=5)[1] is None


def test_repeat_incidents_matches_reference_with_hot_keys(spark, awkward_dir):
    clean_df = clean_incidents(read_table(spark, str(awkward_dir), "incidents_raw"))
    assert_matches_reference_sql(
        repeat_incidents(clean_df, hot_rows=8), awkward_dir, "repeat_incidents"
    )


def test_state_history_matches_reference_with_hot_keys(spark, awkward_dir):
    feed_df = read_table(spark, str(awkward_dir), "incident_feed")
    assert_matches_reference_sql(
        state_history(feed_df, hot_rows=3), awkward_dir, "state_history"
    )


def test_late_arrival_audit_matches_reference_across_partitions(spark, awkward_dir):
    feed_df = read_table(spark, str(awkward_dir), "incident_feed")
    assert_matches_reference_sql(
        late_arrival_audit(feed_df), awkward_dir, "late_arrival_audit"
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key is null or key % 100 = 0")
    filtered_df = prefilter_by_keys(df, keys_df, ["key"])
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 1010


@pytest.mark.parametrize(
    "n_keys, most_others", [(0, 0), (1000, 0.01), (4000, 0.2), (20_000, 1)]
)
def test_key_prefilter_bounds_false_positives_and_skips_broadcast_when_saturated(
    spark, monkeypatch, n_keys, most_others
):
    monkeypatch.setattr("ticketloom.operators.joins.FILTER_WORDS", 256)
    filtered_df = prefilter_by_keys(
        spark.range(n_keys + 50_000), spark.range(n_keys), ["id"]
    )
    n_matches, n_rows = filtered_df.agg(
        count_if(col("id") < n_keys), count("*")
    ).first()
    assert n_matches == n_keys and n_rows - n_matches <= most_others * 50_000
    assert ("Broadcast" in get_query_plan(filtered_df)) == (most_others < 1)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(Lookup, "broadcast_bytes", 0)
    monkeypatch.setattr(Lookup, "hot_rows", 3)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def skewed_join(spark):
    """Build a left join where most rows have key 0 and keys of 500 or more are unmatched."""
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 1000, col("id")).otherwise(0)
    )
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    return Lookup(lookup_df, ["key"]).joined_to(skewed_df, "left")


def test_small_lookup_is_broadcast(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_query_plan(skewed_join(spark))


def test_large_lookup_distributes_hot_key_across_partitions(spark, nothing_is_small):
    joined_df = skewed_join(spark)
    keys = [n if n < 1000 else 0 for n in range(9000)]
    expected = [(key, n, key + 1 if key < 500 else None) for n, key in enumerate(keys)]
    assert_same_rows(joined_df, expected)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert max(
        collect_rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    ) < (3000,)


@pytest.mark.parametrize(
    "name",
    [
        "csv_raw_table",
        "incident_slices",
        "linked_ticket_groups",
        "sla_flag_audit",
        "stream_csv_ingest",
    ],
)
def test_queries_match_reference_without_broadcast_joins(
    spark, awkward_dir, nothing_is_small, name
):
    assert_matches_reference_sql(
        QUERIES[name](spark, str(awkward_dir)), awkward_dir, name
    )
