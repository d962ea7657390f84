"""Feed monitors for sliding-window SLA breach rates and per-user incident bursts.

Neither sets a watermark, because messages can arrive months late and must all be counted. State
grows with the feed and is keyed by incident, so it is evenly distributed across state partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    min_by,
    when,
    window,
)

from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.functions.labels import is_breached
from ticketloom.functions.rounding import percent
from ticketloom.operators.changes import ADDED, REMOVED
from ticketloom.operators.cleaning import DEFAULT_RULES, CleaningRules, normalize_values
from ticketloom.operators.joins import prefilter_by_keys
from ticketloom.operators.repeats import count_burst_incidents, merge_bursts
from ticketloom.operators.time_spans import (
    DATE_RANGE_FIELDS,
    build_date_overlap_predicate,
    with_date_range,
)
from ticketloom.schemas import LONG, TEXT, TIME, select_fields, schema
from ticketloom.sources.loads import LoadLog
from ticketloom.sources.scratch import materialize
from ticketloom.streaming.job import StreamJob

_OPENING_SCHEMA = schema(user_id=TEXT, incident_id=TEXT, opened_at=TIME)
_BURST_SCHEMA = schema(
    user_id=TEXT,
    burst_start=TIME,
    burst_end=TIME,
    openings=LONG,
    incidents=LONG,
    **DATE_RANGE_FIELDS,
)


def _get_latest_counts(updates: DataFrame) -> DataFrame:
    """Return the latest counts per window and priority, using max since counts never decrease."""
    max_counts = [F.max(name).alias(name) for name in ("incidents", "breached")]
    return updates.groupBy("window_start", "priority").agg(*max_counts)


def _drop_retracted_bursts(bursts: DataFrame) -> DataFrame:
    """Drop retracted bursts, keeping those whose net `sign` is positive."""
    return (
        bursts.groupBy(*_BURST_SCHEMA.names)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") > 0)
    )


class BreachWindowStream(StreamJob):
    """Counts distinct incidents, total and breached, per priority and sliding window."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.rules = rules
        counts_schema = schema(
            window_start=TIME, priority=TEXT, incidents=LONG, breached=LONG
        )
        self._updates = LoadLog(spark, f"{folder}/windows", counts_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        columns = ["updated_at", "incident_id", "priority", "sla_breached"]
        messages = block_filter_pushdown(
            normalize_values(stream, self.rules).select(*columns)
        )
        # Streaming does not support distinct counts, so deduplicate per window and metric instead.
        breach_flags = when(is_breached(), lit([False, True])).otherwise(lit([False]))
        as_breach = col("as_breach")
        return (
            messages.dropna(subset=["updated_at", "incident_id"])
            .withColumn("window", window("updated_at", self.length, self.slide))
            .select(
                col("window.start").alias("window_start"),
                "priority",
                "incident_id",
                explode(breach_flags).alias("as_breach"),
            )
            .dropDuplicates()
            .groupBy("window_start", "priority")
            .agg(
                count_if(~as_breach).alias("incidents"),
                count_if(as_breach).alias("breached"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._updates.append(batch_df, batch_id)

    def compact(self) -> None:
        self._updates.compact(_get_latest_counts)

    def result(self) -> DataFrame:
        breach_rate = percent(col("breached"), col("incidents"))
        return _get_latest_counts(self._updates.read()).withColumn(
            "breach_rate_pct", breach_rate
        )


class BurstStream(StreamJob):
    """Detects per-user bursts of at least `min_incidents` with no gap over `max_gap_minutes`.

    Spark's session windows would process each user in a single task and cannot count distinct
    incidents. Instead, bursts are stored sorted by time. Each batch reads the bursts within one
    gap of its dates, retracts those it extends or merges, and sums their open event counts. Keyed
    state identifies incidents with multiple `opened_at` values. Only their open events are stored,
    so that each incident is counted once.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap_minutes: int = 30,
        min_incidents: int = 3,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.max_gap_minutes = max_gap_minutes
        self.min_incidents = min_incidents
        self.rules = rules
        repeated_schema = select_fields(
            _OPENING_SCHEMA, _OPENING_SCHEMA.names, **DATE_RANGE_FIELDS
        )
        self._repeated = LoadLog(spark, f"{folder}/repeated", repeated_schema)
        self._bursts = LoadLog(
            spark,
            f"{folder}/bursts",
            select_fields(_BURST_SCHEMA, _BURST_SCHEMA.names, sign=LONG),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        open_events = block_filter_pushdown(
            normalize_values(stream, self.rules).select(*_OPENING_SCHEMA.names)
        )
        new_events = (
            open_events.dropna().dropDuplicates().withColumn("is_repeated", lit(False))
        )
        # For an incident with multiple open events, also emit the event from its first batch.
        incidents = (
            open_events.dropna()
            .withColumn("batch", current_timestamp())
            .groupBy("user_id", "incident_id")
            .agg(
                min_by("opened_at", "batch").alias("opened_at"),
                (F.min("opened_at") != F.max("opened_at")).alias("is_repeated"),
            )
        )
        return new_events.union(incidents.filter("is_repeated"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df, "openings")
        gap_seconds = self.max_gap_minutes * 60
        if self._bursts.last_load() >= batch_id:
            return
        new_events = events.filter("NOT is_repeated")
        first_events = events.filter("is_repeated")
        repeated_events = first_events.union(
            new_events.join(first_events, ["user_id", "incident_id"], "left_semi")
        )
        output_df = with_date_range(repeated_events, "opened_at", "opened_at")
        self._repeated.append(output_df.sortWithinPartitions("opened_at"), batch_id)

        overlaps_batch = build_date_overlap_predicate(
            with_date_range(new_events, "opened_at", "opened_at", gap_seconds)
        )
        candidate_bursts = _drop_retracted_bursts(
            prefilter_by_keys(
                self._bursts.read().filter(overlaps_batch), new_events, ["user_id"]
            )
        )
        burst_segments = materialize(
            merge_bursts(new_events, candidate_bursts, gap_seconds), "burst-parts"
        )
        overlaps_bursts = build_date_overlap_predicate(
            with_date_range(burst_segments, "burst_start", "burst_end")
        )
        burst_counts = count_burst_incidents(
            burst_segments, self._repeated.read().filter(overlaps_bursts), gap_seconds
        )
        retractions = (
            burst_segments.dropna()
            .drop("burst_start", "burst_end")
            .select("*", lit(REMOVED))
        )
        changes = burst_counts.withColumn("sign", lit(ADDED)).union(retractions)
        output_df = with_date_range(changes, "burst_start", "burst_end")
        self._bursts.append(output_df.sortWithinPartitions("burst_start"), batch_id)

    def compact(self) -> None:
        self._repeated.compact(
            lambda df: df.distinct().orderBy("opened_at", "incident_id")
        )
        self._bursts.compact(
            lambda df: _drop_retracted_bursts(df).orderBy("burst_start", "user_id")
        )

    def result(self) -> DataFrame:
        qualifying_bursts = self._bursts.read().filter(
            col("incidents") >= self.min_incidents
        )
        return _drop_retracted_bursts(qualifying_bursts).select(
            "user_id", "burst_start", "burst_end", "incidents"
        )
