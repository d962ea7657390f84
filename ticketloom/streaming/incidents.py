"""Streams that deduplicate to one version per incident and maintain derived tables.

Each incident's selected version is held in Spark's keyed state, so the cost of a batch is
proportional to its size. A higher-precedence version can arrive after another was already counted.
Only then is the superseded version read from the `IncidentStore`, so that a report can retract it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, max_by, min_by, struct

from ticketloom.functions.labels import is_open
from ticketloom.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    normalize_values,
    with_month_and_hours,
)
from ticketloom.operators.sla import overdue_incidents
from ticketloom.plans.incident_store import KEY, IncidentStore, Precedence
from ticketloom.plans.stored_reports import StoredReport
from ticketloom.schemas import (
    CLEAN_INCIDENTS,
    DOUBLE,
    LONG,
    TIME,
    select_fields,
    schema,
)
from ticketloom.sources.loads import LoadFolder
from ticketloom.sources.scratch import materialize
from ticketloom.streaming.job import StreamJob


def _deduplicate_versions(versions: DataFrame, version_agg: Column) -> DataFrame:
    """Return the versions selected in this batch, flagging previously seen incidents `was_known`.

    `version_agg` is an aggregate that selects one `version` struct per incident. In a streaming
    query, the current timestamp identifies the micro-batch.
    """
    batch_timestamp = current_timestamp()
    return (
        versions.withColumn("version", struct("*", batch_timestamp.alias("batch")))
        .groupBy(KEY)
        .agg(
            version_agg.alias("winner"), F.min("version.batch"), F.max("version.batch")
        )
        .toDF(KEY, "winner", "first_batch", "last_batch")
        .filter(col("winner.batch") == batch_timestamp)
        .select(
            "winner.*", (col("first_batch") != col("last_batch")).alias("was_known")
        )
    )


class StoreStream(StreamJob):
    """Stores the cleaned `columns` of each incident's version with the lowest unique `sequence`."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sequence: str,
        columns: Sequence[str],
        rules: CleaningRules,
    ):
        super().__init__(spark, folder)
        self.sequence = sequence
        self.rules = rules
        precedence = Precedence(
            schema(**{sequence: LONG}), [(sequence, True)], [sequence]
        )
        self.store = IncidentStore(spark, f"{folder}/incidents", precedence, columns)

    def transform(self, stream: DataFrame) -> DataFrame:
        versions = with_month_and_hours(normalize_values(stream, self.rules)).select(
            *self.store.columns
        )
        return _deduplicate_versions(
            versions, min_by("version", struct(self.sequence, "version.batch"))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts = materialize(batch_df, "winners")
        self.store.merge(upserts, batch_id, known=upserts.filter("was_known"))

    def compact(self) -> None:
        self.store.compact()


class CleanIncidentStream(StoreStream):
    """Stores the cleaned first version of each incident, ordered by the raw `sequence` column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sequence: str = "feed_seq",
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, sequence, CLEAN_INCIDENTS.names, rules)

    def result(self) -> DataFrame:
        return self.store.current()


class ReportStream(StoreStream):
    """Maintains a report on each incident's first version, ordered by the raw `sequence` column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        report: type[StoredReport],
        sequence: str = "ingest_seq",
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, sequence, report.inputs, rules)
        self.report = report(self.store, folder)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply_batch(batch_df, batch_id)
        self.report.refresh()

    def compact(self) -> None:
        self.report.compact()
        super().compact()

    def result(self) -> DataFrame:
        return self.report.read()


class OverdueStream(StreamJob):
    """Maintains the list of open incidents that are older than their SLA target.

    The list is derived from just the stored open incidents and an event-time clock. The clock is
    the feed's maximum `updated_at`, so replays are deterministic. Advancing it affects every
    incident, so each batch recomputes the full list instead of updating it incrementally.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        targets: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.targets = targets
        self.rules = rules
        open_schema = select_fields(
            CLEAN_INCIDENTS, [KEY, "priority", "state", "opened_at"]
        )
        overdue_schema = select_fields(
            open_schema, open_schema.names, target_hrs=DOUBLE, age_hrs=DOUBLE
        )
        self._open = LoadFolder(spark, f"{folder}/open", open_schema)
        self._clock = LoadFolder(spark, f"{folder}/clock", schema(updated_at=TIME))
        self._overdue = LoadFolder(spark, f"{folder}/overdue", overdue_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        order_by = ["updated_at", "feed_seq"]
        versions = normalize_values(stream, self.rules).select(
            *self._open.schema.names, *order_by
        )
        return _deduplicate_versions(versions, max_by("version", struct(*order_by)))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_versions = materialize(batch_df, "winners")
        if self._open.last_load() < batch_id:
            unchanged_df = self._open.read_last().join(
                latest_versions, KEY, "left_anti"
            )
            upserts = latest_versions.filter(is_open() & col(KEY).isNotNull()).select(
                *unchanged_df.columns
            )
            self._open.write(unchanged_df.union(upserts), batch_id)
        if self._clock.last_load() < batch_id:
            event_times = self._clock.read_last().union(
                latest_versions.select("updated_at")
            )
            self._clock.write(
                event_times.agg(F.max("updated_at").alias("updated_at")), batch_id
            )
        as_of = self._clock.read_last().scalar()
        self._overdue.write(
            overdue_incidents(self._open.read_last(), self.targets, as_of), batch_id
        )

    def compact(self) -> None:
        for table in (self._open, self._clock, self._overdue):
            table.keep_last()

    def result(self) -> DataFrame:
        return self._overdue.read_last()
