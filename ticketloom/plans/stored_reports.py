"""Reports maintained incrementally from the change log of an `IncidentStore`.

<path>/members/   per-load deltas for each group and member, such as a month and a user
<path>/totals/    totals per group, as of each load
<path>/<report>/  the report itself, as of each load
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import DecimalType, StructType

from ticketloom.functions.labels import is_breached
from ticketloom.functions.rounding import to_hundredths
from ticketloom.operators.changes import member_changes
from ticketloom.operators.joins import prefilter_by_keys, combine_by_key
from ticketloom.operators.quality import quality_from_totals, filter_resolved
from ticketloom.operators.retention import retention_wide, with_retention_pct
from ticketloom.operators.trends import trend_addends, trend_from_totals
from ticketloom.plans.incident_store import IncidentStore
from ticketloom.schemas import (
    CLEAN_INCIDENTS,
    DOUBLE,
    HORIZON,
    LONG,
    REPORT_KEYS,
    REPORT_SCHEMAS,
    select_fields,
    schema,
)
from ticketloom.sources.loads import LoadFolder, LoadLog

_HOURS_COLUMN = "resolution_hrs_calc"
_HUNDREDTHS_TYPE = DecimalType(28)


class StoredReport(ABC):
    """Base class for reports sharing totals by `keys`: rows, distinct members and `addends`.

    A refresh reads only the store's new changes and the previous counts of the affected members.
    It does not scan the rest of the store.
    """

    names: tuple[str, ...]
    inputs: tuple[str, ...]
    member = "user_id"
    groups_per_change = 1
    addends: StructType = schema()
    other_totals: StructType = schema()

    def __init__(self, store: IncidentStore, path: str):
        spark, self.store, self.keys = store.spark, store, REPORT_KEYS[self.names[0]]
        self._sums = StructType([*schema(rows=LONG, members=LONG), *self.addends])
        member_key_schema = select_fields(CLEAN_INCIDENTS, [*self.keys, self.member])
        counts_schema = StructType([*member_key_schema, *self._sums])
        totals_schema = StructType(
            [
                *select_fields(CLEAN_INCIDENTS, self.keys),
                *self._sums,
                *self.other_totals,
            ]
        )
        self.members = LoadLog(
            spark, f"{path}/members", counts_schema, member_key_schema.names
        )
        self._totals = LoadFolder(spark, f"{path}/totals", totals_schema)
        self._reports = {
            n: LoadFolder(spark, f"{path}/{n}", REPORT_SCHEMAS[n]) for n in self.names
        }

    @abstractmethod
    def _entries(self, changes: DataFrame) -> DataFrame:
        """Return a row with `keys` and `addends` for each group that a change contributes to."""

    @abstractmethod
    def _finish(self, name: str, totals: DataFrame) -> DataFrame:
        """Build the named report from the totals."""

    def _summed(self, df: DataFrame, *keys: str) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self._sums.names]
        return df.groupBy(*keys).agg(*sum_exprs).filter(col("rows") > 0)

    def _updated_totals(self, totals: DataFrame, deltas: DataFrame) -> DataFrame:
        return self._summed(
            totals.unionByName(deltas, allowMissingColumns=True), *self.keys
        )

    def _counted(self, changes: DataFrame) -> DataFrame:
        signed_measures = [
            (col(name) * col("sign")).alias(name) for name in self.addends.names
        ]
        row_delta = col("sign").alias("rows")
        return self._entries(changes).select(
            *self.members.keys, row_delta, *signed_measures
        )

    def _count_members(self, members_load_id: int, load_id: int) -> None:
        n_changes = self.groups_per_change * self.store.changes.size_after(
            members_load_id, load_id
        )
        if members_load_id >= self.store.changes.last_snapshot():
            changes = self._counted(self.store.changes.since(members_load_id, load_id))
            previous = self.members.parts_with(changes)
            previous = prefilter_by_keys(
                previous, changes, self.members.keys, n_changes
            )
        else:
            # A snapshot has replaced the unprocessed changes, so retract all counts and recompute.
            previous = self.members.read()
            retractions = previous.withColumns(
                {name: -col(name) for name in self._sums.names}
            )
            recomputed = self._counted(self.store.changes.read(load_id))
            changes = recomputed.unionByName(retractions.drop("members"))
            n_changes += previous.count()
        deltas = member_changes(
            changes, previous, self.keys, self.member, self.addends.names
        )
        self.members.append(deltas, load_id, n_changes)

    def refresh(self, load_id: int | None = None) -> None:
        """Apply the store's unprocessed loads up to `load_id`, which defaults to the latest."""
        load_id = self.store.changes.last_load() if load_id is None else load_id
        if (members_load_id := self.members.last_load()) < load_id:
            self._count_members(members_load_id, load_id)
        if (totals_load_id := self._totals.last_load()) < load_id:
            deltas = self.members.since(totals_load_id)
            self._totals.write(
                self._updated_totals(self._totals.read_last(), deltas), load_id
            )
        for name, report in self._reports.items():
            if report.last_load() < load_id:
                report.write(self._finish(name, self._totals.read([load_id])), load_id)

    def read(self, name: str | None = None) -> DataFrame:
        """Return the latest version of the named report (default `names[0]`), sorted by its key."""
        name = name or self.names[0]
        return self._reports[name].read_last().orderBy(*REPORT_KEYS[name])

    def compact(self) -> None:
        """Compact to one count per remaining member and keep only the latest totals and reports."""
        self.refresh()
        self.members.compact(lambda counts: self._summed(counts, *self.members.keys))
        for table in (self._totals, *self._reports.values()):
            table.keep_last()


class StoredTrend(StoredReport):
    """The monthly trend report. A correction restates its old and new months and following rows."""

    names = ("monthly_trend",)
    inputs = ("incident_id", "user_id", "sla_breached", "incident_month", _HOURS_COLUMN)
    addends = schema(
        total_incidents=LONG,
        sla_breached_count=LONG,
        timed_incidents=LONG,
        hour_hundredths=_HUNDREDTHS_TYPE,
    )

    def _entries(self, changes: DataFrame) -> DataFrame:
        return changes.dropna(subset="incident_month").withColumns(trend_addends())

    def _finish(self, name: str, totals: DataFrame) -> DataFrame:
        return trend_from_totals(totals.withColumnRenamed("members", "active_users"))


class StoredRetention(StoredReport):
    """The retention matrix in long and wide format. A null period holds the cohort total."""

    names = ("retention_long", "retention_wide")
    inputs = ("incident_id", "user_id", "cohort_month", "months_since_onboard")
    groups_per_change = 2

    def _entries(self, changes: DataFrame) -> DataFrame:
        period = col("months_since_onboard")
        whole_cohort = lit(None).cast("long")
        groups = when(period.between(0, HORIZON - 1), array(whole_cohort, period))
        return changes.dropna(subset="cohort_month").withColumn(
            "months_since_onboard", explode(groups.otherwise(array(whole_cohort)))
        )

    def _finish(self, name: str, totals: DataFrame) -> DataFrame:
        if name == "retention_wide":
            return retention_wide(self._reports["retention_long"].read_last())
        cohort_size = F.max("members").over(Window.partitionBy("cohort_month"))
        cells = totals.withColumn("cohort_size", cohort_size).dropna(
            subset="months_since_onboard"
        )
        return with_retention_pct(cells.withColumnRenamed("members", "active_users"))


class StoredQuality(StoredReport):
    """The quality report. Members are distinct resolution hours, used to maintain min and max."""

    names = ("resolution_quality",)
    inputs = ("incident_id", "cohort_month", "state", "sla_breached", _HOURS_COLUMN)
    member = _HOURS_COLUMN
    addends = schema(
        total_resolved=LONG, sla_breaches=LONG, hour_hundredths=_HUNDREDTHS_TYPE
    )
    other_totals = schema(least_hours=DOUBLE, most_hours=DOUBLE)

    def _entries(self, changes: DataFrame) -> DataFrame:
        measures = {
            "total_resolved": col("incident_id").isNotNull().cast("long"),
            "sla_breaches": when(is_breached(), 1).otherwise(0),
            "hour_hundredths": to_hundredths(col(_HOURS_COLUMN)),
        }
        return (
            filter_resolved(changes).dropna(subset="cohort_month").withColumns(measures)
        )

    def _updated_totals(self, totals: DataFrame, deltas: DataFrame) -> DataFrame:
        """Update the totals, rescanning a cohort's values only if its min or max was removed."""
        value_keys = ["cohort_month", _HOURS_COLUMN]
        net_deltas = deltas.groupBy(*value_keys).agg(F.sum("members").alias("members"))
        old_bounds = totals.select(
            "cohort_month", explode(array(self.other_totals.names))
        )
        old_bounds = old_bounds.toDF(*value_keys)
        removed_bounds = net_deltas.filter(col("members") < 0).join(
            old_bounds, value_keys, "left_semi"
        )
        candidates = (
            net_deltas.filter(col("members") > 0).select(*value_keys).union(old_bounds)
        )
        if not removed_bounds.isEmpty():
            counts = prefilter_by_keys(
                self.members.read(), removed_bounds, ["cohort_month"]
            )
            remaining = self._summed(counts, *value_keys).select(*value_keys)
            candidates = candidates.join(removed_bounds, value_keys, "left_anti").union(
                remaining
            )
        new_bounds = candidates.groupBy("cohort_month").agg(
            F.min(_HOURS_COLUMN).alias("least_hours"),
            F.max(_HOURS_COLUMN).alias("most_hours"),
        )
        return combine_by_key(
            super()._updated_totals(totals, deltas), new_bounds, by=self.keys
        )

    def _finish(self, name: str, totals: DataFrame) -> DataFrame:
        return quality_from_totals(totals)


ALL_REPORTS = {
    "trend": StoredTrend,
    "retention": StoredRetention,
    "quality": StoredQuality,
}
