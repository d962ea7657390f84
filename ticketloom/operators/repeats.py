"""Incidents that follow closely on others by the same user: repeats and bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    lit,
    lower,
    row_number,
    sequence,
    struct,
    when,
)

from ticketloom.functions.dates import SECONDS_PER_HOUR, epoch_seconds, seconds_between
from ticketloom.operators.hot_keys import HOT_KEY_ROWS, split_hot_keys
from ticketloom.operators.joins import Lookup
from ticketloom.operators.running import over_slices
from ticketloom.sources.scratch import materialize

_REPEAT_KEYS = ("user_id", "category")


def _predecessors_in_window(openings: DataFrame, span: int) -> DataFrame:
    """Counts as the difference of two growing frames; a sliding one is recounted for every row."""
    topic = Window.partitionBy(*_REPEAT_KEYS)
    in_order = topic.orderBy("second", "incident_id")
    too_old = topic.orderBy("second").rangeBetween(Window.unboundedPreceding, -span - 1)
    numbered = openings.withColumns(
        {
            "earlier": row_number().over(in_order) - 1,
            "previous": lag(struct("second", "incident_id")).over(in_order),
        }
    )
    return numbered.withColumn(
        "recent_count", col("earlier") - count("*").over(too_old)
    )


def _predecessors_in_slices(openings: DataFrame, span: int) -> DataFrame:
    """Counts as the openings between an incident and a marker placed where its span begins."""
    weight, second = col("weight"), col("second")
    timeline = openings.withColumn("weight", explode(lit([0, 1]))).withColumn(
        "second", when(weight == 1, second).otherwise(second - span)
    )
    aggregates = {
        "earlier": (F.sum, weight),
        "previous": (F.max, when(weight == 1, struct("second", "incident_id"))),
    }
    earlier = coalesce("earlier", lit(0))
    return (
        over_slices(
            timeline, _REPEAT_KEYS, ["second", "weight", "incident_id"], aggregates
        )
        .groupBy("incident_id", "user_id")
        .agg(
            F.max(second).alias("second"),
            F.max("previous").alias("previous"),
            (F.max(earlier) - F.min(earlier)).alias("recent_count"),
        )
    )


def repeat_incidents(
    clean: DataFrame, within_hours: int = 168, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Incidents opened within `within_hours` of an earlier one of the same user and category.

    Each comes with the latest of these predecessors, the gap to it, and their number. A user and
    category with more than `hot_rows` incidents is spread over several tasks.
    """
    span = within_hours * SECONDS_PER_HOUR
    openings = clean.dropna(subset=["incident_id", *_REPEAT_KEYS, "opened_at"]).select(
        "incident_id",
        "user_id",
        lower("category").alias("category"),
        epoch_seconds(col("opened_at")).alias("second"),
    )
    ordinary, hot = split_hot_keys(
        materialize(openings, "openings"), _REPEAT_KEYS, hot_rows
    )
    counted = _predecessors_in_window(ordinary, span)
    if hot is not None:
        counted = counted.unionByName(
            _predecessors_in_slices(hot, span), allowMissingColumns=True
        )
    return counted.filter(col("recent_count") > 0).select(
        "incident_id",
        "user_id",
        col("previous.incident_id").alias("previous_incident_id"),
        (col("second") - col("previous.second")).alias("gap_seconds"),
        "recent_count",
    )


def _time_bucket(time: str, seconds: int) -> Column:
    return floor(epoch_seconds(col(time)) / seconds)


def merge_bursts(new: DataFrame, bursts: DataFrame, max_gap_seconds: int) -> DataFrame:
    """How `new` openings join the stored `bursts` near them: each part with its burst's new bounds.

    A part is a stored burst, or a user's new openings in one time slot as long as the gap, which
    always share a burst; the calendar thus limits a user's parts. The result has the parts, from
    `first` to `last`, of the bursts that got an opening. Only stored ones have `incidents`.
    """
    slots = new.groupBy(
        "user_id", _time_bucket("opened_at", max_gap_seconds).alias("slot")
    ).agg(
        F.min("opened_at").alias("first"),
        F.max("opened_at").alias("last"),
        count("*").alias("openings"),
    )
    stored = bursts.withColumnsRenamed({"burst_start": "first", "burst_end": "last"})
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = seconds_between(reached, col("first"))
    burst = Window.partitionBy("user_id", "burst_start")
    return (
        slots.unionByName(stored, allowMissingColumns=True)
        .withColumn("start", when(gap.isNull() | (gap > max_gap_seconds), col("first")))
        .withColumn("burst_start", F.max("start").over(in_order))
        .withColumns(
            {"burst_end": F.max("last").over(burst), "new": count("slot").over(burst)}
        )
        .filter(col("new") > 0)
        .select(
            "user_id",
            "first",
            "last",
            "openings",
            "incidents",
            "burst_start",
            "burst_end",
        )
    )


def count_burst_incidents(
    parts: DataFrame, repeated: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """The `openings` and distinct `incidents` of each burst that the stored `parts` make up.

    The two differ only by incidents with several openings, which `repeated` must list. No two
    bursts of a user share a time slot, so a long burst meets these slot by slot.
    """
    bounds = ["user_id", "burst_start", "burst_end"]
    bursts = parts.groupBy(*bounds).agg(F.sum("openings").alias("openings"))
    slots = sequence(
        _time_bucket("burst_start", max_gap_seconds),
        _time_bucket("burst_end", max_gap_seconds),
    )
    surplus = (
        Lookup(bursts.withColumn("slot", explode(slots)), ["user_id", "slot"])
        .joined_to(
            repeated.distinct().withColumn(
                "slot", _time_bucket("opened_at", max_gap_seconds)
            )
        )
        .groupBy(*bounds)
        .agg((count("*") - count_distinct("incident_id")).alias("surplus"))
    )
    incidents = col("openings") - coalesce("surplus", lit(0))
    counted = bursts.join(surplus, bounds, "left")
    return counted.select(*bounds, "openings", incidents.alias("incidents"))
