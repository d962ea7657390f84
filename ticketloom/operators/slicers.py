"""Dashboard filters: rows and KPI cards for saved views, and a cube over the slicer columns."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import compress
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    getbit,
    lit,
    try_divide,
    when,
)

from ticketloom.functions.labels import PRIORITY, STATE, Vocabulary, is_breached
from ticketloom.operators.dashboard import dashboard_measures
from ticketloom.operators.joins import Lookup, combine_by_key
from ticketloom.operators.quality import resolution_quality
from ticketloom.operators.retention import retention_long, retention_wide
from ticketloom.operators.trends import monthly_trend
from ticketloom.schemas import REPORT_INPUTS
from ticketloom.sources.scratch import materialize

SLICERS = ("cohort_month", "incident_month", "priority", "category")
# Number of exploded cube rows that each task aggregates in memory.
COPIES_PER_TASK = 500_000

# Maps each free-text filter list of a view to the incident column it filters.
_FREE_TEXT_FILTERS = {
    "cohort_months": "cohort_month",
    "categories": "category",
    "locations": "location",
}


def slice_incidents(clean: DataFrame, **filters: Sequence[object]) -> DataFrame:
    """Filter each named column to the given values; an empty list applies no filter."""
    conditions = [col(name).isin(*values) for name, values in filters.items() if values]
    return clean.filter(reduce(and_, conditions, lit(True)))


def _is_unset(choices: str) -> Column:
    return col(choices).isNull() | (array_size(choices) == 0)


def _explode_allowed_values(choices: str, vocabulary: Vocabulary) -> Column:
    allowed = when(_is_unset(choices), lit(vocabulary.labels))
    return explode(allowed.otherwise(array_distinct(choices)))


def apply_saved_views(clean: DataFrame, views: DataFrame) -> DataFrame:
    """Return each clean row once per saved view that it matches, tagged with the `view_id`.

    Priority and state have a few known labels, so each view is exploded into its allowed
    combinations. This enables an equi-join instead of evaluating every view against every row.
    """
    exploded_views = views.withColumn(
        "priority", _explode_allowed_values("priorities", PRIORITY)
    ).withColumn("state", _explode_allowed_values("states", STATE))
    month = col("incident_month")
    from_month = col("from_month")
    to_month = col("to_month")
    conditions = [
        from_month.isNull() | (month >= from_month),
        to_month.isNull() | (month <= to_month),
    ]
    for choices, column in _FREE_TEXT_FILTERS.items():
        conditions.append(_is_unset(choices) | array_contains(choices, col(column)))
    candidates = Lookup(exploded_views, ["priority", "state"]).joined_to(clean)
    return candidates.filter(reduce(and_, conditions)).select("view_id", *clean.columns)


def sliced_measures(clean: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the dashboard cards for each saved view from reports rebuilt on that view's rows.

    All views are computed together, and rows are joined to views once and reused by all reports.
    """
    by = ["view_id"]
    view_rows = materialize(
        apply_saved_views(clean, views).select(*by, *REPORT_INPUTS), "view-rows"
    )
    wide_df = retention_wide(retention_long(view_rows, by=by), by=by)
    cards = dashboard_measures(
        wide_df, monthly_trend(view_rows, by=by), resolution_quality(view_rows, by), by
    )
    all_view_cards = combine_by_key(cards, views.select(*by), by=by)
    return all_view_cards.fillna({"overall_breach_rate": 0.0, "cohorts": 0})


def slicer_cube(clean: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Compute incidents, exact distinct users, breaches and mean hours for each slicer subset.

    A cube with a distinct count would shuffle a copy of each row per subset. Instead, rows are
    pre-aggregated per user at the finest grain and partitioned by user, so they are exploded and
    re-aggregated within a task and only aggregated cells are shuffled. The pre-aggregated rows are
    materialized and counted to choose a partition count that avoids spilling.
    """
    hours = col("resolution_hrs_calc")
    additive_measures = {
        "incidents": count("*"),
        "breaches": count_if(is_breached()),
        "hours": F.sum(hours),
        "timed": count(hours),
    }
    merge_aggs = [F.sum(name).alias(name) for name in additive_measures]
    subsets = range(2 ** len(slicers))
    masked_slicers = {
        name: when(getbit("subset", lit(position)) == 1, col(name))
        for position, name in enumerate(slicers)
    }
    partial_aggs = [value.alias(name) for name, value in additive_measures.items()]
    user_cells = materialize(
        clean.groupBy("user_id", *slicers).agg(*partial_aggs), "user-cells"
    )
    min_partitions = math.ceil(user_cells.count() * len(subsets) / COPIES_PER_TASK)
    num_partitions = max(
        min_partitions, clean.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = (
        user_cells.repartition(num_partitions, "user_id")
        if min_partitions > 1
        else user_cells.repartition("user_id")
    )
    cells = (
        partitioned.withColumn("subset", explode(lit(list(subsets))))
        .withColumns(masked_slicers)
        .groupBy("user_id", "subset", *slicers)
        .agg(*merge_aggs)
        .groupBy("subset", *slicers)
        .agg(*merge_aggs, count("user_id").alias("users"))
    )
    subset_labels = [
        ",".join(
            compress(
                slicers, (subset >> position & 1 for position in range(len(slicers)))
            )
        )
        for subset in subsets
    ]
    return cells.select(
        get(lit(subset_labels), "subset").alias("grouped_by"),
        *slicers,
        "incidents",
        "users",
        "breaches",
        try_divide("hours", "timed").alias("avg_hrs"),
    )
