"""Running aggregates over a group's preceding rows, including groups too large for one task.

`over_window` uses a plain window, which processes each group in one task and suits typical groups.
`over_slices` returns the same result for groups of any size, at the cost of a second shuffle.
Use `hot_keys.split_hot_keys` to identify the rows that need it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lit, spark_partition_id

from ticketloom.sources.scratch import materialize

# Output column name -> (function, input). The function must be re-aggregatable (sum, min, max).
Aggregates = Mapping[str, tuple[Callable[[Column | str], Column], Column]]
RunningAggregator = Callable[
    [DataFrame, Sequence[str], Sequence[str], Aggregates], DataFrame
]


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def over_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Add aggregates over preceding rows, null on a group's first row. `order` must not tie."""
    window = _preceding_rows_window(keys, order)
    return rows.withColumns(
        {
            name: agg_func(value).over(window)
            for name, (agg_func, value) in aggregates.items()
        }
    )


def over_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Like `over_window`, but each task processes only one slice of a group; `keys` may be empty.

    Rows are range-partitioned by the sort order, and each slice starts with a seed row holding the
    aggregate of all preceding slices. Range boundaries are sampled, so the slices are materialized
    to keep them consistent for both downstream reads and across retries.
    """
    inputs = {name: value for name, (_, value) in aggregates.items()}
    merge_aggs = {
        name: (agg_func, col(name)) for name, (agg_func, _) in aggregates.items()
    }
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    sliced = materialize(partitioned, "slices").withColumns(
        {**inputs, "_is_row": lit(True)}
    )
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in merge_aggs.items())
    )
    seeds = over_window(slice_totals, keys, ["_slice"], merge_aggs).withColumn(
        "_is_row", lit(False)
    )
    seeded = sliced.unionByName(seeds, allowMissingColumns=True)
    result = over_window(seeded, [*keys, "_slice"], ["_is_row", *order], merge_aggs)
    return result.filter("_is_row").drop("_slice", "_is_row")
