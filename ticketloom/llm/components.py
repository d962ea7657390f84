"""Connected components of a graph of ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketloom.llm.arrays import label_components
from ticketloom.llm.batches import Batches, Columns, map_batches
from ticketloom.llm.tables import store, with_group_min
from ticketloom.operators.linking import connected_components
from ticketloom.sources.scratch import release

# Up to this many edges (16 MB), use a single task: distributed passes are not worth the overhead.
TASK_EDGES = 1_000_000


def _find_local_components(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        labels = label_components(len(nodes), *endpoints.reshape(2, -1))
        yield {"node": nodes, "component_id": nodes[labels]}


def components(edges_df: DataFrame) -> DataFrame:
    """Return a materialized table mapping each `node` in edges `(a, b)` to its `component_id`.

    The component id is the minimum node id in the component. Edges are counted first. Graphs with
    more than `TASK_EDGES` are contracted in a logarithmic number of distributed passes instead of
    a single task; the result is the same either way.
    """
    edges_df = store(edges_df.select("a", "b").filter(col("a") != col("b")), "edges")
    if edges_df.count() <= TASK_EDGES:
        components_df = map_batches(
            edges_df.coalesce(1), _find_local_components, "node long, component_id long"
        )
        result_df = store(components_df, "components")
    else:
        leaders_df = connected_components(edges_df)
        labeled_df = with_group_min(leaders_df, ["leader"], "node", "component_id")
        result_df = store(labeled_df.select("node", "component_id"), "components")
        release(leaders_df)
    release(edges_df)
    return result_df
