"""Record linkage: group the incident ids of a single case through shared ticket numbers."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ticketloom.functions.evaluation import block_filter_pushdown
from ticketloom.operators.cleaning import normalize_values
from ticketloom.operators.joins import Lookup
from ticketloom.sources.scratch import materialize, release


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader: the lowest by seeded hash among the node and its neighbours."""

    def rank(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("lot"), col(node).alias("node"))

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(rank("a"), rank("b")).alias("end"),
        )
        .groupBy("node")
        .agg(F.min("end")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = leaders.joined_to(edges.withColumnRenamed(endpoint, "node"))
        edges = joined.withColumnRenamed("leader", endpoint).select("a", "b")
    no_loops = edges.filter(col("a") != col("b"))
    return no_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with a `leader` identifying its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges nodes into their neighbours and is expected to shrink
    the graph by a constant factor, so even a long chain takes a logarithmic number of progressively
    smaller iterations. Each iteration is materialized to shared storage.
    """
    edges = materialize(edges, "edges")
    leader_maps = []
    for seed in count():
        leader_maps.append(
            Lookup(materialize(_select_leaders(edges, seed), "leaders"), ["node"])
        )
        previous = edges
        edges = materialize(_contract_edges(edges, leader_maps[-1]), "edges")
        release(previous)
        if edges.isEmpty():
            break
    release(edges)
    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        propagated = components.joined_to(
            leaders.table.toDF("member", "node"), "left"
        ).select(
            col("member").alias("node"), coalesce("leader", "node").alias("leader")
        )
        previous = components
        components = Lookup(materialize(propagated, "components"), ["node"])
        release(previous.table, leaders.table)
    return components.table


def linked_ticket_groups(raw: DataFrame) -> DataFrame:
    """Return incident ids linked by shared ticket numbers, with their group's minimum id and size.

    Ids that share a number are linked to its minimum id rather than pairwise, so the edge count
    stays linear. Nearly all numbers have a single id and are filtered out before the join.
    """
    pairs = block_filter_pushdown(
        normalize_values(raw).select("incident_id", "number")
    ).dropna()
    shared_numbers = (
        pairs.groupBy("number")
        .agg(F.min("incident_id").alias("a"), F.max("incident_id").alias("greatest"))
        .filter(col("a") != col("greatest"))
        .drop("greatest")
    )
    shared_numbers = materialize(shared_numbers, "shared-numbers")
    edges = (
        Lookup(shared_numbers, ["number"])
        .joined_to(pairs)
        .select("a", col("incident_id").alias("b"))
        .filter(col("a") != col("b"))
        .distinct()
    )
    components = connected_components(edges)
    release(shared_numbers)
    groups = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    joined = Lookup(materialize(groups, "groups"), ["leader"]).joined_to(components)
    return joined.select(col("node").alias("incident_id"), "group_id", "group_size")
