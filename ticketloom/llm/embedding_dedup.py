"""Find near-duplicate vectors using one HNSW graph per shard.

Identical vectors are indexed once. Each label's vectors are hash-partitioned into shards of bounded
size. Each pair of shards within a label is cogrouped into one task, where one shard queries the
other's graph. A task returns a count and one edge per vector instead of all matching pairs, so
large clusters of near-duplicates do not inflate the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ticketloom.llm.arrays import (
    to_list_array,
    label_components,
    lengths_to_offsets,
    unpack_list_array,
)
from ticketloom.llm.batches import prepare_workers
from ticketloom.llm.components import components
from ticketloom.llm.hnsw import BLOCK_SIZE, DEGREE, NO_NODE, Graph
from ticketloom.llm.tables import LookupTable, deduplicate_by_id, store, with_group_min
from ticketloom.sources.scratch import release

INITIAL_BEAM_WIDTH = 32
RECALL_SAMPLE_SIZE = 256

Pairs = tuple[np.ndarray, np.ndarray]


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    values, _ = unpack_list_array(table["embedding"].combine_chunks())
    vectors = values.astype(np.float64).reshape(len(table), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard_graph(shard: pa.Table) -> pa.Table:
    """Sort a shard by its `lot` hash and add HNSW neighbors as `links`, bottom layer first."""
    shard = shard.sort_by("lot")
    layers = Graph.build(_normalize_vectors(shard)).layers[::-1]
    node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
    neighbors = np.vstack(layers)[np.argsort(node_idx, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(node_idx)) * 2 * DEGREE
    return shard.append_column("links", to_list_array(neighbors.ravel(), offsets))


@dataclass(frozen=True)
class ShardSearch:
    """Finds the vectors in a shard whose cosine similarity to a query is at least `threshold`."""

    graph: Graph
    vectors: np.ndarray
    threshold: float

    @classmethod
    def load(cls, shard: pa.Table, threshold: float) -> "ShardSearch":
        """Load the index from `_build_shard_graph` output, which must be in the same row order."""
        neighbors, offsets = unpack_list_array(shard["links"].combine_chunks())
        neighbors, offsets = neighbors.reshape(-1, 2 * DEGREE), offsets // (2 * DEGREE)
        n_layers = np.diff(offsets)
        layers = [
            neighbors[offsets[:-1][n_layers > layer] + layer]
            for layer in range(n_layers[0])
        ]
        vectors = _normalize_vectors(shard)
        return cls(Graph(vectors.astype(np.float32), layers[::-1]), vectors, threshold)

    def scan(self, queries: np.ndarray) -> Pairs:
        """Find every `(query, node)` pair that meets the threshold by brute force."""
        return np.nonzero(queries @ self.vectors.T >= self.threshold)

    def hits(self, queries: np.ndarray, beam_width: int) -> Pairs:
        """Find `(query, node)` pairs by graph search and verify them in double precision.

        A query whose hits fill half its beam may have many more, so it falls back to a full scan.
        """
        if beam_width >= len(self.vectors):
            return self.scan(queries)
        nearest = self.graph.search(queries, beam_width)
        cosines = np.transpose(
            [(self.vectors[nodes] * queries).sum(axis=1) for nodes in nearest.T]
        )
        is_hit = (nearest != NO_NODE) & (cosines >= self.threshold)
        saturated = np.flatnonzero(2 * is_hit.sum(axis=1) >= beam_width)
        is_hit[saturated] = False
        query, node = self.scan(queries[saturated])
        return np.append(np.nonzero(is_hit)[0], saturated[query]), np.append(
            nearest[is_hit], node
        )

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Compute the mean recall over queries that have at least one true match."""
        exact = np.bincount(self.scan(queries)[0], minlength=len(queries))
        found = np.bincount(self.hits(queries, beam_width)[0], minlength=len(queries))
        return (
            float(np.mean(found[exact > 0] / exact[exact > 0])) if exact.any() else 1.0
        )

    def audited_beam(self, queries: np.ndarray, recall: float) -> int:
        """Double the beam width until it reaches `recall` against brute force on two samples.

        The first sample comes from the real queries. Since these may have no matches, the second
        rotates indexed vectors to just inside the threshold, which is the hardest case.
        """
        rng = np.random.default_rng(0)
        sample = queries[rng.integers(len(queries), size=RECALL_SAMPLE_SIZE)]
        indexed = self.vectors[rng.integers(len(self.vectors), size=RECALL_SAMPLE_SIZE)]
        orthogonal = rng.normal(size=indexed.shape)
        orthogonal -= indexed * (orthogonal * indexed).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        angle = 0.99 * np.arccos(self.threshold)
        borderline = np.cos(angle) * indexed + np.sin(angle) * orthogonal
        beam_width = INITIAL_BEAM_WIDTH
        while (
            min(self.recall(sample, beam_width), self.recall(borderline, beam_width))
            < recall
        ):
            beam_width *= 2
        return beam_width

    def all_hits(self, queries: np.ndarray, recall: float) -> Iterator[Pairs]:
        """Yield the matching `(query, node)` pairs, one block of queries at a time."""
        beam_width = self.audited_beam(queries, recall)
        for start in range(0, len(queries), BLOCK_SIZE):
            query, node = self.hits(queries[start : start + BLOCK_SIZE], beam_width)
            yield start + query, node


def _match_shard_pair(
    queries: pa.Table, indexed: pa.Table, threshold: float, recall: float
) -> pa.Table:
    """Return each matched `node` in a shard pair with its match count and component `root`."""
    queries = queries.sort_by("lot")
    indexed = indexed.sort_by("lot")
    is_self_join = queries["shard"][0] == indexed["shard"][0]
    shards = [indexed] if is_self_join else [queries, indexed]
    nodes, copies = (
        np.concatenate([shard[col] for shard in shards]) for col in ("node", "copies")
    )
    n_links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for a, b in ShardSearch.load(indexed, threshold).all_hits(
        _normalize_vectors(queries), recall
    ):
        a, b = (a[a < b], b[a < b]) if is_self_join else (a, b + len(queries))
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        root = label_components(len(nodes), root[a], root[b])[root]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[root]}).filter(
        n_links > 0
    )


def _build_shard_indexes(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Return a materialized table of distinct vectors with their shard and HNSW neighbors."""
    distinct = store(
        vectors.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("dimensions", size("embedding")),
        "distinct-vectors",
    )
    spaces = distinct.groupBy("label", "dimensions").agg(
        F.min("node").alias("space"), ceil(count("*") / shard_size).alias("n_shards")
    )
    spaces = store(spaces, "vector-spaces")
    sharded = (
        LookupTable(spaces, ["label", "dimensions"])
        .joined_to(distinct)
        .select(
            "space",
            "n_shards",
            "node",
            "copies",
            "embedding",
            xxhash64("node").alias("lot"),
        )
        .withColumn("shard", pmod("lot", "n_shards"))
    )
    schema = sharded.withColumn(
        "links", lit(None).cast("array<int>")
    ).schema.simpleString()
    shards = store(
        sharded.groupBy("space", "shard").applyInArrow(_build_shard_graph, schema),
        "graphs",
    )
    release(distinct, spaces)
    return shards


def _find_similarity_edges(
    shards: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Match each shard against itself and higher-numbered shards, as similarity is symmetric."""
    shard = F.col("shard")
    cogroup_keys = ["space", "asking", "indexed"]
    higher = sequence(shard, F.col("n_shards") - 1)
    lower = sequence(lit(0), shard)
    queries = shards.drop("links").withColumns(
        {"asking": shard, "indexed": explode(higher)}
    )
    indexed = shards.withColumns({"asking": explode(lower), "indexed": shard})
    return (
        queries.groupBy(*cogroup_keys)
        .cogroup(indexed.groupBy(*cogroup_keys))
        .applyInArrow(
            lambda left, right: _match_shard_pair(left, right, threshold, recall),
            "node long, n_links long, root long",
        )
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    shard_size: int = 16_384,
) -> DataFrame:
    """Cluster `(vec_id, label, embedding)` rows within each label by cosine similarity.

    Returns each vector's match count (`n_links`), the lowest id in its connected component
    (`component_id`) and whether it is that component's representative (`kept`). Every match meets
    `threshold` in double precision, and each task widens its beam until its sampled recall reaches
    `recall`.

    A vector never matches if its label is null or if it is null, empty, zero, or contains a null
    or non-finite value. Vectors of different dimensions never match. Identical vectors all match
    each other. Rows are deduplicated by id, keeping the maximum vector; a row with a null id never
    matches and is kept. Empty input gives an empty result, and other columns are ignored.
    """
    if not (-1 <= threshold <= 1 and 0 <= recall <= 1):
        raise ValueError("the threshold must be a cosine and the recall a share")
    prepare_workers(embeddings.sparkSession)
    df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    vectors = df.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )

    shards = _build_shard_indexes(vectors, shard_size)
    edges = store(_find_similarity_edges(shards, threshold, recall), "vector-links")
    node_components = components(
        edges.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    duplicates = shards.select("node", (F.col("copies") - 1).alias("n_links")).filter(
        "n_links > 0"
    )
    matched_nodes = store(
        duplicates.union(edges.select("node", "n_links"))
        .unionByName(node_components, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("n_links").alias("n_links"),
            F.min("component_id").alias("component_id"),
        ),
        "linked-vectors",
    )
    release(shards, edges, node_components)

    members = with_group_min(vectors, ["label", "embedding"], "vec_id", "node").select(
        "vec_id", "node"
    )
    nodes = store(df.select("vec_id").join(members, "vec_id", "left"), "vector-nodes")
    component_id = coalesce("component_id", "node", "vec_id")
    return (
        LookupTable(matched_nodes, ["node"])
        .joined_to(nodes, "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
