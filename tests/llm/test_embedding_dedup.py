"""Test HNSW search and embedding deduplication against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from ticketloom.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    ShardSearch,
    near_duplicate_vectors,
)
from ticketloom.llm.hnsw import Graph


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, rows: list[tuple]):
    types = {
        "vec_id": pa.int64(),
        "label": pa.int32(),
        "embedding": pa.list_(pa.float32()),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).repartition(3)


@pytest.mark.parametrize("size", [1, 2, 17, 257, 3000])
def test_hnsw_search_finds_nearest_neighbours(size):
    rng = np.random.default_rng(size)
    vectors = normalize_vectors(rng.normal(size=(size, 16)))
    queries = normalize_vectors(rng.normal(size=(100, 16)))
    approx_ids = Graph.build(vectors).search(queries, 32)
    exact_ids = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(exact, approx).mean()
                for exact, approx in zip(exact_ids, approx_ids)
            ]
        )
        >= 0.95
    )


def test_low_recall_increases_beam_width():
    vectors = normalize_vectors(np.random.default_rng(5).normal(size=(1500, 64)))
    graph = Graph.build(vectors)
    assert (
        ShardSearch(graph, vectors, 0.93).audited_beam(vectors, 0.95)
        == INITIAL_BEAM_WIDTH
    )
    pruned_search = ShardSearch(
        Graph(graph.vectors, [layer[:, :3] for layer in graph.layers]), vectors, 0.93
    )
    beam_width = pruned_search.audited_beam(vectors, 0.95)
    assert (
        beam_width > INITIAL_BEAM_WIDTH
        and pruned_search.recall(vectors[:250], beam_width) >= 0.9
    )


@pytest.mark.parametrize("shard_size", [16_384, 400])
def test_link_counts_and_components_match_brute_force(spark, shard_size):
    rng = np.random.default_rng(6)
    base_vectors = rng.normal(size=(1200, 32))
    near_threshold = base_vectors[:300] + 0.4 * rng.normal(size=(300, 32))
    cluster = base_vectors[301] + 0.1 * rng.normal(size=(500, 32))
    chain = base_vectors[302] + np.cumsum(0.2 * rng.normal(size=(60, 32)), axis=0)
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            cluster,
            chain,
            cluster[:40],
            base_vectors[[400] * 300],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    embeddings_df = make_embeddings_df(
        spark, list(zip(range(len(vectors)), labels, vectors))
    )
    result = (
        near_duplicate_vectors(embeddings_df, shard_size=shard_size)
        .orderBy("vec_id")
        .toPandas()
    )

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    np.fill_diagonal(adjacency, False)
    component_ids = np.array(
        list(
            reference_connected_components(
                range(len(vectors)), zip(*adjacency.nonzero())
            ).values()
        )
    )
    expected_links = adjacency.sum(axis=1)
    has_links = adjacency.any(axis=1)
    assert (result["n_links"] <= expected_links).all()
    assert (component_ids[result["component_id"]] == component_ids).all()
    assert (result["n_links"][has_links] / expected_links[has_links]).mean() >= 0.99
    assert (result["component_id"] == component_ids).mean() >= 0.99
    assert (result["kept"] == (result["vec_id"] == result["component_id"])).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (1, 0, [1.0, 0.0]),
        (1, 0, [1.0, 0.0]),
        (2, 0, [1.0, -0.0]),
        (3, 0, [3e38, 1e37]),
        (4, 1, [1.0, 0.0]),
        (5, None, [1.0, 0.0]),
        (6, None, [1.0, 0.0]),
        (7, 0, [1.0, 0.0, 0.0]),
        (8, 0, [1.0]),
        (None, 0, [1.0, 0.0]),
        *((10 + n, 0, vector) for n, vector in enumerate(invalid_vectors * 2)),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    singletons = [(n, 0, n, True) for n in (4, 5, 6, 7, 8, *range(10, 22))]
    expected = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]
    assert [tuple(row) for row in result_df.orderBy("vec_id").collect()] == expected


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
