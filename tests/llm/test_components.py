"""Test that single-task and distributed connected components produce the same result."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import reference_connected_components
from ticketloom.llm import components


@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 0])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(16)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(100, 400))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", map(list, zip(*edges))))))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(components.components(edges_df).collect()) == expected
