"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Follows Malkov and Yashunin (2018), with searches batched so that NumPy can vectorize them. The
input must be in random order, because layer `l` contains the first `n / DEGREE**l` vectors.
"""

from dataclasses import dataclass

import numpy as np

from ticketloom.llm.arrays import run_start_mask

DEGREE = 16
BUILD_BEAM_WIDTH = 48
DESCENT_BEAM_WIDTH = 4
BLOCK_SIZE = 256
NO_NODE = -1


@dataclass(frozen=True)
class Graph:
    """An HNSW index of float32 `vectors` and `NO_NODE`-padded adjacency lists, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the graph layer by layer, inserting the vectors in blocks."""
        graph = cls(vectors.astype(np.float32), [])
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > DEGREE:
            layer_sizes.insert(0, layer_sizes[0] // DEGREE)
        for size in layer_sizes:
            neighbors = np.full((size, 2 * DEGREE), NO_NODE, np.int32)
            for start in range(0, size, BLOCK_SIZE):
                graph._insert(
                    neighbors, np.arange(start, min(start + BLOCK_SIZE, size))
                )
            graph.layers.append(neighbors)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return `beam_width` approximate nearest neighbors per query, padded with `NO_NODE`."""
        queries = queries.astype(np.float32)
        nearest = np.zeros((len(queries), 1), np.int64)
        for neighbors in self.layers:
            layer_beam_width = (
                beam_width if neighbors is self.layers[-1] else DESCENT_BEAM_WIDTH
            )
            nearest = self._search_layer(neighbors, queries, nearest, layer_beam_width)
        return nearest

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _search_layer(
        self,
        neighbors: np.ndarray,
        queries: np.ndarray,
        frontier: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search from `frontier` until every node in each beam is expanded.

        Each beam entry packs the cosine, node + 1 and an unexpanded flag into one integer, so a
        single sort orders the beam.
        """
        visited = np.zeros((len(queries), len(neighbors) + 1), bool)
        visited[:, NO_NODE] = True
        result = np.empty((len(queries), beam_width), np.int64)
        active = np.arange(len(queries))
        beams = np.zeros_like(result)
        while len(active):
            row, column = np.nonzero(~visited[active[:, None], frontier])
            query, node = active[row], frontier[row, column]
            visited[query, node] = True
            cosine = np.einsum(
                "nd,nd->n", self.vectors.take(node, 0), queries.take(query, 0)
            )
            entries = np.zeros(frontier.shape, np.int64)
            entries[row, column] = ((cosine + 2) * 2**28).astype(
                np.int64
            ) << 32 | 2 * node + 3
            beams = np.sort(np.hstack([beams, entries]))[:, -beam_width:]

            best = np.argmax(beams * (beams & 1), axis=1)
            has_unexpanded = beams[np.arange(len(active)), best] & 1 == 1
            result[active[~has_unexpanded]] = beams[~has_unexpanded]
            active = active[has_unexpanded]
            beams = beams[has_unexpanded]
            to_expand = np.arange(len(active)), best[has_unexpanded]
            beams[to_expand] -= 1
            frontier = neighbors[(beams[to_expand] & 0xFFFFFFFF) // 2 - 1]
        return (result & 0xFFFFFFFF) // 2 - 1

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to `count` neighbors per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any previously selected neighbor take priority.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        cosines, candidates = (
            np.take_along_axis(arr, order, 1) for arr in (cosines, candidates)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for n in range(candidates.shape[1]):
            pruned[:, n + 1 :] |= dominates[:, n, n + 1 :] & ~pruned[:, n, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, 1, "stable")[:, :count], 1
        )

    def _insert(self, neighbors: np.ndarray, nodes: np.ndarray) -> None:
        """Insert a block of nodes, adding bidirectional edges to nearby new and existing nodes."""
        vectors = self.vectors[nodes]
        block_cosines = vectors @ vectors.T
        np.fill_diagonal(block_cosines, -np.inf)
        candidates = nodes[
            np.argsort(-block_cosines, axis=1)[:, : min(DEGREE, len(nodes) - 1)]
        ]
        if nodes[0]:
            entry_points = np.zeros((len(nodes), 1), np.int64)
            if nodes[0] >= len(self.layers[-1]):
                entry_points = self.search(vectors, DESCENT_BEAM_WIDTH)
            existing = self._search_layer(
                neighbors, vectors, entry_points, BUILD_BEAM_WIDTH
            )
            candidates = np.hstack([candidates, existing])
        selected = self._diverse(nodes, candidates, DEGREE)
        neighbors[nodes, : selected.shape[1]] = selected
        self._link_back(
            neighbors, np.repeat(nodes, selected.shape[1]), selected.ravel()
        )

    def _link_back(
        self, neighbors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add up to `DEGREE` reverse edges per target and prune adjacency lists that overflow."""
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        is_run_start = run_start_mask(targets[order])
        nodes = targets[order][is_run_start]
        row = np.cumsum(is_run_start) - 1
        column = np.arange(len(order)) - np.flatnonzero(is_run_start)[row]
        incoming = np.full((len(nodes), DEGREE), NO_NODE)
        incoming[row[column < DEGREE], column[column < DEGREE]] = sources[order][
            column < DEGREE
        ]
        merged = -np.sort(-np.hstack([neighbors[nodes], incoming]))
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = NO_NODE
        merged = -np.sort(-merged)
        max_degree = neighbors.shape[1]
        neighbors[nodes] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), BLOCK_SIZE):
            rows = overflow_rows[start : start + BLOCK_SIZE]
            neighbors[nodes[rows]] = self._diverse(
                nodes[rows], merged[rows], max_degree
            )
