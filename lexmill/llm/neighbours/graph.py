"""Array-backed HNSW graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered in random order, so each layer can be a prefix of the layer below, and node 0 is
the entry point. Searches and insertions run in batches so that every step is vectorized.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1

_WAVE_SIZE = 256
_EXPANSION_BATCH_SIZE = 4


class SmallWorldGraph:
    """A hierarchical navigable small-world (HNSW) graph over distinct vectors.

    ``neighbours`` concatenates the adjacency lists of all layers, bottom layer first. A node has
    ``2 * degree`` slots in the bottom layer and ``degree`` in each upper layer. Unused slots are
    padded with :data:`NO_NODE`.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        self._vectors = vectors.astype(np.float64)
        self._degree = degree
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((-(-shapes[-1][0] // degree), degree))
        ends = np.cumsum([n_nodes * width for n_nodes, width in shapes])
        self.neighbours = (
            np.full(ends[-1], NO_NODE, np.int32) if neighbours is None else neighbours
        )
        self._layers = list(
            map(np.reshape, np.split(self.neighbours, ends[:-1]), shapes)
        )

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> SmallWorldGraph:
        """Build the graph, inserting each vector with a beam search of width ``beam``."""
        graph = cls(vectors, degree)
        for level in reversed(range(len(graph._layers))):
            n_inserted, n_nodes = 1, len(graph._layers[level])
            while n_inserted < n_nodes:
                stop = min(n_inserted + min(n_inserted, _WAVE_SIZE), n_nodes)
                graph._insert(np.arange(n_inserted, stop), level, beam)
                n_inserted = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes per query and their squared distances, nearest first."""
        fixed_entries = np.append(0, self._unreachable())
        results = []
        for start in range(0, len(queries), _WAVE_SIZE):
            batch = queries[start : start + _WAVE_SIZE].astype(np.float64)
            entries = np.hstack(
                [self._descend(batch, 0), np.tile(fixed_entries, (len(batch), 1))]
            )
            results.append(self._explore(batch, entries, 0, beam))
        return tuple(map(np.vstack, zip(*results)))

    def _unreachable(self) -> np.ndarray:
        """Return the few nodes that pruning disconnected from node 0. Every search visits them."""
        is_reached = np.zeros(len(self._vectors), bool)
        frontier = np.zeros(1, int)
        while len(frontier):
            is_reached[frontier] = True
            frontier = np.unique(self._layers[0][frontier])
            frontier = frontier[(frontier != NO_NODE) & ~is_reached[frontier]]
        return np.flatnonzero(~is_reached)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point by greedy search through the layers above ``level``."""
        entries = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self._layers) - 1, level, -1):
            entries, _ = self._explore(queries, entries, upper_level, 1)
        return entries

    def _explore(
        self, queries: np.ndarray, entries: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search in one layer until the ``beam`` nearest nodes are all expanded."""
        layer = self._layers[level]
        shape = (len(queries), beam)
        nodes = np.full(shape, NO_NODE, np.int32)
        distances = np.full(shape, np.inf)
        is_open = np.zeros(shape, bool)
        visited = np.zeros((len(queries), len(layer) + 1), np.int32)
        visited[:, NO_NODE] = 1
        active = np.arange(len(queries))
        candidates = entries
        while len(active):
            new_distances = self._measure(queries, active, candidates, visited)
            merged = np.hstack([distances[active], new_distances])
            best = (
                np.arange(len(active))[:, None],
                merged.argsort(axis=1, kind="stable")[:, :beam],
            )
            distances[active] = merged[best]
            nodes[active] = np.hstack([nodes[active], candidates])[best]
            is_open[active] = np.hstack([is_open[active], new_distances < np.inf])[best]

            active = active[is_open[active].any(axis=1)]
            slots = np.argsort(~is_open[active], axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            expanded = active[:, None], slots
            candidates = np.where(
                is_open[expanded][:, :, None], layer[nodes[expanded]], NO_NODE
            )
            candidates = candidates.reshape(
                len(active), slots.shape[1] * layer.shape[1]
            )
            is_open[expanded] = False
        return nodes, distances

    def _measure(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        candidates: np.ndarray,
        visited: np.ndarray,
    ) -> np.ndarray:
        """Mark candidates as visited and return their squared distances, or inf if already seen."""
        rows, cols = np.nonzero(visited[active[:, None], candidates] == 0)
        query_idx = active[rows]
        nodes = candidates[rows, cols]
        visited[query_idx, nodes] = cols + 1
        dedup_mask = visited[query_idx, nodes] == cols + 1
        diffs = self._vectors.take(nodes[dedup_mask], axis=0)
        diffs -= queries.take(query_idx[dedup_mask], axis=0)
        distances = np.full(candidates.shape, np.inf)
        distances[rows[dedup_mask], cols[dedup_mask]] = np.einsum(
            "ij,ij->i", diffs, diffs
        )
        return distances

    def _insert(self, batch: np.ndarray, level: int, beam: int) -> None:
        """Insert consecutive nodes into a layer, using brute-force search within the batch."""
        layer = self._layers[level]
        vectors = self._vectors[batch]
        entries = self._descend(vectors, level)
        nodes, distances = self._explore(
            vectors, entries * (entries < batch[0]), level, beam
        )
        batch_distances = _pairwise_squared_distances(vectors - vectors[0])
        batch_distances[np.triu_indices(len(batch))] = np.inf
        nodes = np.hstack([nodes, np.where(batch_distances < np.inf, batch, NO_NODE)])
        nearest = np.hstack([distances, batch_distances]).argsort(
            axis=1, kind="stable"
        )[:, :beam]
        selected = self._diverse(
            batch, np.take_along_axis(nodes, nearest, 1), self._degree
        )
        layer[batch, : selected.shape[1]] = selected
        self._link_back(layer, batch, selected)

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add the reverse of each new edge and prune any adjacency list that overflows."""
        width = layer.shape[1]
        edges_per_pass = self._degree // 2
        cols, rows = np.nonzero(selected.T != NO_NODE)
        order = np.argsort(selected[rows, cols], kind="stable")
        sources = batch[rows[order]]
        targets = selected[rows, cols][order]
        ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
        for first_rank in range(0, ranks.max(initial=0) + 1, edges_per_pass):
            in_pass = (ranks >= first_rank) & (ranks < first_rank + edges_per_pass)
            nodes, node_rows = np.unique(targets[in_pass], return_inverse=True)
            incoming = np.full((len(nodes), edges_per_pass), NO_NODE, np.int32)
            incoming[node_rows, ranks[in_pass] - first_rank] = sources[in_pass]
            edges = np.sort(np.hstack([layer[nodes], incoming]))[:, ::-1]
            layer[nodes] = edges[:, :width]
            overflow_rows = np.flatnonzero(edges[:, width] != NO_NODE)
            for start in range(0, len(overflow_rows), _WAVE_SIZE):
                to_prune = overflow_rows[start : start + _WAVE_SIZE]
                layer[nodes[to_prune]] = self._diverse(
                    nodes[to_prune], edges[to_prune], width
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` neighbours per node with the HNSW selection heuristic.

        Candidates are considered nearest first. A candidate is skipped if it is closer to an
        already selected neighbour than to the node.
        """
        diffs = self._vectors[candidates] - self._vectors[nodes][:, None]
        distances = np.einsum("ijk,ijk->ij", diffs, diffs)
        order = np.arange(len(nodes))[:, None], distances.argsort(axis=1, kind="stable")
        candidates = candidates[order]
        is_dominated = (
            _pairwise_squared_distances(diffs[order]) < distances[order][:, None, :]
        )
        keep_mask = candidates != NO_NODE
        for col in range(candidates.shape[1]):
            keep_mask[:, col + 1 :] &= ~(
                is_dominated[:, col, col + 1 :] & keep_mask[:, [col]]
            )
        selected_cols = np.argsort(~keep_mask, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(
            np.where(keep_mask, candidates, NO_NODE), selected_cols, 1
        )


def _pairwise_squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Compute squared distances between the rows of a matrix, or of each matrix in a stack."""
    dot_products = vectors @ vectors.swapaxes(-1, -2)
    squared_norms = np.diagonal(dot_products, axis1=-2, axis2=-1)
    return squared_norms[..., :, None] + squared_norms[..., None, :] - 2 * dot_products
