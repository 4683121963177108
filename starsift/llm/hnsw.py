"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes are numbered in random order and each layer holds a prefix of
the nodes in the layer below, so a layer is a plain neighbour matrix and node 0 is the entry point.
Searches are vectorized across queries, and insert batches are small relative to the graph.
"""

from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import offsets_to_parent_indices, run_offsets
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

NO_NODE = -1
_BATCH_CELLS = 1 << 14
_EXPANDED_PER_STEP = 4
_INSERTS_PER_STEP = 6


class Graph(NamedTuple):
    """An HNSW graph: node vectors and one neighbour matrix per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Index distinct, shuffled vectors. Each layer has ``1 / degree`` of the nodes below it."""
        graph = cls(
            vectors,
            [
                np.full(s, NO_NODE, np.int32)
                for s in _layer_shapes(len(vectors), degree)
            ],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            end = min(
                n_inserted + min(n_inserted // 4 + 1, graph._batch_size), len(vectors)
            )
            graph._insert(np.arange(n_inserted, end), degree, beam)
            n_inserted = end
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> "Graph":
        """Reconstruct a graph from its vectors and the output of ``flat_neighbours``."""
        shapes = _layer_shapes(len(vectors), degree)
        parts = np.split(
            neighbours, np.cumsum([rows * width for rows, width in shapes])[:-1]
        )
        return cls(vectors, [part.reshape(shape) for part, shape in zip(parts, shapes)])

    def flat_neighbours(self) -> np.ndarray:
        """Flatten all layers in row-major order, keeping the ``NO_NODE`` padding."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Find ``beam`` approximate nearest neighbours per query, unordered, ``NO_NODE``-padded."""
        # Pruning can leave a node with no incoming edges, so add a ring to keep all nodes reachable.
        ring = np.roll(np.arange(len(self.vectors), dtype=np.int32), -1)
        base_layer = np.where(self.layers[0] == ring[:, None], NO_NODE, self.layers[0])
        base_layer = np.column_stack([base_layer, ring])
        results = []
        for start in range(0, len(queries), self._batch_size):
            batch = queries[start : start + self._batch_size]
            entry_points = np.zeros(len(batch), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points = self._explore(layer, batch, entry_points, 1)[:, 0]
            results.append(self._explore(base_layer, batch, entry_points, beam))
        return np.concatenate(results)

    @property
    def _batch_size(self) -> int:
        return _BATCH_CELLS // max(self.vectors.shape[1], 64) + 1

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros(len(nodes), np.int32)
        for layer in self.layers[::-1]:
            layer_nodes = nodes[nodes < len(layer)]
            candidates = self._explore(
                layer,
                self.vectors[nodes],
                entry_points,
                beam if len(layer_nodes) else 1,
            )
            neighbours = self._select(nodes, candidates, degree)
            entry_points = neighbours[:, 0]
            if len(layer_nodes):
                layer[layer_nodes, : neighbours.shape[1]] = neighbours[
                    : len(layer_nodes)
                ]
                self._link_back(layer, layer_nodes, neighbours[: len(layer_nodes)])

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run best-first search on a layer until each query has expanded its top ``beam`` nodes."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        costs = np.full(nodes.shape, np.inf)
        is_open = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        frontier = [entry_points[:, None]]
        while len(active):
            for neighbours in frontier:
                neighbours[visited[active[:, None], neighbours]] = NO_NODE
                visited[active[:, None], neighbours] = True
            candidates = np.hstack(frontier)
            is_new = candidates != NO_NODE
            new_costs = np.full(candidates.shape, np.inf)
            query_vectors = queries[active].repeat(is_new.sum(axis=1), axis=0)
            scores = np.einsum(
                "ij,ij->i", self.vectors.take(candidates[is_new], axis=0), query_vectors
            )
            new_costs[is_new] = np.nan_to_num(-scores)

            top_idx = np.argpartition(np.hstack([costs[active], new_costs]), beam - 1)[
                :, :beam
            ]
            for state, new in (
                (nodes, candidates),
                (costs, new_costs),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_idx, axis=1
                )

            active = active[is_open[active].any(axis=1)]
            open_costs = np.where(is_open[active], costs[active], np.inf)
            frontier = []
            for _ in range(min(_EXPANDED_PER_STEP, beam)):
                best_idx = open_costs.argmin(axis=1)
                can_expand = is_open[active, best_idx, None]
                frontier.append(
                    np.where(can_expand, layer[nodes[active, best_idx]], NO_NODE)
                )
                (
                    is_open[active, best_idx],
                    open_costs[np.arange(len(active)), best_idx],
                ) = (False, np.inf)
        return nodes

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select up to ``degree`` neighbours per node, nearest first, with the HNSW heuristic.

        A candidate that is closer to an already selected neighbour than to the node is pruned, and
        is only used to fill remaining slots.
        """
        scores = np.einsum("icj,ij->ic", self.vectors[candidates], self.vectors[nodes])
        scores = np.where(candidates == NO_NODE, -np.inf, np.nan_to_num(scores))
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, scores)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :degree], axis=1
        )

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to ``nodes``, pruning any neighbour list that overflows."""
        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        sources = nodes[rows[order]]
        targets = neighbours[rows, columns][order]
        offsets = run_offsets(targets)
        step, slot = np.divmod(
            np.arange(len(targets)) - offsets[offsets_to_parent_indices(offsets)],
            _INSERTS_PER_STEP,
        )
        max_degree = layer.shape[1]
        for step_mask in (step == i for i in range(step.max() + 1)):
            unique_targets, target_idx = np.unique(
                targets[step_mask], return_inverse=True
            )
            new_neighbours = np.full(
                (len(unique_targets), _INSERTS_PER_STEP), NO_NODE, np.int32
            )
            new_neighbours[target_idx, slot[step_mask]] = sources[step_mask]
            merged = np.sort(np.hstack([layer[unique_targets], new_neighbours]))[
                :, ::-1
            ]
            layer[unique_targets] = merged[:, :max_degree]
            overflow_idx = np.flatnonzero(merged[:, max_degree] != NO_NODE)
            for start in range(0, len(overflow_idx), self._batch_size):
                batch = overflow_idx[start : start + self._batch_size]
                layer[unique_targets[batch]] = self._select(
                    unique_targets[batch], merged[batch], max_degree
                )


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] // degree > 1:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes
