"""Vectorised graph routines for the bounded edge set processed by a single Spark task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Searches from multiple roots are batched, up to about this many (root, edge) pairs per batch.
MAX_WORK_PER_BATCH = 500_000


def index_endpoints(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct vertex ids, and ``src`` and ``dst`` as indices into them."""
    ids = pc.unique(pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)).sort()
    src, dst = (
        pc.index_in(edges[column], ids).to_numpy().astype(np.int64)
        for column in ("src", "dst")
    )
    return ids, src, dst


def label_components(src: np.ndarray, dst: np.ndarray, n_vertices: int) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component."""
    label = np.arange(n_vertices)
    while (unmerged := label[src] != label[dst]).any():
        a, b = label[src[unmerged]], label[dst[unmerged]]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
    return label


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class BfsLevel(NamedTuple):
    """The edges traversed at one BFS depth, from ``parent`` to ``child`` entries of a result."""

    parent: np.ndarray
    child: np.ndarray
    edge: np.ndarray


class BfsResult(NamedTuple):
    """A completed batch of breadth-first searches, with one entry per (root, reachable vertex)."""

    root: np.ndarray
    node: np.ndarray
    n_paths: np.ndarray
    levels: list[BfsLevel]

    def credits(
        self, toward_far_end: bool = False, weight: np.ndarray | None = None
    ) -> Iterator[tuple[BfsLevel, np.ndarray]]:
        """Yield each level, deepest first, with its back-propagated edge credits (Brandes, 2001).

        Given a per-vertex ``weight``, each path is weighted by the product of its endpoint weights.
        """
        dependency = np.zeros(len(self.node))
        for depth, level in reversed(list(enumerate(self.levels, start=1))):
            target_weight, edge_weight = path_weights(depth, toward_far_end)
            if weight is not None:
                target_weight *= (
                    weight[self.root[level.child]] * weight[self.node[level.child]]
                )
            path_fraction = self.n_paths[level.parent] / self.n_paths[level.child]
            flow = path_fraction * (target_weight + dependency[level.child])
            np.add.at(dependency, level.parent, flow)
            yield level, flow * edge_weight


def path_weights(depth: int, toward_far_end: bool) -> tuple[float, float]:
    """Return the weights of a target vertex and of an edge at ``depth`` steps from the root.

    With ``toward_far_end``, credit is scaled linearly: edge ``i`` of an ``n``-edge path gets
    ``(i - 1) / (n - 1)`` instead of 1. The two directions of a path then sum to 1, and single-edge
    paths are excluded.
    """
    return (1 / max(depth - 1, 1), depth - 1.0) if toward_far_end else (1.0, 1.0)


class Subgraph:
    """A small in-memory graph, usually of many components, with vertices ``[0, n_vertices)``."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, n_vertices: int):
        self.n_edges = len(src)
        self.piece = label_components(src, dst, n_vertices)
        self._piece_edges = np.bincount(self.piece[src], minlength=n_vertices)
        self._piece_size = np.bincount(self.piece, minlength=n_vertices)
        self._piece_start = np.cumsum(self._piece_size) - self._piece_size
        self._by_piece = np.argsort(self.piece, kind="stable")
        self._position = np.argsort(self._by_piece)

        tail = np.concatenate([src, dst])
        head = np.concatenate([dst, src])
        tail_order = np.argsort(tail, kind="stable")
        self.degree = np.bincount(tail, minlength=n_vertices)
        self._first_arc = np.cumsum(self.degree) - self.degree
        self._arc_edge = np.tile(np.arange(self.n_edges), 2)[tail_order]
        self._arc_stride = (self._position[head] - self._position[tail])[tail_order]

    def search(self, roots: np.ndarray) -> Iterator[BfsResult]:
        """Run BFS from all roots, in batches to bound memory usage."""
        batch_ids = (
            np.cumsum(self._piece_edges[self.piece[roots]]) // MAX_WORK_PER_BATCH
        )
        for batch_roots in np.split(roots, np.flatnonzero(np.diff(batch_ids)) + 1):
            yield self._search_together(batch_roots)

    def total_credits(
        self, roots: np.ndarray, weight: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each edge's credit summed over ``roots``."""
        totals = np.zeros(self.n_edges)
        for result in self.search(roots):
            for level, credit in result.credits(weight=weight):
                np.add.at(totals, level.edge, credit)
        return totals

    def _search_together(self, roots: np.ndarray) -> BfsResult:
        sizes = self._piece_size[self.piece[roots]]
        root = np.repeat(roots, sizes)
        node = self._by_piece[
            _concat_ranges(self._piece_start[self.piece[roots]], sizes)
        ]
        n_paths = (root == node).astype(float)
        frontier, levels = np.flatnonzero(n_paths), []
        last_writer = np.empty(len(node), np.int64)
        while True:
            fan_out = self.degree[node[frontier]]
            arc = _concat_ranges(self._first_arc[node[frontier]], fan_out)
            parent = np.repeat(frontier, fan_out)
            child = parent + self._arc_stride[arc]
            unvisited = np.flatnonzero(n_paths[child] == 0)
            if not len(unvisited):
                return BfsResult(root, node, n_paths, levels)
            level = BfsLevel(
                parent[unvisited], child[unvisited], self._arc_edge[arc[unvisited]]
            )
            np.add.at(n_paths, level.child, n_paths[level.parent])
            levels.append(level)
            last_writer[level.child] = unvisited
            frontier = level.child[last_writer[level.child] == unvisited]
