"""BK-trees of 64-bit fingerprints, stored as flat arrays (Burkhard and Keller, 1973).

A node has at most one child per Hamming distance, and that child's entire subtree lies at that
distance from the node. By the triangle inequality, a query at distance ``d`` from a node can only
have matches in the subtrees at distances ``d - radius`` through ``d + radius``.

Nodes are stored in level order, with siblings sorted by distance. Bit ``d - 1`` of a node's
``edges`` bitmask is set if it has a child at distance ``d``, so no pointers are stored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    flatten_values,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TREE_SCHEMA = "shard bigint, values array<bigint>, edges array<bigint>"
# Maximum number of (query, node) pairs expanded in one search step.
FRONTIER_PAIRS = 200_000
# Entry d masks the edge bits of children at distances up to and including d.
_LOW_BIT_MASKS = np.uint64([(1 << distance) - 1 for distance in range(65)])


class Forest(NamedTuple):
    """One BK-tree per shard, sorted by shard. ``offsets`` holds the index of each root."""

    shards: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, shards: np.ndarray, values: np.ndarray) -> "Forest":
        """Insert each shard's distinct values in input order. ``shards`` must be sorted ascending.

        Insertion is vectorized by level: the first value to reach an unused edge becomes its child.
        """
        offsets = run_offsets(shards)
        tree_ids = offsets_to_parent_indices(offsets)
        levels = [offsets[:-1]]
        edges = np.zeros(len(values), np.uint64)
        pending = np.delete(np.arange(len(values)), levels[0])
        parent_pos = tree_ids[pending].astype(np.int64)
        while len(pending):
            parent = levels[-1][parent_pos]
            distance = np.bitwise_count(values[pending] ^ values[parent])
            edge_key = parent_pos << 7 | distance
            _, first_idx, child_pos = np.unique(
                edge_key, return_index=True, return_inverse=True
            )
            np.add.at(
                edges,
                parent[first_idx],
                _LOW_BIT_MASKS[distance[first_idx] - 1] + np.uint64(1),
            )
            levels.append(pending[first_idx])
            pending = np.delete(pending, first_idx)
            parent_pos = np.delete(child_pos, first_idx)
        level_order = np.concatenate(levels)
        order = level_order[np.argsort(tree_ids[level_order], kind="stable")]
        return cls(shards[offsets[:-1]], values[order], edges[order], offsets)

    @classmethod
    def from_table(cls, trees: pa.Table | pa.RecordBatch) -> "Forest":
        """Deserialize a forest from ``TREE_SCHEMA`` rows."""
        trees = trees.sort_by("shard")
        values, edges = (
            flatten_values(trees[name]).view(np.uint64) for name in ("values", "edges")
        )
        sizes = pc.list_value_length(trees["values"]).to_numpy()
        return cls(trees["shard"].to_numpy(), values, edges, lengths_to_offsets(sizes))

    def to_table(self) -> pa.Table:
        """Serialize the forest to ``TREE_SCHEMA`` rows."""
        list_cols = [
            list_array(array.view(np.int64), self.offsets)
            for array in (self.values, self.edges)
        ]
        return pa.table([self.shards, *list_cols], ["shard", "values", "edges"])

    def search(
        self, shards: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) indices within ``radius``, from each query's shard."""
        first_child = (
            lengths_to_offsets(np.bitwise_count(self.edges))[:-1]
            + offsets_to_parent_indices(self.offsets)
            + 1
        )
        stack = [
            (np.arange(len(queries)), self.offsets[self.shards.searchsorted(shards)])
        ]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > FRONTIER_PAIRS:
                stack.append((query_idx[FRONTIER_PAIRS:], node_idx[FRONTIER_PAIRS:]))
                query_idx = query_idx[:FRONTIER_PAIRS]
                node_idx = node_idx[:FRONTIER_PAIRS]
            distance = np.bitwise_count(
                queries[query_idx] ^ self.values[node_idx]
            ).astype(np.int64)
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            edges = self.edges[node_idx]
            child_start, child_end = (
                np.bitwise_count(
                    edges & _LOW_BIT_MASKS.take(limit, mode="clip")
                ).astype(np.int64)
                for limit in (distance - radius - 1, distance + radius)
            )
            if (n_children := child_end - child_start).any():
                children = concat_ranges(
                    first_child[node_idx] + child_start, n_children
                )
                stack.append((query_idx.repeat(n_children), children))
