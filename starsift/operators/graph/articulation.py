"""In-task decomposition of a bounded edge set into biconnected blocks (Hopcroft and Tarjan, 1973)."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.operators.graph.blocks import index_endpoints
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class BlockDecomposition(NamedTuple):
    """Per-edge labels: a representative vertex of its block and of its connected component.

    ``weights`` has one row per endpoint, holding the total mass of the vertices that reach the
    edge's block through that endpoint.
    """

    block: np.ndarray
    part: np.ndarray
    weights: np.ndarray


def split_group(edges: pa.Table) -> pa.Table:
    """Apply ``decompose_into_blocks`` to one group of rows from ``bridges.assign_blocks``."""
    ids, src, dst = index_endpoints(edges)
    mass = np.zeros(len(ids), np.int64)
    edge_ids = edges["edge_no"].to_numpy()
    mass[src], mass[dst] = edges["src_mass"], edges["dst_mass"]
    block, component, weights = decompose_into_blocks(src, dst, mass)

    def relabel_by_min_edge(labels: np.ndarray) -> np.ndarray:
        min_edge_id = np.full(len(ids), edge_ids.max())
        np.minimum.at(min_edge_id, labels, edge_ids)
        return min_edge_id[labels]

    columns = [
        *edges.columns,
        relabel_by_min_edge(block),
        relabel_by_min_edge(component),
        *weights,
    ]
    return pa.table(
        columns, [*edges.column_names, "block", "part", "src_weight", "dst_weight"]
    )


def decompose_into_blocks(
    src: np.ndarray, dst: np.ndarray, mass: np.ndarray
) -> BlockDecomposition:
    """Find the biconnected blocks of a graph whose vertices are the indices of ``mass``.

    In the DFS tree, a vertex starts a new block if no back edge from its subtree reaches above its
    parent.
    """
    endpoints = np.stack([src, dst])
    vertices = np.arange(len(mass))
    order, parent = _depth_first_search(endpoints, len(mass))
    preorder = np.argsort(order)
    lowpoint = preorder.copy()
    np.minimum.at(lowpoint, endpoints, preorder[endpoints[::-1]])
    lowpoint = lowpoint.tolist()
    subtree_mass = mass.tolist()
    for node in reversed(order):
        if (parent_node := parent[node]) != node:
            lowpoint[parent_node] = min(lowpoint[parent_node], lowpoint[node])
            subtree_mass[parent_node] += subtree_mass[node]

    parent = np.array(parent)
    subtree_mass = np.array(subtree_mass)
    starts_block = lowpoint >= preorder[parent]
    block_head = _find_roots(np.where(starts_block, vertices, parent))
    root = _find_roots(parent)
    starts_child_block = starts_block & (parent != vertices)
    attached_mass = mass.copy()
    np.add.at(
        attached_mass, parent[starts_child_block], subtree_mass[starts_child_block]
    )
    block = block_head[np.where(preorder[src] > preorder[dst], src, dst)]
    outside_mass = subtree_mass[root[block]] - subtree_mass[block]
    return BlockDecomposition(
        block,
        root[src],
        np.where(
            block_head[endpoints] == block, attached_mass[endpoints], outside_mass
        ),
    )


def _depth_first_search(
    endpoints: np.ndarray, n_vertices: int
) -> tuple[list[int], list[int]]:
    """Return the vertices in DFS preorder and each vertex's parent. A root is its own parent."""
    tail_order = np.argsort(endpoints, axis=None)
    offsets = (
        endpoints.ravel()[tail_order].searchsorted(np.arange(n_vertices + 1)).tolist()
    )
    neighbours = endpoints[::-1].ravel()[tail_order].tolist()
    order, parent = [], [-1] * n_vertices
    stack = [(node, node) for node in range(n_vertices)]
    while stack:
        node, parent_node = stack.pop()
        if parent[node] < 0:
            parent[node] = parent_node
            order.append(node)
            stack += zip(neighbours[offsets[node] : offsets[node + 1]], repeat(node))
    return order, parent


def _find_roots(parent: np.ndarray) -> np.ndarray:
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return parent
