"""Per-task graph kernels: contract a block of edges, or run BFS on it from the task's roots.

A BFS task receives edges as ``src, dst`` rows and roots as rows with a null ``dst``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.operators.graph.blocks import Subgraph, label_components, index_endpoints
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]


def local_leaders(batches: Batches, block_edges: int) -> Batches:
    """Map each vertex to the lowest-priority vertex of its connected component in each block."""
    for edges in _rebatch(batches, block_edges):
        ids, src, dst = index_endpoints(edges)
        priority = np.empty(len(ids), np.int64)
        priority[src], priority[dst] = edges["src_priority"], edges["dst_priority"]
        by_priority = np.argsort(priority, kind="stable")
        rank = np.argsort(by_priority)
        leader = by_priority[label_components(rank[src], rank[dst], len(ids))[rank]]
        yield pa.record_batch(
            {"node": ids, "priority": priority[leader], "leader": ids.take(leader)}
        )


def _rebatch(batches: Batches, size: int) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= size:
            yield pending.slice(0, size)
            pending = pending.slice(size)
    if pending:
        yield pending


def path_counts(batches: Batches) -> Batches:
    """Yield ``root, node, depth, n_paths, parents`` for every vertex reachable from each root."""
    _, ids, graph, roots = _read_search_task(batches)
    for searches in graph.search(roots):
        depth = np.zeros(len(searches.node), np.int32)
        for distance, level in enumerate(searches.levels, start=1):
            depth[level.child] = distance
        parent, child, _ = map(np.concatenate, zip(*searches.levels))
        order = np.lexsort((searches.node[parent], child))
        offsets = np.searchsorted(child[order], np.arange(len(depth) + 1))
        parents = ids.take(searches.node[parent[order]])
        yield pa.record_batch(
            {
                "root": ids.take(searches.root),
                "node": ids.take(searches.node),
                "depth": depth,
                "n_paths": searches.n_paths,
                "parents": pa.ListArray.from_arrays(offsets, parents),
            }
        )


def root_credits(batches: Batches) -> Batches:
    """Yield ``root, src, dst, credit`` for every edge on a shortest path from a root."""
    edges, ids, graph, roots = _read_search_task(batches)
    for searches in graph.search(roots):
        for level, credit in searches.credits():
            root = ids.take(searches.root[level.child])
            edges_with_root = edges.take(level.edge).add_column(0, "root", root)
            yield edges_with_root.append_column("credit", pa.array(credit))


def summed_credits(batches: Batches) -> Batches:
    """Yield ``src, dst, credit`` with each edge's credit summed over the task's roots."""
    edges, _, graph, roots = _read_search_task(batches)
    yield edges.append_column("credit", pa.array(graph.total_credits(roots)))


def far_end_moments(batches: Batches) -> Batches:
    """Yield ``src, dst`` with the sum and sum of squares of far-endpoint credits over all roots."""
    edges, _, graph, roots = _read_search_task(batches)
    sums, squares = np.zeros((2, len(edges)))
    for searches in graph.search(roots):
        for level, credit in searches.credits(toward_far_end=True):
            np.add.at(sums, level.edge, credit)
            np.add.at(squares, level.edge, credit**2)
    yield edges.append_column("credit", pa.array(sums)).append_column(
        "square", pa.array(squares)
    )


def _read_search_task(
    batches: Batches,
) -> tuple[pa.RecordBatch, pa.Array, Subgraph, np.ndarray]:
    rows = pa.Table.from_batches(batches).select(["src", "dst"])
    edges = rows.drop_null().combine_chunks()
    ids, src, dst = index_endpoints(edges)
    roots = pc.index_in(rows.filter(rows["dst"].is_null())["src"], ids).to_numpy()
    return edges.to_batches()[0], ids, Subgraph(src, dst, len(ids)), np.sort(roots)
