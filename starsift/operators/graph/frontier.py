"""Breadth-first search using iterative joins, for components too large for a single task.

A search materializes up to one row per (root, edge) pair, so roots are processed in batches. Only
each batch's result is retained, and sums are accumulated across batches.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph.blocks import path_weights
from starsift.operators.graph.edges import to_directed_edges
from starsift.plans.checkpoints import (
    drop_materialized,
    materialize,
    row_count,
    materialize_with_cleanup,
)
from starsift.plans.joins import expand, lookup
from starsift.plans.ordering import number_rows

CELL_KEY = ["root", "node"]
WAVE_ROWS = 2_000_000_000


def path_counts(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``root, node, depth, n_paths, parents`` for every vertex reachable from each root."""
    return _search_in_batches(_compute_path_counts, edges, roots)


def root_credits(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``root, src, dst, credit`` for every edge on a shortest path from a root."""
    return _search_in_batches(_compute_root_credits, edges, roots)


def summed_credits(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``src, dst, credit`` with credits summed over all roots."""
    return _compute_credit_moments(edges, roots, toward_far_end=False).drop("square")


def far_end_moments(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``src, dst, credit, square``: the sum and sum of squares of the far-end credits."""
    return _compute_credit_moments(edges, roots, toward_far_end=True)


def block_scores(blocks: DataFrame) -> DataFrame:
    """Return ``edge_no, score``: the full-graph betweenness of the edges in materialized blocks.

    Shared vertices are duplicated per ``block``, which confines each search to its own block. Each
    path is weighted by the product of its endpoint weights (see ``bridges``).
    """
    unpivot_expr = "stack(2, src, src_weight, dst, dst_weight) AS (member, weight)"
    members = blocks.selectExpr("block", unpivot_expr).distinct()
    vertex_copies = materialize(
        members.withColumn("node", F.monotonically_increasing_id())
    )
    remapped = blocks
    for endpoint in ("src", "dst"):
        id_mapping = vertex_copies.select("block", "member", "node").toDF(
            "block", endpoint, f"{endpoint}_copy"
        )
        remapped = lookup(remapped, id_mapping, ["block", endpoint], keys_like=blocks)
    ordered_endpoints = (
        "least(src_copy, dst_copy) AS src",
        "greatest(src_copy, dst_copy) AS dst",
    )
    remapped = materialize(remapped.selectExpr("edge_no", *ordered_endpoints))
    weights = vertex_copies.select("node", F.col("weight").cast("double"))
    credits = _compute_credit_moments(
        remapped, vertex_copies.select("node"), toward_far_end=False, weights=weights
    )
    return remapped.join(credits, ["src", "dst"]).selectExpr(
        "edge_no", "credit / 2 AS score"
    )


def _compute_path_counts(edges: DataFrame, roots: DataFrame) -> DataFrame:
    empty_parents = F.slice(F.array("node"), 1, 0).alias("parents")
    levels = [
        _initial_frontier(roots).select(
            *CELL_KEY, F.lit(0).alias("depth"), "n_paths", empty_parents
        )
    ]
    for depth, (level_edges, _) in enumerate(_iter_bfs_levels(edges, roots), start=1):
        levels.append(
            level_edges.groupBy(*CELL_KEY).agg(
                F.lit(depth).alias("depth"),
                F.sum("parent_paths").alias("n_paths"),
                F.sort_array(F.collect_list("parent")).alias("parents"),
            )
        )
    return reduce(DataFrame.union, levels)


def _compute_root_credits(
    edges: DataFrame,
    roots: DataFrame,
    toward_far_end: bool = False,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Compute per-root edge credits by propagating them backward from the deepest BFS level."""
    level_credits = []
    child_credits = _initial_frontier(roots).limit(0).toDF(*CELL_KEY, "received")
    for depth, (level_edges, cells) in reversed(
        list(enumerate(_iter_bfs_levels(edges, roots), start=1))
    ):
        target_weight, edge_weight = path_weights(depth, toward_far_end)
        node_credit = target_weight * F.col("n_pairs") + F.coalesce(
            "received", F.lit(0)
        )
        targets = _with_pair_counts(cells, weights).join(
            child_credits, CELL_KEY, "left"
        )
        credit_per_path = materialize(
            targets.select(*CELL_KEY, (node_credit / F.col("n_paths")).alias("due"))
        )
        flows = materialize(
            lookup(level_edges, credit_per_path, CELL_KEY).select(
                *CELL_KEY,
                "parent",
                (F.col("parent_paths") * F.col("due")).alias("flow"),
            )
        )
        child_credits = (
            flows.groupBy("root", "parent")
            .agg(F.sum("flow"))
            .toDF(*CELL_KEY, "received")
        )
        level_credits.append(
            flows.select(
                "root",
                F.least("parent", "node").alias("src"),
                F.greatest("parent", "node").alias("dst"),
                (F.col("flow") * edge_weight).alias("credit"),
            )
        )
    return reduce(DataFrame.union, level_credits)


def _with_pair_counts(cells: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Add ``n_pairs``, the number of vertex pairs that each ``root, node`` row represents."""
    if weights is None:
        return cells.withColumn("n_pairs", F.lit(1))
    weighted = cells
    for join_key in CELL_KEY:
        weighted = lookup(
            weighted,
            weights.toDF(join_key, f"{join_key}_weight"),
            join_key,
            keys_like=cells,
        )
    return weighted.selectExpr(*cells.columns, "root_weight * node_weight AS n_pairs")


def _iter_root_batches(edges: DataFrame, roots: DataFrame) -> Iterator[DataFrame]:
    numbered_roots = number_rows(roots, ["node"])
    batch_size = max(WAVE_ROWS // row_count(edges), 1)
    for start in range(0, row_count(numbered_roots), batch_size):
        yield numbered_roots.filter(
            F.col("row_no").between(start, start + batch_size - 1)
        ).select("node")


def _search_in_batches(
    search_func: Callable, edges: DataFrame, roots: DataFrame
) -> DataFrame:
    searches = (
        partial(search_func, edges, batch) for batch in _iter_root_batches(edges, roots)
    )
    return reduce(
        DataFrame.union,
        [materialize_with_cleanup(edges.sparkSession, s) for s in searches],
    )


def _compute_credit_moments(
    edges: DataFrame,
    roots: DataFrame,
    toward_far_end: bool,
    weights: DataFrame | None = None,
) -> DataFrame:
    def accumulate(totals: DataFrame | None, batch: DataFrame) -> DataFrame:
        credits = _compute_root_credits(edges, batch, toward_far_end, weights).drop(
            "root"
        )
        moments = credits.withColumn("square", F.pow("credit", 2))
        grouped = (moments if totals is None else moments.union(totals)).groupBy(
            "src", "dst"
        )
        return grouped.sum("credit", "square").toDF(*moments.columns)

    totals = None
    for batch in _iter_root_batches(edges, roots):
        prev_totals, totals = totals, materialize_with_cleanup(
            edges.sparkSession, partial(accumulate, totals, batch)
        )
        drop_materialized(prev_totals)
    return totals


def _initial_frontier(roots: DataFrame) -> DataFrame:
    return roots.select(
        F.col("node").alias("root"), "node", F.lit(1.0).alias("n_paths")
    )


def _iter_bfs_levels(
    edges: DataFrame, roots: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, for each depth, the edges to newly visited vertices and those vertices' path counts."""
    directed_edges = to_directed_edges(edges).toDF("parent", "node")
    prev_frontier = frontier = materialize(_initial_frontier(roots))
    while True:
        candidates = expand(
            directed_edges, frontier.toDF("root", "parent", "parent_paths"), "parent"
        )
        # Edges are undirected, so any visited neighbour must be in one of the last two levels.
        visited = frontier.union(prev_frontier).select(*CELL_KEY)
        level_edges = materialize(candidates.join(visited, CELL_KEY, "left_anti"))
        if not row_count(level_edges):
            return
        next_frontier = materialize(
            level_edges.groupBy(*CELL_KEY).agg(F.sum("parent_paths").alias("n_paths"))
        )
        yield level_edges, next_frontier
        prev_frontier, frontier = frontier, next_frontier
