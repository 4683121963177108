"""Bridges, cut vertices (articulation points) and biconnected blocks.

Two edges are in the same block if they lie on a common cycle, so a bridge forms its own block. Every
vertex of a component reaches a block through exactly one of the block's vertices. That vertex's
*weight* is the number of vertices that reach the block through it.

Small components are batched into tasks. Large ones are decomposed with joins over a spanning tree
(Tarjan and Vishkin, 1985), so neither their size nor their path length is limited by a single task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.graph.articulation import split_group
from starsift.operators.graph.components import connected_components
from starsift.operators.graph.tours import root_forest, spanning_forest, subtree_min_max
from starsift.plans.checkpoints import (
    materialize,
    read_in_session,
    row_count,
    materialize_with_cleanup,
)
from starsift.plans.joins import lookup, lookup_endpoints, create_loop_session
from starsift.plans.tasks import task_count

MAX_TASK_EDGES = 200_000
GROUP_EDGES = 20_000
_BLOCK_COLUMNS_SCHEMA = (
    "block bigint, part bigint, src_weight bigint, dst_weight bigint"
)


def biconnected_blocks(edges: DataFrame) -> DataFrame:
    """Label each edge with its block, identified by its smallest edge, and size ``block_edges``.

    ``pairs_separated`` counts the vertex pairs disconnected by removing the edge. ``src_is_cut``
    and ``dst_is_cut`` indicate whether each endpoint is a cut vertex.
    """
    edges = materialize(edges)
    labels = connected_components(edges).toDF("src", "component")
    labelled_edges = assign_edge_ids(lookup(edges.select("src", "dst"), labels, "src"))
    edge_blocks = materialize(assign_blocks(labelled_edges, "component"))
    block_stats = edge_blocks.groupBy("block").agg(
        F.min(F.struct("src", "dst")).alias("first"), F.count("*").alias("block_edges")
    )
    pairs_separated = F.when(
        F.col("block_edges") == 1, F.col("src_weight") * F.col("dst_weight")
    )
    return lookup(edge_blocks, materialize(block_stats), "block").select(
        "src",
        "dst",
        F.col("first.src").alias("block_src"),
        F.col("first.dst").alias("block_dst"),
        "block_edges",
        pairs_separated.otherwise(0).alias("pairs_separated"),
        (F.col("src_weight") > 1).alias("src_is_cut"),
        (F.col("dst_weight") > 1).alias("dst_is_cut"),
    )


def assign_edge_ids(edges: DataFrame) -> DataFrame:
    """Add a unique ``edge_no`` to each edge and materialize the result."""
    return materialize(edges.withColumn("edge_no", F.monotonically_increasing_id()))


def assign_blocks(edges: DataFrame, scope: str) -> DataFrame:
    """Add ``block, part, src_weight, dst_weight`` to ``edge_no, src, dst`` rows.

    Each block and connected component (``part``) is identified by the ``edge_no`` of one of its
    edges. Weights sum ``src_mass`` and ``dst_mass`` if present, and otherwise count vertices. Each
    value of ``scope`` may be processed independently, so blocks are correct if no cycle spans
    multiple scopes, and components and weights are correct if no path does.
    """
    edges = materialize(edges)
    spark = edges.sparkSession
    n_edges = row_count(edges)
    columns = [*edges.columns, *StructType.fromDDL(_BLOCK_COLUMNS_SCHEMA).names]
    if "src_mass" not in edges.columns:
        edges = edges.selectExpr("*", "1L AS src_mass", "1L AS dst_mass")
    sizes = edges.groupBy(scope).count()
    oversized = sizes.filter(F.col("count") > MAX_TASK_EDGES)
    if n_edges <= MAX_TASK_EDGES or not row_count(oversized := materialize(oversized)):
        return _assign_blocks_in_tasks(edges, scope, n_edges).select(*columns)
    join_oversized = partial(lookup, edges, oversized, scope)
    join_results = materialize_with_cleanup(
        spark, lambda: _assign_blocks_by_joins(join_oversized("left_semi"))
    )
    join_results = read_in_session(spark, join_results)
    task_results = _assign_blocks_in_tasks(
        join_oversized("left_anti"), scope, n_edges - row_count(join_results)
    )
    return task_results.unionByName(join_results).select(*columns)


def _assign_blocks_in_tasks(edges: DataFrame, scope: str, n_edges: int) -> DataFrame:
    group_id = F.pmod(F.xxhash64(scope), F.lit(n_edges // GROUP_EDGES + 1))
    bucketed = edges.withColumn("_group", group_id)
    schema = StructType(
        [*bucketed.schema, *StructType.fromDDL(_BLOCK_COLUMNS_SCHEMA)]
    ).toNullable()
    return (
        bucketed.repartition(
            task_count(edges.sparkSession, n_edges, GROUP_EDGES), "_group"
        )
        .groupBy("_group")
        .applyInArrow(split_group, schema)
        .drop("_group")
    )


def _assign_blocks_by_joins(edges: DataFrame) -> DataFrame:
    """Assign blocks with distributed joins over a rooted spanning forest.

    Each vertex represents the tree edge to its parent. An edge belongs to the block of whichever
    endpoint comes later in preorder.
    """
    edges = read_in_session(create_loop_session(edges.sparkSession), materialize(edges))
    tree = materialize_with_cleanup(
        edges.sparkSession, lambda: root_forest(spanning_forest(edges))
    )
    tree = materialize(
        connected_components(_same_cycle_pairs(edges, tree), tree, "label")
    )

    parent_labels = tree.select("node", "label").toDF("parent", "parent_label")
    block_heads = lookup(tree.dropna(), parent_labels, "parent").filter(
        "label != parent_label"
    )
    masses = tree.select("node", "mass").union(block_heads.select("parent", "below"))
    weighted_tree = materialize(
        tree.join(masses.groupBy("node").agg(F.sum("mass").alias("own")), "node")
    )
    components = tree.groupBy("root").agg(
        F.min("edge_no").alias("part"), F.sum("mass").alias("total")
    )
    blocks = weighted_tree.groupBy("root", "label").agg(
        F.min("edge_no").alias("block"), F.sum("own").alias("inside")
    )
    blocks = materialize(lookup(materialize(blocks), materialize(components), "root"))

    def endpoint_weight(endpoint: str) -> Column:
        has_block_label = F.col(f"{endpoint}_label") == F.col("label")
        outside_mass = F.col("total") - F.col("inside")
        return (
            F.when(has_block_label, F.col(f"{endpoint}_own"))
            .otherwise(outside_mass)
            .alias(f"{endpoint}_weight")
        )

    endpoints = edges.select("edge_no", "src", "dst")
    labelled_edges = lookup_endpoints(
        endpoints, weighted_tree.select("node", "enter", "label", "own")
    )
    labelled_edges = labelled_edges.withColumn(
        "label", F.expr("if(src_enter > dst_enter, src_label, dst_label)")
    )
    edge_blocks = lookup(materialize(labelled_edges), blocks, "label")
    edge_blocks = edge_blocks.select(
        "edge_no", "block", "part", endpoint_weight("src"), endpoint_weight("dst")
    )
    return edges.join(edge_blocks, "edge_no")


def _same_cycle_pairs(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Return enough ``src, dst`` vertex pairs whose tree edges share a cycle to connect each block.

    The pairs are the endpoints of each cross edge between disjoint subtrees, plus each child and
    its parent where an edge from the child's subtree leaves the parent's subtree.
    """
    intervals = tree.select("node", "root", "enter", "leave")
    edge_intervals = materialize(
        lookup_endpoints(edges.select("src", "dst"), intervals)
    )
    cross_edges = edge_intervals.filter(
        "src_leave < dst_enter OR dst_leave < src_enter"
    )
    neighbours = edge_intervals.selectExpr(
        "src_root AS root",
        "stack(2, src_enter, dst_enter, dst_enter, src_enter) AS (enter, value)",
    )
    children = tree.select("node", "parent").dropna()
    child_bounds = children.join(subtree_min_max(tree, neighbours), "node")
    parent_intervals = intervals.withColumnRenamed("node", "parent")
    joined = lookup(child_bounds, parent_intervals, "parent", keys_like=children)
    same_block_children = joined.filter("low < enter OR high > leave")
    return cross_edges.select("src", "dst").union(
        same_block_children.select("node", "parent")
    )
