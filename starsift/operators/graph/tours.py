"""Rooted spanning trees built with joins in a logarithmic number of rounds, regardless of depth.

An Euler tour of a tree traverses every edge twice. Each arc's successor can be computed locally,
so the tour is a linked list that can be ranked by pointer doubling. Each subtree then maps to a
contiguous range of tour positions (Tarjan and Vishkin, 1985).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph.components import connected_components
from starsift.plans.checkpoints import (
    drop_materialized,
    materialize,
    measure,
    row_count,
)
from starsift.plans.joins import lookup, lookup_endpoints
from starsift.plans.ordering import number_rows

# Range queries use a hierarchy of position buckets (cells) with a fan-out of 2**CELL_BITS.
CELL_BITS = 5


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Select the ``edge_no, src, dst`` rows that form a spanning forest (Boruvka, 1926)."""
    cross_edges = materialize(edges.select("edge_no", "src", "dst"))
    selected = [edges.limit(0)]
    min_edge = F.min(F.struct(F.xxhash64("edge_no"), *cross_edges.columns)).alias(
        "edge"
    )
    while row_count(cross_edges):
        incident_edges = cross_edges.withColumn(
            "node", F.explode(F.array("src", "dst"))
        )
        min_edges = (
            incident_edges.groupBy("node")
            .agg(min_edge)
            .select("edge.edge_no", "edge.src", "edge.dst")
        )
        selected.append(materialize(min_edges.distinct()))
        contracted = lookup_endpoints(cross_edges, connected_components(selected[-1]))
        contracted = contracted.select(
            "edge_no", "src_component", "dst_component"
        ).toDF(*cross_edges.columns)
        cross_edges = materialize(contracted.filter(F.col("src") != F.col("dst")))
    edge_ids = reduce(
        DataFrame.union, [min_edges.select("edge_no") for min_edges in selected]
    )
    return edges.join(edge_ids, "edge_no", "left_semi")


def root_forest(forest: DataFrame) -> DataFrame:
    """Return ``node, root, parent, edge_no, enter, leave, mass, below`` for each forest vertex.

    ``forest`` has columns ``edge_no, src, dst, src_mass, dst_mass``. Each tree is rooted at its
    smallest vertex, whose ``parent`` and ``edge_no`` are null. ``below`` is the total mass of a
    vertex's subtree, which consists of the vertices in the same tree whose ``enter`` lies between
    that vertex's ``enter`` and ``leave``, inclusive.
    """
    forest = materialize(forest)
    both_directions = (
        "stack(2, src, dst, src_mass, dst, src, dst_mass) AS (node, parent, mass)"
    )
    arcs = number_rows(
        forest.selectExpr("edge_no", both_directions), ["node", "parent"], "arc"
    )
    arc_ranges = arcs.groupBy("node", "mass").agg(
        F.min("arc").alias("first"), F.max("arc").alias("last")
    )
    arc_ranges = materialize(connected_components(forest, arc_ranges, "root"))
    arcs = lookup(arcs, arc_ranges.drop("mass"), "node")

    # After entering a vertex on the reverse of an arc, the tour leaves on the vertex's next arc.
    # It ends at the root.
    arc = F.col("arc")
    is_root = F.col("node") == F.col("root")
    next_arc = (
        F.when(arc < F.col("last"), arc + 1)
        .when(~is_root, F.col("first"))
        .alias("next")
    )
    successors = arcs.select("edge_no", F.col("parent").alias("node"), next_arc)
    arc_mass = F.when(arc == F.col("first"), F.col("mass")).otherwise(0).alias("passed")
    tour = arcs.join(successors, ["edge_no", "node"])
    ranked = _compute_suffix_sums(
        tour.select("arc", "next", F.expr("1L AS position"), arc_mass)
    )

    # Positions count from the end of the tour, so the child-to-parent arc has the lower position.
    parent_arc = F.min_by(F.struct("node", "root", "parent", "mass"), "position").alias(
        "up"
    )
    remaining_mass = F.col("passed") - arc_mass
    children = (
        arcs.join(ranked, "arc")
        .groupBy("edge_no")
        .agg(
            parent_arc,
            F.min("position").alias("enter"),
            F.max("position").alias("leave"),
            (F.max(remaining_mass) - F.min(remaining_mass)).alias("below"),
        )
        .select("up.*", "edge_no", "enter", "leave", "below")
    )
    roots = arc_ranges.groupBy("root").agg(
        F.min("node").alias("node"),
        F.min_by("mass", "node").alias("mass"),
        F.lit(0).alias("enter"),
        (2 * F.count("*")).alias("leave"),
        F.sum("mass").alias("below"),
    )
    return children.unionByName(roots, allowMissingColumns=True)


def subtree_min_max(tree: DataFrame, values: DataFrame) -> DataFrame:
    """Return each subtree's min and max value as ``node, low, high``.

    ``tree`` is a materialized ``root_forest`` result, and ``values`` has any number of
    ``root, enter, value`` rows per vertex. Each range is covered by the largest buckets that fit
    inside it, and the parent of each such bucket contains one of the range's endpoints.
    """
    top_level = (2 * row_count(tree)).bit_length() // CELL_BITS
    shifts = F.explode(
        F.sequence(F.lit(0), F.lit(top_level * CELL_BITS), F.lit(CELL_BITS))
    )
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    node_bounds = values.groupBy("root", "enter").agg(F.min("value"), F.max("value"))
    node_bounds = node_bounds.toDF("root", "enter", "low", "high")
    buckets = node_bounds.withColumn("shift", shifts).groupBy(
        "root", "shift", _range_bucket("enter").alias("cell")
    )
    parent_buckets = materialize(
        buckets.agg(*min_max_aggs)
        .groupBy("root", "shift", F.shiftright("cell", CELL_BITS).alias("parent_cell"))
        .agg(F.collect_list(F.struct("cell", "low", "high")).alias("cells"))
    )
    endpoint_parents = [
        F.shiftright(_range_bucket(end), CELL_BITS) for end in ("enter", "leave")
    ]
    probes = (
        tree.select("node", "root", "enter", "leave", shifts.alias("shift"))
        .filter(_range_bucket("leave - enter + 1") > 0)
        .withColumn(
            "parent_cell", F.explode(F.array_distinct(F.array(*endpoint_parents)))
        )
    )
    return (
        lookup(probes, parent_buckets, ["root", "shift", "parent_cell"])
        .select("node", "enter", "leave", "shift", F.inline("cells"))
        .filter(
            (_range_bucket("enter - 1") < F.col("cell"))
            & (F.col("cell") < _range_bucket("leave + 1"))
        )
        .groupBy("node")
        .agg(*min_max_aggs)
    )


def _range_bucket(position: str) -> Column:
    return F.expr(f"shiftright({position}, shift)")


def _compute_suffix_sums(steps: DataFrame) -> DataFrame:
    """Replace the values in ``arc, next`` linked lists with their suffix sums (Wyllie, 1979)."""
    value_cols, current = steps.columns[2:], None
    while True:
        previous, (current, stats) = current, measure(steps, n_open=F.count("next"))
        drop_materialized(previous)
        if not stats["n_open"]:
            return current.drop("next")
        doubled = current.alias("a").join(
            current.alias("b"), F.col("a.next") == F.col("b.arc")
        )
        sums = [f"a.{name} + b.{name} AS {name}" for name in value_cols]
        steps = doubled.selectExpr("a.arc", "b.next", *sums).union(
            current.filter(F.isnull("next"))
        )
