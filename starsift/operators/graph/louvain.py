"""Louvain community detection (Blondel et al., 2008), for graphs too large for Girvan-Newman.

In each sweep, vertices move to the neighbouring community with the highest modularity gain. Once
the sweeps converge, communities are contracted into the vertices of a smaller weighted graph and
the process repeats. A sweep consists of a few joins and aggregations, so neither a component nor a
high-degree vertex's edges need to fit in one task. Every sweep shuffles all edges, so vertex IDs
are replaced with order-preserving integer indices.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph.components import connected_components
from starsift.operators.graph.edges import to_directed_edges, degrees
from starsift.plans.checkpoints import (
    drop_materialized,
    materialize,
    measure,
    row_count,
)
from starsift.plans.joins import lookup, lookup_endpoints, plan_lookup
from starsift.plans.ordering import number_rows

# Simultaneous moves can cancel each other's gain, so only this fraction of vertices may move per sweep.
MOVE_FRACTION = 0.7


def louvain(edges: DataFrame, min_gain: float = 0.002, seed: int = 0) -> DataFrame:
    """Detect communities and return ``node, degree, community``.

    Each community is connected and labeled with its smallest member ID. A level ends when the
    estimated total modularity gain of all moves falls below ``min_gain``.
    """
    edges = materialize(edges)
    vertices = number_rows(materialize(degrees(edges)), ["node"], "number")
    id_mapping = vertices.select("number", "node").toDF("node", "name")
    indexed_edges = materialize(
        lookup_endpoints(edges.select("src", "dst"), vertices.drop("degree"))
    )
    edges = indexed_edges.select("src_number", "dst_number", "src", "dst").toDF(
        "src", "dst", "a", "b"
    )
    membership = id_mapping.select("node", F.col("node").alias("community"))
    weighted_edges = to_directed_edges(edges).withColumn("weight", F.lit(1))
    total_weight = 2 * row_count(edges)
    while (
        total_weight
        and (
            assignments := _run_local_moving(
                weighted_edges, id_mapping, total_weight, min_gain, seed
            )
        )
        is not None
    ):
        remapped = lookup(
            membership, assignments.toDF("community", "larger"), "community"
        )
        membership = remapped.select("node", F.col("larger").alias("community"))
        labeled_edges = lookup_endpoints(
            weighted_edges.toDF("src", "dst", "weight"), assignments
        )
        contracted = labeled_edges.groupBy("src_community", "dst_community").sum(
            "weight"
        )
        weighted_edges = materialize(contracted.toDF(*weighted_edges.columns))
    # Split internally disconnected communities into their components; this never lowers modularity.
    labeled_edges = lookup_endpoints(edges, materialize(membership))
    internal_edges = labeled_edges.filter(
        F.col("src_community") == F.col("dst_community")
    ).select("a", "b")
    return connected_components(
        internal_edges.toDF("src", "dst"), vertices.drop("number"), name="community"
    )


def _run_local_moving(
    weighted_edges: DataFrame,
    id_mapping: DataFrame,
    total_weight: int,
    min_gain: float,
    seed: int,
) -> DataFrame | None:
    """Run one level's sweeps and return ``node, community``, or None if nothing changed.

    A sweep that does not improve modularity is rolled back and retried with half the move fraction.
    """
    singletons = (
        weighted_edges.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .join(id_mapping, "node")
    )
    state = materialize(
        singletons.selectExpr("*", "node AS community", "strength AS volume")
    )
    join_to_edges = plan_lookup(
        weighted_edges, state.select("node", "community", "volume"), "neighbour"
    )
    best_moves = None
    best_stats = None
    n_accepted = 0
    move_fraction = MOVE_FRACTION
    for sweep in count():
        neighbour_communities = state.select(
            F.col("node").alias("neighbour"), "community", "volume"
        )
        moves, stats = _find_best_moves(
            join_to_edges(neighbour_communities), state, total_weight
        )
        if best_moves is None or stats["modularity"] > best_stats["modularity"]:
            drop_materialized(best_moves)
            best_moves = moves
            best_stats = stats
            n_accepted = n_accepted + 1
        else:
            move_fraction /= 2
            drop_materialized(moves)
        drop_materialized(state)
        # Use a near-zero threshold for singleton communities, where small gains lead to larger ones.
        if best_stats["promise"] * move_fraction / MOVE_FRACTION <= (
            min_gain if n_accepted > 1 else total_weight**-2
        ):
            return best_moves.select("node", "community") if n_accepted > 1 else None
        state = _apply_moves(best_moves, move_fraction, draw=(seed, sweep))


def _find_best_moves(
    labeled_edges: DataFrame, state: DataFrame, total_weight: int
) -> tuple[DataFrame, dict]:
    """Return each vertex's best ``target`` community, plus current modularity and estimated gain."""
    weight = F.col("weight")
    strength = F.col("strength")
    is_self_loop = F.col("node") == F.col("neighbour")
    candidates = labeled_edges.groupBy("node", "community", "volume").agg(
        F.sum(F.when(~is_self_loop, weight).otherwise(0)),
        F.sum(F.when(is_self_loop, weight).otherwise(0)),
    )
    candidates = candidates.toDF(
        "node", "target", "target_volume", "weight", "loop"
    ).join(state, "node")
    is_current_community = F.col("target") == F.col("community")
    insertion_gain = weight - strength / total_weight * F.col("target_volume")
    node_stats = candidates.groupBy(*state.columns).agg(
        F.max(
            F.when(
                ~is_current_community, F.struct(insertion_gain.alias("pull"), "target")
            )
        ).alias("best"),
        F.sum(F.when(is_current_community, weight).otherwise(0)).alias("inner"),
        F.sum("loop").alias("loop"),
    )
    gain = F.col("best.pull") - (
        F.col("inner") - strength / total_weight * (F.col("volume") - strength)
    )
    modularity_term = (
        F.col("inner") + F.col("loop") - strength / total_weight * F.col("volume")
    ) / total_weight
    target = F.when(gain > 0, F.col("best.target")).otherwise(F.col("community"))
    columns = {
        "target": target,
        "term": modularity_term,
        "gain": F.greatest(gain, F.lit(0)) * 2 / total_weight,
    }
    return measure(
        node_stats.withColumns(columns).select(
            "node", "name", "strength", "community", *columns
        ),
        # Sum as decimal so the result is deterministic regardless of task completion order.
        modularity=F.sum(F.col("term").cast("decimal(30, 20)")).cast("double"),
        promise=F.sum("gain"),
    )


def _apply_moves(
    moves: DataFrame, move_fraction: float, draw: tuple[int, int]
) -> DataFrame:
    is_sampled = F.xxhash64(*map(F.lit, draw), "name") / 2.0**64 + 0.5 < move_fraction
    community = F.when(is_sampled, F.col("target")).otherwise(F.col("community"))
    assignments = moves.select("node", "name", "strength", community.alias("community"))
    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("volume"))
    return materialize(lookup(assignments, volumes, "community"))
