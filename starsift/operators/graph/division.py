"""Distributed edge removal that splits large pieces, parallelized by block and by BFS root.

While a piece stays connected, its blocks are independent of each other, just as pieces are. Each
block therefore proposes its own cuts, up to the one that disconnects it. Small blocks are processed
within a task. Large blocks need one query per cut, with their roots sharded across tasks. A piece's
``horizon`` is the earliest turn at which any of its blocks' proposals end, and all cuts up to and
including that turn are applied.

The affected blocks are then decomposed again. New parts and weights are derived from the block-cut
tree, in which each block's unshared vertices are collapsed into a single count.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.graph import betweenness, cutting, frontier
from starsift.operators.graph.bridges import assign_edge_ids, assign_blocks
from starsift.operators.graph.cutting import ties_with, score_to_sort_key
from starsift.operators.graph.turns import merge_tied_turns, next_turn_key
from starsift.plans.checkpoints import drop_materialized, materialize, measure
from starsift.plans.joins import lookup, lookup_endpoints, with_group_size
from starsift.plans.tasks import run_concurrently, task_count

# The work for a block is estimated as its edge count squared.
TASK_WORK = 20_000
_WEIGHT_COLUMNS = ["src_weight", "dst_weight"]
_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def with_blocks(pieces: DataFrame) -> DataFrame:
    """Add ``edge_no``, ``block`` and endpoint weights to uncut pieces, and assign numeric piece IDs."""
    decomposed = assign_blocks(assign_edge_ids(pieces), "piece")
    return materialize(decomposed.withColumn("piece", F.col("part")).drop("part"))


def divide(
    pieces: DataFrame, max_block_edges: int, leaders: Sequence[float]
) -> DataFrame:
    """Apply each piece's cuts up to its horizon.

    Return the edges still within a piece, plus schedule rows, which have a null ``piece``. Blocks
    with more than ``max_block_edges`` edges have their BFS roots sharded across tasks.
    """
    proposals = merge_tied_turns(
        _propose_cuts(pieces.filter("alive"), max_block_edges, leaders)
    )
    horizons = _compute_horizons(proposals)
    accepted_cuts = lookup(proposals, horizons, "piece").filter(
        F.col("turn") <= F.col("horizon")
    )
    accepted_cuts = materialize(
        accepted_cuts.select("edge_no", "block", "turn", "score")
    )
    updated_edges = pieces.join(accepted_cuts.drop("block"), "edge_no", "left")
    updated_edges = materialize(
        lookup(updated_edges, horizons, "piece", keys_like=pieces).withColumns(
            {
                "alive": F.col("alive") & F.isnull("turn"),
                "turn": next_turn_key("last_turn", "turn"),
                "last_turn": next_turn_key("last_turn", "horizon"),
            }
        )
    )
    relabeled = _recompute_blocks_and_parts(
        updated_edges, accepted_cuts.select("block").distinct()
    )
    is_crossing = ~F.coalesce(F.col("src_part") == F.col("dst_part"), F.lit(False))
    internal_edges = (
        relabeled.filter(~is_crossing)
        .withColumn("piece", F.col("src_part"))
        .drop("n_edges")
    )
    return _union_all(
        [
            with_group_size(internal_edges, "piece", "n_edges").select(*pieces.columns),
            relabeled.dropna(subset="turn").select(
                "src", "dst", "component", "turn", "score"
            ),
            _compute_split_deltas(relabeled, relabeled.filter(is_crossing)),
        ]
    ).fillna({"n_split": 0, "gain": 0})


def _propose_cuts(
    active_edges: DataFrame, max_block_edges: int, leaders: Sequence[float]
) -> DataFrame:
    """Materialize the edges proposed for removal, with their ``turn``, ``score`` and ``is_last``."""
    spark = active_edges.sparkSession
    size = F.col("block_edges")
    is_small = size <= max_block_edges
    exceeds_task_limit = size > betweenness.MAX_TASK_EDGES
    block_sizes, stats = measure(
        active_edges.groupBy("block").agg(
            F.count("*").cast("double").alias("block_edges")
        ),
        small=F.sum(F.when(is_small, size * size)),
        large=F.sum(F.when(~is_small & ~exceeds_task_limit, size * size)),
        n_huge=F.count_if(~is_small & exceeds_task_limit),
    )
    edges = active_edges.select(
        "piece", "block", "edge_no", "src", "dst", *_WEIGHT_COLUMNS
    )
    edges = lookup(edges, block_sizes, "block").selectExpr(
        "*",
        "array()::array<double> AS turn",
        "double(NULL) AS score",
        "boolean(NULL) AS is_last",
    )
    n_tasks = task_count(spark, stats["small"] or 0, TASK_WORK)
    small_blocks = edges.filter(is_small).withColumn(
        "task", F.pmod(F.hash("block"), F.lit(n_tasks))
    )
    proposals = materialize(
        small_blocks.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            _bind_leaders(cutting.propose_cuts, leaders),
            small_blocks.schema.toNullable(),
        )
        .drop("task")
    )
    if stats["n_huge"]:
        join_proposals = _propose_cuts_by_joins(
            edges.filter(~is_small & exceeds_task_limit), leaders
        )
        proposals = materialize(proposals.unionByName(join_proposals))
    if stats["large"]:
        large_blocks = edges.filter(~is_small & ~exceeds_task_limit)
        sharded_proposals = _propose_cuts_in_tasks(
            large_blocks, stats["large"], proposals, leaders
        )
        proposals = materialize(proposals.unionByName(sharded_proposals))
    return proposals


def _bind_leaders(
    func: Callable, leaders: Sequence[float]
) -> Callable[[pa.Table], pa.Table]:
    def cut_group(rows: pa.Table) -> pa.Table:
        return func(rows, leaders)

    return cut_group


def _compute_horizons(proposals: DataFrame) -> DataFrame:
    last_cuts = proposals.filter("is_last")
    return materialize(last_cuts.groupBy("piece").agg(F.min("turn").alias("horizon")))


def _propose_cuts_in_tasks(
    blocks: DataFrame, work: float, other_proposals: DataFrame, leaders: Sequence[float]
) -> DataFrame:
    """Propose cuts for large blocks, sharding their BFS roots across tasks.

    A block stops early once its top score is below ``floor``, the lowest score in its piece's horizon.
    """
    size = F.col("block_edges")
    n_tasks = task_count(blocks.sparkSession, work, TASK_WORK)
    # A block has more than sqrt(edge count) vertices, so every shard gets at least one root.
    n_shards = F.ceil(F.least(n_tasks * size * size / work, F.sqrt(size))).cast("int")
    state = blocks.withColumn("shares", n_shards)
    prev_n_ended = None
    stats = {"n_open": 1, "n_ended": 0}
    while stats["n_open"]:
        prev_state = state
        if stats["n_ended"] != prev_n_ended:
            floors = _compute_horizons(_union_all([other_proposals, state])).select(
                "piece", -F.col("horizon")[0]
            )
            state = lookup(
                state.drop("floor"), floors.toDF("piece", "floor"), "piece", "left"
            )
            state = state.fillna({"floor": 0.0})
            prev_n_ended = stats["n_ended"]
        state, stats = measure(
            _next_cut(state, n_tasks, leaders),
            n_open=F.count_if(F.isnull("is_last")),
            n_ended=F.count_if("is_last"),
        )
        drop_materialized(prev_state)
    return state.select(*blocks.columns)


def _next_cut(state: DataFrame, n_tasks: int, leaders: Sequence[float]) -> DataFrame:
    replicated = (
        state.filter("is_last IS NULL")
        .selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
        .selectExpr("*", f"(pmod(hash(block), {n_tasks}) + share) % {n_tasks} AS task")
    )
    return (
        replicated.repartitionById(n_tasks, "task")
        .groupBy("task", "block", "share")
        .applyInArrow(
            _bind_leaders(cutting.advance_share, leaders),
            replicated.schema.toNullable(),
        )
        .drop("task", "share")
        .union(state.filter("is_last IS NOT NULL"))
        .groupBy(*[name for name in state.columns if name != "score"])
        .agg(F.sum("score").alias("score"))
    )


def _propose_cuts_by_joins(blocks: DataFrame, leaders: Sequence[float]) -> DataFrame:
    """Propose one cut per block that is too large for a task, without searching the rest of its piece."""
    blocks = materialize(blocks.drop("score"))
    scored = materialize(blocks.join(frontier.block_scores(blocks), "edge_no"))
    max_score = F.max("score")
    tied_leaders = [
        F.when(ties_with(max_score, leader) & (max_score <= leader), leader)
        for leader in leaders
    ]
    top_scores = materialize(
        scored.groupBy("block").agg(F.coalesce(*tied_leaders, max_score).alias("top"))
    )
    return (
        lookup(scored, top_scores, "block")
        .filter(ties_with(F.col("score"), F.col("top")))
        .withColumns(
            {"turn": F.array(score_to_sort_key(F.col("top"))), "is_last": F.lit(True)}
        )
        .drop("top")
    )


def _recompute_blocks_and_parts(edges: DataFrame, cut_blocks: DataFrame) -> DataFrame:
    """Recompute blocks and weights, and add ``src_part, dst_part`` (null for isolated vertices)."""
    active_edges = edges.filter("alive").drop(*_WEIGHT_COLUMNS)
    join_cut_blocks = partial(lookup, active_edges, cut_blocks, "block")
    decomposed = assign_blocks(
        join_cut_blocks("left_semi").withColumnRenamed("block", "old"), "old"
    )
    active_edges = materialize(
        join_cut_blocks("left_anti").unionByName(
            decomposed.select(*active_edges.columns)
        )
    )

    block_vertices = _compute_block_vertex_weights(active_edges)
    for endpoint in ("src", "dst"):
        endpoint_attrs = block_vertices.toDF(
            "block", endpoint, f"{endpoint}_weight", f"{endpoint}_part"
        )
        active_edges = lookup(active_edges, endpoint_attrs, ["block", endpoint])
    node_parts = block_vertices.select("node", "part").distinct()
    return materialize(
        _union_all(
            [
                active_edges,
                lookup_endpoints(edges.filter("NOT alive"), node_parts, "left"),
            ]
        )
    )


def _compute_block_vertex_weights(active_edges: DataFrame) -> DataFrame:
    """Compute ``block, node, weight, part`` from the block-cut tree.

    A tree vertex's ID modulo 3 encodes its type: 0 for a block, 1 for a block's unshared vertices,
    and 2 for a shared vertex (articulation point).
    """
    members = active_edges.select(
        "piece", "block", F.explode(F.array("src", "dst")).alias("node")
    )
    shared_flags = members.groupBy("node").agg(
        (F.min("block") < F.max("block")).alias("is_shared")
    )
    shared_vertices = shared_flags.filter("is_shared").withColumn(
        "dst", 3 * F.monotonically_increasing_id() + 2
    )
    members, shared_vertices = run_concurrently(
        active_edges.sparkSession,
        partial(materialize, members.distinct()),
        partial(materialize, shared_vertices),
    )
    members = lookup(members, shared_vertices, "node", "left").withColumns(
        {"src": 3 * F.col("block"), "dst": F.coalesce("dst", 3 * F.col("block") + 1)}
    )
    tree = members.groupBy("piece", "src", "dst").agg(
        F.expr("0L AS src_mass"), F.count("*").alias("dst_mass")
    )
    weighted_tree = assign_blocks(assign_edge_ids(tree), "piece").select(
        "src", "dst", "dst_weight", "part"
    )
    weight = (
        F.when(F.col("is_shared"), F.col("dst_weight")).otherwise(1).alias("weight")
    )
    members = lookup(members, materialize(weighted_tree), ["src", "dst"])
    return materialize(members.select("block", "node", weight, "part"))


def _compute_split_deltas(edges: DataFrame, crossing_edges: DataFrame) -> DataFrame:
    """Return ``component, turn, n_split, gain`` rows that sum to the effect of each piece's split."""
    unpivot_expr = "stack(2, src, src_degree, src_part, dst, dst_degree, dst_part) AS (node, degree, part)"
    vertices = edges.selectExpr(
        "component", "last_turn AS turn", "piece", unpivot_expr
    ).distinct()
    volume = F.col("volume")
    splits = (
        vertices.groupBy(
            "component", "turn", "piece", "part", F.expr("nvl2(part, NULL, node)")
        )
        .agg(F.sum("degree").alias("volume"))
        .groupBy("component", "turn", "piece")
        .agg(
            (F.count("*") - 1).alias("n_split"),
            (F.sum(volume) * F.sum(volume) - F.sum(volume * volume)).alias("gain"),
        )
    )
    cut_penalties = crossing_edges.selectExpr(
        "component", "last_turn AS turn", "-4 * graph_edges AS gain"
    )
    return _union_all([splits.drop("piece"), cut_penalties])
