"""Compute the edge removal order for divisive clustering, processing each piece independently.

A schedule follows ``SCHEDULE_SCHEMA``. Rows with a non-null ``src`` are edges, each with its
``score`` at removal; see ``cutting`` for the definition of ``turn``. Summed over a turn, ``n_split``
is the number of new communities and ``gain`` is the change in ``4 * m^2 * modularity``, an exact
integer.

A piece is processed entirely within one task only if its cost does not exceed a task's share of the
total work. Larger pieces are first split across the cluster, block by block (see ``division``).
Both strategies produce the same schedule.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.operators.graph.components import connected_components
from starsift.operators.graph.cutting import iter_edge_removals, ties_with
from starsift.operators.graph.division import divide, with_blocks
from starsift.operators.graph.edges import degrees
from starsift.operators.graph.turns import merge_tied_turns
from starsift.plans.checkpoints import (
    drop_materialized,
    materialize,
    measure,
    row_count,
    materialize_with_cleanup,
)
from starsift.plans.joins import lookup, lookup_endpoints
from starsift.plans.tasks import get_parallelism, task_count

SCHEDULE_SCHEMA = (
    "src {id}, dst {id}, component {id}, turn array<double>, pending boolean, score double, "
    "n_split bigint, gain bigint"
)
# Up to this size, finishing a piece in one task is faster than a single distributed split.
MIN_SHARED_EDGES = 1_000
# Pieces above this size are always split first, regardless of the total workload.
MAX_PIECE_EDGES = 5_000
# Work is estimated as the edge count squared, plus a fixed overhead per edge.
TASK_WORK = 400_000
EDGE_WORK = 100
# Distributed splits are expensive, so their early-stopping patience is divided by this factor.
_PATIENCE_FACTOR = 4
_MAX_OPEN_TABLES = 32


class UncutGraph(NamedTuple):
    """A graph before any edge is removed. ``scaled_modularity`` is ``4 * m^2 * modularity``."""

    pieces: DataFrame
    n_edges: int
    n_components: int
    scaled_modularity: int


def prepare_uncut_graph(edges: DataFrame, per_component: bool) -> UncutGraph:
    """Prepare materialized edges for cutting.

    If ``per_component`` is set, modularity gains are measured within each component.
    """
    m = row_count(edges)
    vertices = materialize(connected_components(edges, degrees(edges)))
    size = F.col("n_edges").cast("decimal(18, 0)")
    component_sizes, stats = measure(
        vertices.groupBy("component").agg(F.expr("sum(degree) div 2").alias("n_edges")),
        squares=F.sum(size * size),
    )
    if per_component:
        vertices = materialize(lookup(vertices, component_sizes, "component"))
    pieces = lookup_endpoints(edges, vertices).select(
        "src",
        "dst",
        "src_degree",
        "dst_degree",
        F.col("src_component").alias("component"),
        F.col("src_component").alias("piece"),
        (F.col("src_n_edges") if per_component else F.lit(m).cast("bigint")).alias(
            "graph_edges"
        ),
        F.lit(True).alias("alive"),
        F.array().cast("array<double>").alias("last_turn"),
    )
    scaled_modularity = 4 * (m * m - int(stats["squares"] or 0))
    return UncutGraph(
        materialize(pieces), m, row_count(component_sizes), scaled_modularity
    )


def build_cut_schedule(pieces: DataFrame, patience: int | None = None) -> DataFrame:
    """Build the edge removal schedule for materialized pieces.

    If ``patience`` is set, the schedule is only complete before the first ``pending`` turn.

    Each task detects ties against its local maximum score. If another task has a slightly higher
    score in the same round (the round's leader), an edge may be removed without tying with that
    score. In that case the score is added to ``leaders`` and the tasks are rerun.
    """
    leaders = []
    while True:
        schedule = merge_tied_turns(_cut_all_pieces(pieces, patience, leaders))
        leader_score = -F.element_at("turn", -1)
        premature_cuts = schedule.where(
            ~F.col("pending") & ~ties_with(F.col("score"), leader_score)
        )
        missed_leaders = {
            row[0] for row in premature_cuts.select(leader_score).distinct().collect()
        }
        if missed_leaders.issubset(leaders):
            return schedule
        leaders = sorted(missed_leaders.union(leaders))


def _cut_all_pieces(
    pieces: DataFrame, patience: int | None, leaders: Sequence[float]
) -> DataFrame:
    spark = pieces.sparkSession
    size = F.col("n_edges")
    cut_in_tasks = partial(_cut_in_tasks, patience=patience, leaders=leaders)
    work_per_edge = (size + EDGE_WORK).cast("double")
    piece_sizes = pieces.groupBy("piece").agg(F.count("*").alias("n_edges"))
    piece_sizes, stats = measure(
        piece_sizes, work=F.sum(size * work_per_edge), largest=F.max(size)
    )
    balanced_size = math.sqrt((stats["work"] or 0) / get_parallelism(spark))
    size_limit = int(min(max(balanced_size, MIN_SHARED_EDGES), MAX_PIECE_EDGES))
    if (stats["largest"] or 0) <= size_limit:
        return materialize(cut_in_tasks(pieces, stats["work"]))

    def cut_small_pieces(rows: DataFrame) -> DataFrame:
        small_pieces = rows.where(size <= size_limit)
        return materialize(
            cut_in_tasks(
                small_pieces, small_pieces.agg(F.sum(work_per_edge)).first()[0]
            )
        )

    pieces = lookup(pieces, piece_sizes, "piece")
    initial_cuts = cut_small_pieces(pieces)
    large_pieces = with_blocks(pieces.where(size > size_limit))
    max_drops = math.ceil((patience or 0) / _PATIENCE_FACTOR)
    drop_turns = _earliest_modularity_drops(initial_cuts, [], max_drops)
    split_outputs, checkpoints = [], []
    while True:
        step_df = materialize_with_cleanup(
            spark, partial(divide, large_pieces, size_limit, leaders)
        )
        if len(split_outputs) >= _MAX_OPEN_TABLES:
            split_outputs = [
                materialize(reduce(DataFrame.union, split_outputs).hint("rebalance"))
            ]
            while checkpoints:
                drop_materialized(checkpoints.pop())
            checkpoints += split_outputs
        checkpoints.append(step_df)
        split_outputs.append(step_df.where(F.isnull("piece") | (size <= size_limit)))
        large_pieces = step_df.where(size > size_limit).select(*large_pieces.columns)
        drop_turns = _earliest_modularity_drops(step_df, drop_turns, max_drops)
        cutoff_turn = (
            drop_turns[-1] if drop_turns and len(drop_turns) == max_drops else [0.0]
        )
        if large_pieces.where(F.col("last_turn") < F.lit(cutoff_turn)).isEmpty():
            break
    split_outputs = reduce(DataFrame.union, split_outputs)
    distributed_cuts = _as_schedule(
        split_outputs.where(F.isnull("piece")), pending=False
    )
    partial_schedules = (
        initial_cuts,
        distributed_cuts,
        cut_small_pieces(split_outputs),
        _as_pending(large_pieces),
    )
    return materialize(reduce(DataFrame.union, partial_schedules))


def _earliest_modularity_drops(
    cuts: DataFrame, known_turns: list[list[float]], n: int
) -> list[list[float]]:
    drops = cuts.groupBy("turn").agg(F.sum("gain").alias("gain")).where("gain < 0")
    turns = [row.turn for row in drops.orderBy("turn").take(n)]
    return sorted([*known_turns, *(turn for turn in turns if turn not in known_turns)])[
        :n
    ]


def _as_schedule(rows: DataFrame, pending: bool) -> DataFrame:
    flagged = rows.withColumn("pending", F.lit(pending))
    return flagged.select(
        "src", "dst", "component", "turn", "pending", "score", "n_split", "gain"
    )


def _as_pending(pieces: DataFrame) -> DataFrame:
    """Return active edges as pending rows, with the earliest turn their piece could be cut next."""
    turn = F.array_append("last_turn", float("-inf"))
    columns = {"turn": turn, "score": F.lit(0.0), "n_split": F.lit(0), "gain": F.lit(0)}
    return _as_schedule(pieces.where("alive").withColumns(columns), pending=True)


def _cut_in_tasks(
    pieces: DataFrame,
    work: float | None,
    patience: int | None,
    leaders: Sequence[float],
) -> DataFrame:
    schema = StructType.fromDDL(
        SCHEDULE_SCHEMA.format(id=pieces.schema["src"].dataType.simpleString())
    )
    arrow_schema = to_arrow_schema(schema)

    def cut_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(iter_edge_removals(rows, patience, leaders)), arrow_schema
        )

    n_groups = int(work or 0) // TASK_WORK + 1
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(n_groups)))
        .repartition(task_count(pieces.sparkSession, work or 0, TASK_WORK), "group")
        .groupBy("group")
        .applyInArrow(cut_group, schema)
    )
