"""Shortest paths and edge betweenness.

A breadth-first search (BFS) needs only its root's component. Small components are batched into
tasks. A larger one is replicated across several tasks, each handling a shard of its roots. A
component with too many edges for a single task is searched with distributed joins.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.graph import frontier, tasks
from starsift.operators.graph.components import connected_components
from starsift.plans.checkpoints import materialize, measure, row_count
from starsift.plans.joins import lookup
from starsift.plans.tasks import task_count

MAX_TASK_EDGES = 2_000_000
# Work is measured as roots times edges. Replicating an edge costs about as much as 50 traversals.
TASK_WORK = 4_000_000
COPY_WORK = 50
MIN_TASK_ROOTS = 200

log = logging.getLogger(__name__)


def shortest_path_counts(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Count shortest paths from each ``node`` of ``roots``, or from every vertex by default.

    Returns ``root, node, depth, n_paths, parents``.
    """
    schema = "root {id}, node {id}, depth int, n_paths double, parents array<{id}>"
    return _search(
        *_attach_components(edges, roots),
        tasks.path_counts,
        frontier.path_counts,
        schema,
    )


def edge_credits(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Return ``root, src, dst, credit``: each edge's share of the shortest paths from each root."""
    schema = "root {id}, src {id}, dst {id}, credit double"
    return _search(
        *_attach_components(edges, roots),
        tasks.root_credits,
        frontier.root_credits,
        schema,
    )


def edge_betweenness(edges: DataFrame) -> DataFrame:
    """Compute each edge's share of shortest paths, summed over all vertex pairs.

    Returns ``src, dst, betweenness``.
    """
    schema = "src {id}, dst {id}, credit double"
    credits = _search(
        *_attach_components(edges),
        tasks.summed_credits,
        frontier.summed_credits,
        schema,
    )
    return credits.groupBy("src", "dst").agg((F.sum("credit") / 2).alias("betweenness"))


def approx_edge_betweenness(
    edges: DataFrame, n_roots: int = 128, tolerance: float | None = 0.08, seed: int = 0
) -> DataFrame:
    """Estimate edge betweenness by sampling about ``n_roots`` roots per component.

    Components with at most ``n_roots`` vertices are scored exactly. If ``tolerance`` is None, only
    one sampling pass runs. Otherwise, a component whose summed standard errors exceed that fraction
    of its summed scores gets as many additional roots as should meet the tolerance; no root is
    searched twice. Path credit is scaled linearly with distance from the root, so edges next to a
    sampled root are not overestimated (after Geisberger, Sanders and Schultes, 2008).

    Returns ``src, dst, approx_betweenness, n_roots``, where ``n_roots`` is the number of roots
    sampled in the edge's component.
    """
    require_at_least(1, n_roots=n_roots)
    edges, vertices = _attach_components(edges)
    sizes = vertices.groupBy("component").agg(F.count("*").alias("n"))
    # Hash each vertex into one of n buckets. Each pass searches the buckets in [done, quota).
    plan = materialize(sizes.withColumns({"done": F.lit(0), "quota": F.lit(n_roots)}))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "node"), "n")
    moments = edges.withColumns({"credit": F.lit(0.0), "square": F.lit(0.0)})
    while True:
        sampled_roots = materialize(
            lookup(vertices, plan, "component").filter(bucket < F.col("quota"))
        )
        moments = _accumulate_moments(
            moments, sampled_roots.filter(bucket >= F.col("done"))
        )
        sample_sizes = plan.join(
            sampled_roots.groupBy("component").agg(F.count("*").alias("k")),
            "component",
            "left",
        )
        estimates = _estimate_betweenness(
            lookup(moments, materialize(sample_sizes.fillna({"k": 0})), "component")
        )
        log.info("Betweenness is estimated from %d roots", row_count(sampled_roots))
        if tolerance is not None:
            n_unconverged = F.count_if(F.col("quota") > F.col("done"))
            plan, stats = measure(
                _plan_next_sample(estimates, tolerance), unfinished=n_unconverged
            )
        if tolerance is None or not stats["unfinished"]:
            return estimates.select(
                "src", "dst", "approx_betweenness", F.col("k").alias("n_roots")
            )


def _accumulate_moments(moments: DataFrame, roots: DataFrame) -> DataFrame:
    schema = "src {id}, dst {id}, credit double, square double"
    new_moments = _search(
        moments, roots, tasks.far_end_moments, frontier.far_end_moments, schema
    )
    # Sum as decimals so the result does not depend on task completion order.
    exact_sum = F.sum(F.col("credit").cast("decimal(38, 12)")).cast("double")
    return materialize(
        moments.unionByName(new_moments, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.max("component").alias("component"),
            exact_sum.alias("credit"),
            F.sum("square").alias("square"),
        )
    )


def _estimate_betweenness(moments: DataFrame) -> DataFrame:
    """Add each edge's estimate and standard ``error``, given a sample of ``k`` of ``n`` roots."""
    n, k, credit, square = map(F.col, ("n", "k", "credit", "square"))
    variance = F.greatest(square - credit**2 / k, F.lit(0)) / (k - 1)
    error = F.when(k > 1, F.sqrt(variance * n * (n - k) / k))
    # Add 1 because distance-scaled credits exclude the path between the edge's own endpoints.
    estimate = 1 + F.when(k > 0, credit * n / k).otherwise(0)
    return moments.withColumns({"approx_betweenness": estimate, "error": error})


def _plan_next_sample(estimates: DataFrame, tolerance: float) -> DataFrame:
    """Compute each component's next sampling quota, targeting an error just below the tolerance.

    The squared error with ``k`` roots is proportional to ``1 / k - 1 / n``.
    """
    n, k, quota = map(F.col, ("n", "k", "quota"))
    max_error = tolerance * F.sum("approx_betweenness")
    error = F.sum("error")
    required_roots = 1 / (1 / n + (1 / k - 1 / n) * 0.8 * (max_error / error) ** 2)
    extra_roots = (
        F.when(k < 2, 3 * quota)
        .when(error > max_error, F.ceil(required_roots) - k)
        .otherwise(0)
    )
    increments = estimates.groupBy("component", "n", "k", "quota").agg(
        extra_roots.alias("more")
    )
    return increments.select(
        "component", "n", quota.alias("done"), (quota + F.col("more")).alias("quota")
    )


def _attach_components(
    edges: DataFrame, roots: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the edges and the roots, each labelled with their ``component``."""
    edges = materialize(edges)
    labels = connected_components(edges)
    labelled_edges = lookup(
        edges.select("src", "dst"), labels.withColumnRenamed("node", "src"), "src"
    )
    labelled_roots = (
        labels
        if roots is None
        else materialize(labels.join(roots, "node", "left_semi"))
    )
    return materialize(labelled_edges), labelled_roots


def _search(
    edges: DataFrame,
    roots: DataFrame,
    in_task: Callable,
    by_joins: Callable,
    schema: str,
) -> DataFrame:
    """Run BFS on each component with ``in_task``, or the equivalent ``by_joins`` if oversized."""
    is_root = F.col("dst").isNull()
    rows = edges.select("component", "src", "dst").unionByName(
        roots.select("component", F.col("node").alias("src")), allowMissingColumns=True
    )
    n_roots = F.count_if(is_root).cast("double")
    n_edges = F.count("dst")
    n_shards = F.ceil(F.least(n_roots * n_edges / TASK_WORK, n_roots / MIN_TASK_ROOTS))
    plan, stats = measure(
        rows.groupBy("component")
        .agg(
            (n_edges <= MAX_TASK_EDGES).alias("fits"),
            ((n_roots + COPY_WORK) * n_edges).alias("work"),
            n_shards.alias("shares"),
        )
        .filter(F.col("shares") > 0),
        work=F.sum(F.when(F.col("fits"), F.col("work"))),
        n_oversize=F.count_if(~F.col("fits")),
    )
    rows_with_plan = lookup(rows, plan, "component")
    total_work = stats["work"] or 0

    # The group count is at least any component's shard count, so its shards get distinct groups.
    n_groups = F.lit(int(total_work // TASK_WORK) + 1)
    root_shard = F.array(F.pmod(F.xxhash64("src"), "shares"))
    shards = F.when(is_root, root_shard).otherwise(
        F.sequence(F.lit(0), F.col("shares") - 1)
    )
    group_id = (F.pmod(F.xxhash64("component"), n_groups) + F.col("share")) % n_groups
    task_results = (
        rows_with_plan.filter("fits")
        .withColumn("share", F.explode(shards))
        .select(group_id.alias("group"), "src", "dst")
        .repartition(task_count(edges.sparkSession, total_work, TASK_WORK), "group")
        .groupBy("group")
        .applyInArrow(
            in_task, schema.format(id=edges.schema["src"].dataType.simpleString())
        )
    )
    if not stats["n_oversize"]:
        return task_results
    oversized = materialize(rows_with_plan.filter(~F.col("fits")).select("src", "dst"))
    return task_results.unionByName(
        by_joins(
            oversized.filter(~is_root),
            oversized.filter(is_root).select("src").toDF("node"),
        )
    )
