"""Euclidean k-means, and outlier detection based on singleton clusters.

A single random initialisation often puts two true clusters under one centre. Instead, each
partition is reduced to a few hundred weighted centres, which are tree-reduced and then merged down
to ``k`` (following Guha et al., 2003). These centres initialise Lloyd's algorithm over all
points.
"""

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.numbers import array_literal
from starsift.operators.clustering.centres import (
    condense,
    merge_centres,
    nearest_centres,
    partial_totals,
)
from starsift.operators.clustering.shapes import as_matrix
from starsift.plans.checkpoints import materialize, row_count
from starsift.plans.joins import lookup

# Fitting this multiple of k clusters isolates outliers in singleton clusters.
OVERCLUSTERING_FACTOR = 5
FINE_CENTRES_PER_CLUSTER = 10
MIN_FINE_CENTRES = 200
MAX_PASSES = 50
# Convergence tolerance: stop when updating the centres would cut the cost by at most this fraction.
MIN_SAVING = 1e-3
# Tree reduction: input points per first-level reducer, and upstream tasks per later reducer.
POINTS_PER_REDUCER = 10**9
REDUCER_FAN_IN = 1_000
# Limits the tasks per iteration so that the totals collected on the driver stay within this size.
MAX_TOTALS_BYTES = 128 << 20
_WEIGHTED_POINT_SCHEMA = "features array<double>, weight double"

log = logging.getLogger(__name__)


class Centres(NamedTuple):
    """Cluster centres, with the count, mean and sum of squared distances of their points."""

    positions: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray


def fit_centres(
    points: DataFrame, k: int, seed: int = 0, max_passes: int = MAX_PASSES
) -> Centres:
    """Fit at most ``k`` centres to materialized points. Warn if not converged in ``max_passes``."""
    require_at_least(1, k=k, max_passes=max_passes)
    n_centres = max(FINE_CENTRES_PER_CLUSTER * k, MIN_FINE_CENTRES)
    condense_fn = partial(condense, n_centres=n_centres, seed=seed)
    coreset = points.select("features", F.lit(1.0).alias("weight")).mapInArrow(
        condense_fn, _WEIGHTED_POINT_SCHEMA
    )
    n_tasks = row_count(points) // POINTS_PER_REDUCER
    while n_tasks > 1:
        shuffled = coreset.repartition(n_tasks, "features").sortWithinPartitions(
            *coreset.columns
        )
        coreset = shuffled.mapInArrow(condense_fn, _WEIGHTED_POINT_SCHEMA)
        n_tasks = n_tasks // REDUCER_FAN_IN
    single_partition = coreset.repartition(1).sortWithinPartitions(*coreset.columns)
    init_centres = single_partition.mapInArrow(
        partial(condense_fn, k=k), _WEIGHTED_POINT_SCHEMA
    ).collect()
    return _run_lloyd_iterations(
        points, np.array([centre.features for centre in init_centres]), max_passes
    )


def assign_centres(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest ``cluster`` (lowest id on ties), its ``cluster_size`` and ``is_outlier``."""
    positions = centres.positions

    @F.arrow_udf("int")
    def nearest_centre(features: pa.Array) -> pa.Array:
        return pa.array(nearest_centres(as_matrix(features), positions)[0])

    size = array_literal(centres.sizes, "bigint")[F.col("cluster")]
    nearest = nearest_centre("features") if len(positions) else F.lit(None).cast("int")
    assigned = points.withColumn("cluster", nearest)
    return assigned.withColumns({"cluster_size": size, "is_outlier": size == 1})


def kmeans_assign(
    points: DataFrame, k: int, seed: int = 0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Add a ``cluster`` from 0 to ``k - 1``. Too few distinct points yield fewer clusters."""
    points = materialize(points)
    centres = fit_centres(points, k, seed, max_passes)
    return assign_centres(points, centres).select(*points.columns, "cluster")


def flag_outliers(
    points: DataFrame, k: int, seed: int = 0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Add ``cluster, cluster_size, is_outlier`` using ``OVERCLUSTERING_FACTOR * k`` clusters."""
    points = materialize(points)
    return assign_centres(
        points, fit_centres(points, OVERCLUSTERING_FACTOR * k, seed, max_passes)
    )


def kmeans_without_outliers(
    points: DataFrame, k: int, seed: int = 0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Like ``kmeans_assign``, but outliers are excluded from the fit and get a null ``cluster``."""
    points = materialize(points)
    fine = fit_centres(points, OVERCLUSTERING_FACTOR * k, seed, max_passes)
    non_singleton = fine.sizes > 1
    flagged = assign_centres(points, fine).withColumnRenamed("is_outlier", "_alone")
    init_centres = merge_centres(
        fine.positions[non_singleton], fine.sizes[non_singleton], k
    )
    coarse = _run_lloyd_iterations(
        flagged.filter(~F.col("_alone")), init_centres, max_passes
    )
    cluster = F.when(~F.col("_alone"), F.col("cluster"))
    return assign_centres(flagged, coarse).select(
        *points.columns, cluster.alias("cluster")
    )


def compress_retained(
    retained: DataFrame, k: int, seed: int = 0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Group retained points into side clusters; ``cluster`` is null for those that stay retained.

    Clustering is skipped if there are fewer than ``OVERCLUSTERING_FACTOR * k`` points.
    """
    retained = materialize(retained)
    if row_count(retained) < OVERCLUSTERING_FACTOR * k:
        return retained.withColumn("cluster", F.lit(None).cast("int"))
    cluster = F.when(~F.col("is_outlier"), F.col("cluster"))
    clustered = flag_outliers(retained, k, seed, max_passes).withColumn(
        "cluster", cluster
    )
    return clustered.drop("cluster_size", "is_outlier")


def add_centroid_distance(assigned: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add the Euclidean ``distance`` from each point to the centroid of its cluster."""
    sq_diffs = F.zip_with(
        "features", "centroid", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(sq_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroid = lookup(assigned, summaries.select("cluster", "centroid"), "cluster")
    return with_centroid.select(*assigned.columns, distance.alias("distance"))


def _run_lloyd_iterations(
    points: DataFrame, positions: np.ndarray, max_passes: int
) -> Centres:
    """Run Lloyd's algorithm from the given initial centre positions."""
    if not len(positions):
        return Centres(positions, np.zeros(0, int), positions, np.zeros(0))
    task_bytes = 8 * (positions.size + 2 * len(positions))
    features = points.select("features").coalesce(MAX_TOTALS_BYTES // task_bytes + 1)
    for _ in range(max_passes):
        partials = features.mapInArrow(
            partial(partial_totals, centres=positions), "totals array<double>"
        )
        totals = as_matrix(partials.toArrow()["totals"].combine_chunks()).sum(axis=0)
        totals = totals.reshape(len(positions), -1)
        non_empty = totals[:, 0] > 0
        counts, costs = totals[non_empty, :2].T
        shifts = totals[non_empty, 2:] / counts[:, None]
        centres = Centres(
            positions[non_empty],
            counts.astype(int),
            positions[non_empty] + shifts,
            costs,
        )
        if counts @ np.square(shifts).sum(axis=1) <= MIN_SAVING * costs.sum():
            return centres
        positions = centres.means
    log.warning(
        "k-means stopped after %d passes, before its centres had settled", max_passes
    )
    return centres
