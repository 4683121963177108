"""Evaluation metrics for choosing the number of k-means clusters."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.clustering.centres import squared_distances
from starsift.operators.clustering.kmeans import Centres, fit_centres
from starsift.operators.clustering.shapes import as_matrix
from starsift.plans.checkpoints import materialize, row_count
from starsift.plans.tasks import run_concurrently

SCORES_SCHEMA = (
    "k int, cluster int, centre array<double>, n_points bigint, "
    "cost double, silhouette double, nmi double, is_best boolean"
)


def score_cluster_counts(
    points: DataFrame, k_values: Sequence[int], seed: int = 0
) -> DataFrame:
    """Fit and score k-means on ``label, features`` rows for each candidate ``k``.

    Returns one ``SCORES_SCHEMA`` row per ``k`` and cluster. ``cost`` is the sum of squared
    distances to the centres. ``silhouette`` is the mean silhouette using squared distance, and
    ``is_best`` marks the highest, with ties going to the lowest ``k``. ``nmi`` is the normalised
    mutual information between clusters and non-null labels. Labels are not used for fitting.
    """
    spark, points = points.sparkSession, materialize(points.select("label", "features"))

    def fit_and_score(k: int) -> tuple[Centres, float, float | None]:
        centres = fit_centres(points, k, seed)
        return centres, *_evaluate_clustering(points, centres)

    k_values = sorted(set(k_values)) if row_count(points) else []
    results = dict(
        zip(
            k_values,
            run_concurrently(spark, *[partial(fit_and_score, k) for k in k_values]),
        )
    )
    best_k = max(results, key=lambda k: results[k][1], default=None)
    rows = [
        (
            k,
            cluster,
            centre.tolist(),
            int(size),
            float(centres.costs.sum()),
            *scores,
            k == best_k,
        )
        for k, (centres, *scores) in results.items()
        for cluster, (centre, size) in enumerate(zip(centres.positions, centres.sizes))
    ]
    return spark.createDataFrame(rows, SCORES_SCHEMA)


def _evaluate_clustering(
    points: DataFrame, centres: Centres
) -> tuple[float, float | None]:
    """Compute the mean silhouette and normalised mutual information in one pass over the points."""
    assigned = points.select(
        "label", _assign_with_silhouette(centres).alias("place")
    ).select("label", "place.*")
    contingency = materialize(
        assigned.groupBy("cluster", "label").agg(
            F.count("*").alias("n"), F.sum("silhouette").alias("silhouette")
        )
    )
    silhouette = contingency.agg(F.sum("silhouette") / F.sum("n")).first()[0]
    marginals = (
        contingency.dropna()
        .cube("cluster", "label")
        .agg(F.sum("n").alias("n"), F.grouping_id().alias("margin"))
    )
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    entropies = marginals.groupBy("margin").agg(
        F.when(F.count("*") > 1, entropy).otherwise(0.0)
    )
    joint_entropy, cluster_entropy, label_entropy = map(
        dict(entropies.collect()).get, range(3)
    )
    if not joint_entropy:
        return silhouette, None
    entropy_sum = math.fsum([cluster_entropy, label_entropy])
    return silhouette, max(entropy_sum - joint_entropy, 0.0) / (entropy_sum / 2)


def _assign_with_silhouette(centres: Centres) -> Column:
    """Return a struct column with each point's nearest ``cluster`` and its ``silhouette``.

    A point's mean squared distance to a cluster's members equals its squared distance to the
    cluster mean plus the cluster variance, so no pairwise distances are needed.
    """
    positions, sizes, means, costs = centres
    variances = np.maximum(costs / sizes - np.square(means - positions).sum(axis=1), 0)

    @F.arrow_udf("struct<cluster: int, silhouette: double>")
    def assign_and_score(features: pa.Array) -> pa.Array:
        points = as_matrix(features)
        nearest = squared_distances(points, positions).argmin(axis=0)
        point_idx = np.arange(len(points))
        mean_sq_dists = squared_distances(points, means) + variances[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            intra = (
                mean_sq_dists[nearest, point_idx]
                * sizes[nearest]
                / (sizes[nearest] - 1)
            )
            mean_sq_dists[nearest, point_idx] = np.inf
            inter = mean_sq_dists.min(axis=0)
            silhouettes = np.nan_to_num((inter - intra) / np.maximum(intra, inter))
        return pa.StructArray.from_arrays(
            [nearest.astype(np.int32), silhouettes], ["cluster", "silhouette"]
        )

    return assign_and_score("features")
