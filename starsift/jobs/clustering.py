"""Clustering jobs over a table or a CSV file of points.

Points with a null id, or without exactly ``width`` finite features, are dropped and their count is
logged as a warning. ``width`` defaults to the most common feature dimension in the input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.numbers import is_finite
from starsift.operators.clustering.assign import ALPHA
from starsift.operators.clustering.bfr import bfr_cluster
from starsift.operators.clustering.choice import score_cluster_counts
from starsift.operators.clustering.kmeans import (
    MAX_PASSES,
    kmeans_assign,
    add_centroid_distance,
)
from starsift.operators.clustering.summaries import (
    summarise_clusters,
    filter_valid_points,
)
from starsift.plans.checkpoints import materialize
from starsift.sources.files import validate_output_path
from starsift.sources.readers import read_points
from starsift.sources.reports import write_cluster_report
from starsift.sources.writers import write_csv, write_table

log = logging.getLogger(__name__)


def report_clusters(
    spark: SparkSession,
    points: str,
    k: int,
    output: str,
    width: int | None = None,
    rounds: int = 5,
    alpha: float = ALPHA,
    seed: int = 0,
    state: str | None = None,
) -> DataFrame:
    """Cluster with BFR and write per-round set sizes and cluster assignments (-1 for outliers).

    If a ``state`` directory is given, an interrupted run resumes after its last completed round.
    """
    require_at_least(1, k=k, rounds=rounds)
    validate_output_path(spark, output, points, *filter(None, [state]))
    clustering = bfr_cluster(
        _read_valid_points(spark, points, width), k, rounds, alpha, seed, state
    )
    labels = clustering.labels()
    write_cluster_report(clustering.round_stats(), labels, output)
    return labels


def store_kmeans(
    spark: SparkSession,
    points: str,
    k: int,
    output: str,
    width: int | None = None,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Run k-means and write the centroids; return each point's cluster and centroid distance."""
    require_at_least(1, k=k)
    validate_output_path(spark, output, points)
    valid_points = _read_valid_points(spark, points, width).drop("label")
    assignments = materialize(kmeans_assign(valid_points, k, seed, max_passes))
    centroids = write_table(summarise_clusters(assignments), output)
    return add_centroid_distance(assignments, centroids).drop("features")


def choose_cluster_count(
    spark: SparkSession,
    points: str,
    output: str,
    counts: tuple[int, ...] = (5, 10, 20, 40),
    width: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means for each k in ``counts`` and write its cost, silhouette score and NMI as CSV."""
    require_at_least(1, count=min(counts, default=0))
    validate_output_path(spark, output, points)
    scores = score_cluster_counts(
        _read_valid_points(spark, points, width), counts, seed
    )
    columns = ["k", "cost", "silhouette", "nmi", "is_best"]
    write_csv(scores.filter(F.col("cluster") == 0), output, columns, order_by=["k"])
    return scores


def _read_valid_points(spark: SparkSession, path: str, width: int | None) -> DataFrame:
    points = read_points(spark, path, keep_unnamed=True)
    width_col = F.col("width")
    is_valid = F.isnotnull("point_id") & F.forall("features", lambda x: is_finite(x))
    width_counts = points.groupBy(
        F.when(is_valid, F.array_size("features")).alias("width")
    ).count()
    rank_key = F.when(
        width_col == width if width else width_col > 0, F.struct("count", -width_col)
    )
    n_rows, most_common = width_counts.agg(F.sum("count"), F.max(rank_key)).first()
    n_valid, width = (
        (most_common[0], -most_common[1]) if most_common else (0, width or 1)
    )
    if n_rows and n_valid < n_rows:
        message = (
            "%d of %d points in %s lack an id or %d finite features, and are left out"
        )
        log.warning(message, n_rows - n_valid, n_rows, path, width)
    return filter_valid_points(points.dropna(subset="point_id"), width)
