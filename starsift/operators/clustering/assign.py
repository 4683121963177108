"""Assign points and side clusters to their nearest cluster within a distance threshold.

A match requires a Mahalanobis distance (see ``shapes``) strictly below ``alpha * sqrt(width)``, and
ties go to the lowest cluster id. Summaries are broadcast, so points are never shuffled. Summaries
too large for one broadcast are paginated, at the cost of one pass over the rows per page. Side
clusters are matched to each other with a range join instead (see ``reach``).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.clustering.reach import Cells, find_nearest_clusters, plan_cells
from starsift.operators.clustering.shapes import Shapes, as_matrix
from starsift.operators.clustering.summaries import combine_summaries
from starsift.plans.checkpoints import materialize, row_count
from starsift.plans.joins import lookup

ALPHA = 2.0
MAIN, SIDE, RETAINED = "main", "side", "retained"
PAGE_CLUSTERS = 2_000
_MATCH_TYPE = "struct<is_side: boolean, distance: double, cluster: int>"


def assign_nearest(
    points: DataFrame,
    summaries: DataFrame | Iterable[Shapes],
    alpha: float = ALPHA,
    first_side: float = np.inf,
) -> DataFrame:
    """Add the nearest ``cluster`` and its ``distance``, or nulls if none is within the threshold.

    Clusters with ids >= ``first_side`` are only considered for points that match no lower id.
    """

    def match(page: Shapes, features: pa.ListArray) -> tuple:
        matrix = as_matrix(features)
        n_main = page.ids.searchsorted(first_side)
        indices, distance = page.part(slice(n_main)).nearest(matrix, alpha)
        unmatched = np.flatnonzero(indices < 0)
        side_idx, distance[unmatched] = page.part(slice(n_main, None)).nearest(
            matrix[unmatched], alpha
        )
        indices[unmatched] = np.where(side_idx < 0, side_idx, side_idx + n_main)
        return indices, distance, indices >= n_main

    pages = (
        iter_summary_pages(summaries) if isinstance(summaries, DataFrame) else summaries
    )
    matched = _find_best_match(points, F.col("features"), pages, match)
    return matched.select(*points.columns, "_match.cluster", "_match.distance")


def route_points(
    points: DataFrame, summaries: DataFrame, first_side: int, alpha: float = ALPHA
) -> DataFrame:
    """Add ``route, cluster, distance``, preferring main clusters over side clusters.

    Side clusters have ids >= ``first_side``. Points that match neither kind are retained.
    """
    cluster = F.col("cluster")
    route = (
        F.when(cluster < first_side, MAIN)
        .when(cluster >= first_side, SIDE)
        .otherwise(RETAINED)
    )
    routed = assign_nearest(points, summaries, alpha, first_side)
    return routed.select(*points.columns, route.alias("route"), "cluster", "distance")


def absorb_compressed(
    side: DataFrame, main: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Return a ``cluster, target`` mapping for side clusters whose centroid matches a main one."""
    centroids = side.select(
        F.col("cluster").alias("source"), F.col("centroid").alias("features")
    )
    matched = assign_nearest(centroids, main, alpha).select("source", "cluster")
    return materialize(matched).dropna().toDF("cluster", "target")


def merge_compressed(side: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Merge side clusters until no pair is within the threshold, tracking ids in ``absorbed``.

    Each pass merges mutual nearest neighbours and keeps the lower id.
    """
    side = materialize(with_absorbed(side))
    cells = plan_cells(side)
    while row_count(moves := _merge_pass(side, cells, alpha)):
        side = materialize(apply_moves(side, moves))
    return side


def merge_page(
    clusters: DataFrame, first_side: int, alpha: float, absorb: bool
) -> DataFrame:
    """Apply ``merge_compressed`` and optionally ``absorb_compressed`` logic to at most one page.

    All passes run lazily in a single task, as part of the job that reads the result.
    """

    def add_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if page := list(batches):
            table = pa.Table.from_batches(page).sort_by("cluster")
            targets = Shapes.from_table(table).final_ids(first_side, alpha, absorb)
            yield from table.append_column("_target", pa.array(targets)).to_batches()

    schema = clusters.withColumn("_target", F.col("cluster")).schema
    return _pool_by_target(clusters.coalesce(1).mapInArrow(add_targets, schema))


def with_absorbed(summaries: DataFrame) -> DataFrame:
    """Add an empty ``absorbed`` array column if it is missing."""
    if "absorbed" in summaries.columns:
        return summaries
    return summaries.withColumn("absorbed", F.array().cast("array<int>"))


def get_cluster_moves(summaries: DataFrame) -> DataFrame:
    """Return a ``cluster, target`` mapping from each ``absorbed`` id to its current cluster."""
    return summaries.select(F.explode("absorbed"), "cluster").toDF("cluster", "target")


def relabel(rows: DataFrame, moves: DataFrame, column: str = "cluster") -> DataFrame:
    """Replace each cluster id in ``column`` with its target in ``moves``, if it has one."""
    joined = lookup(rows, moves.toDF(column, "_target"), column, "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(
        *rows.columns
    )


def apply_moves(summaries: DataFrame, moves: DataFrame) -> DataFrame:
    """Merge the summary of each cluster in ``moves`` into that of its target."""
    return _pool_by_target(
        lookup(summaries, moves.toDF("cluster", "_target"), "cluster", "left")
    )


def iter_summary_pages(summaries: DataFrame) -> Iterator[Shapes]:
    """Yield the summaries in ascending id order, in pages of at most ``PAGE_CLUSTERS``."""
    remaining = shapes = summaries.select("cluster", "n_points", "centroid", "sd")
    while len(table := remaining.orderBy("cluster").limit(PAGE_CLUSTERS).toArrow()):
        page = Shapes.from_table(table)
        yield page
        if len(table) < PAGE_CLUSTERS:
            return
        shapes = materialize(shapes)
        remaining = shapes.filter(F.col("cluster") > int(page.ids[-1]))


def _pool_by_target(summaries: DataFrame) -> DataFrame:
    cluster = F.col("cluster")
    target = F.coalesce("_target", "cluster")
    absorbed = F.when(cluster != target, F.array_append("absorbed", cluster))
    updates = {"cluster": target, "absorbed": F.coalesce(absorbed, "absorbed")}
    return combine_summaries(with_absorbed(summaries).withColumns(updates))


def _merge_pass(side: DataFrame, cells: Cells, alpha: float) -> DataFrame:
    id_columns = "cluster", "nearest"
    pair_key = F.greatest(*id_columns).alias("cluster"), F.least(*id_columns).alias(
        "target"
    )
    pair_counts = find_nearest_clusters(side, cells, alpha).groupBy(*pair_key).count()
    return materialize(pair_counts.filter(F.col("count") == 2).drop("count"))


def _find_best_match(
    rows: DataFrame, value: Column, pages: Iterable[Shapes], match: Callable
) -> DataFrame:
    best = rows.withColumn("_match", F.lit(None).cast(_MATCH_TYPE))
    for page_no, page in enumerate(pages):
        previous = materialize(best) if page_no else best
        best = previous.withColumn(
            "_match", F.least("_match", _make_matcher(page, match)(value))
        )
    return best


def _make_matcher(page: Shapes, match: Callable) -> Callable[[Column], Column]:
    @F.arrow_udf(_MATCH_TYPE)
    def nearest_cluster(values: pa.Array) -> pa.Array:
        return page.as_matches(*match(page, values))

    return nearest_cluster
