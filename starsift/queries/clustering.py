"""Clustering queries over the points in a data directory.

Queries for individual BFR steps take their clusters from the manual labels: 0 to 9 form the
discard set (main clusters), higher labels form the compression set (side clusters) and negative
labels are outliers.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import clustering as jobs
from starsift.operators.clustering import assign, bfr, kmeans
from starsift.operators.clustering.summaries import (
    summarise_clusters,
    filter_valid_points,
)
from starsift.plans.checkpoints import new_checkpoint_path, materialize
from starsift.plans.joins import with_group_size
from starsift.sources.readers import load_table, table_path
from starsift.sources.writers import write_table
from starsift.streaming.feeds import backfill
from starsift.streaming.points import cluster_deliveries, grow_clusters

K = 10
POINT_WIDTH = 10
EMBEDDING_WIDTH = 64

_SUMMARIES_CTE_TEMPLATE = """
    WITH usable AS (
        SELECT * FROM {points}
        WHERE len(features) = {width} AND len([x FOR x IN features IF isfinite(x)]) = {width}
    ), cells AS (
        SELECT point_id, label, unnest(features) AS x, unnest(range({width})) AS i FROM usable
    ), dimensions AS (
        SELECT label, i, count(*) AS n_points, sum(x) AS total, sum(x * x) AS squares,
            if(min(x) = max(x), min(x), avg(x)) AS mean, if(min(x) = max(x), 0, stddev_pop(x)) AS sd
        FROM cells WHERE label IS NOT NULL GROUP BY label, i
    )
"""
_CLOSE_CLUSTERS_CTE_TEMPLATE = """, close AS (
        SELECT point_id, d.label AS cluster,
            sqrt(sum(CASE WHEN x = mean THEN 0 WHEN sd = 0 THEN 'inf'::DOUBLE
                ELSE ((x - mean) / sd) ^ 2 END)) AS distance
        FROM {cells} JOIN dimensions d USING (i)
        GROUP BY point_id, d.label HAVING distance < 2 * sqrt(count(*))
    )
"""
_POINT_SUMMARIES_CTE = _SUMMARIES_CTE_TEMPLATE.format(
    points="points", width=POINT_WIDTH
)
_ROUTED_POINTS_CTE = f"""{_POINT_SUMMARIES_CTE} {_CLOSE_CLUSTERS_CTE_TEMPLATE.format(cells="cells")}, routed AS (
        SELECT * FROM close WHERE cluster >= 0
        QUALIFY row_number()
            OVER (PARTITION BY point_id ORDER BY cluster >= {K}, distance, cluster) = 1
    )
"""


def point_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the points into five equal-sized chunks."""
    return bfr.assign_chunks(_load_points(spark, folder).select("point_id"))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's k-means cluster and distance to its centroid, and save the centroids."""
    output_path = new_checkpoint_path(spark, "centres")
    return jobs.store_kmeans(
        spark, table_path(folder, "points"), K, output_path, POINT_WIDTH
    )


def cluster_count_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return k-means clusters and scores for k = 5, 10, 20 and 40, and write a CSV report."""
    points_path = table_path(folder, "points")
    output_path = new_checkpoint_path(spark, "counts")
    return jobs.choose_cluster_count(spark, points_path, output_path, width=POINT_WIDTH)


def kmeans_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means with 50 clusters and flag points in singleton clusters as outliers."""
    return kmeans.flag_outliers(_load_points(spark, folder).drop("label"), K).drop(
        "features"
    )


LABEL_SUMMARIES_SQL = f"""{_POINT_SUMMARIES_CTE}
    SELECT label, n_points, list(total ORDER BY i) AS sums, list(squares ORDER BY i) AS sum_squares,
        list(mean ORDER BY i) AS centroid, list(sd ORDER BY i) AS sd
    FROM dimensions WHERE label >= 0 GROUP BY label, n_points
"""


def label_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, sums, sums of squares, centroid and standard deviation per cluster label."""
    labelled_df = _load_points(spark, folder).filter(F.col("label") >= 0)
    return summarise_clusters(labelled_df, "label").withColumnRenamed(
        "cluster", "label"
    )


_EMBEDDING_SUMMARIES_CTE = _SUMMARIES_CTE_TEMPLATE.format(
    points="(SELECT vec_id AS point_id, label, embedding::DOUBLE[] AS features FROM embeddings)",
    width=EMBEDDING_WIDTH,
)
NEAREST_EMBEDDING_SQL = f"""{_EMBEDDING_SUMMARIES_CTE} {_CLOSE_CLUSTERS_CTE_TEMPLATE.format(cells="cells")}
    SELECT point_id AS vec_id, cluster AS nearest, distance
    FROM usable LEFT JOIN close USING (point_id)
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster) = 1
"""


def nearest_embedding_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's nearest labelled cluster within the Mahalanobis distance threshold."""
    embeddings_df = load_table(spark, folder, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("features")
    )
    valid_df = filter_valid_points(embeddings_df, EMBEDDING_WIDTH)
    summaries_df = summarise_clusters(valid_df.filter(F.isnotnull("label")), "label")
    assigned_df = assign.assign_nearest(valid_df, summaries_df)
    return assigned_df.select("vec_id", F.col("cluster").alias("nearest"), "distance")


ROUTES_SQL = f"""{_ROUTED_POINTS_CTE}
    SELECT point_id,
        CASE WHEN cluster < {K} THEN 'main' WHEN cluster >= {K} THEN 'side'
            ELSE 'retained' END AS route,
        cluster, distance
    FROM usable LEFT JOIN routed USING (point_id) WHERE label IS NULL
"""


def route_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each unlabelled point to the discard, compression or retained set."""
    points_df = _load_points(spark, folder)
    summaries_df = summarise_clusters(points_df.filter(F.col("label") >= 0), "label")
    return assign.route_points(
        _filter_unlabelled(points_df), summaries_df, first_side=K
    ).drop("features")


def compress_retained_points(spark: SparkSession, folder: str) -> DataFrame:
    """Group unlabelled points that fit no discard-set cluster into new compression-set clusters.

    Also saves the summaries of the new clusters.
    """
    points_df = _load_points(spark, folder)
    assigned_df = materialize(
        assign.assign_nearest(
            _filter_unlabelled(points_df), _summarize_discard_set(points_df)
        )
    )
    retained_df = assigned_df.filter(F.isnull("cluster")).select(*bfr.POINT_COLUMNS)
    clustered_df = kmeans.compress_retained(retained_df, K)
    write_table(
        summarise_clusters(clustered_df.dropna(subset="cluster")),
        new_checkpoint_path(spark, "side"),
    )
    return clustered_df.select("point_id", F.col("cluster").alias("side_cluster"))


def merge_side_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Merge nearby compression-set clusters; return the merged label, size and centroid of each."""
    compression_set_df = summarise_clusters(
        _load_points(spark, folder).filter(F.col("label") >= K), "label"
    )
    label_col = F.explode(F.array_append("absorbed", F.col("cluster"))).alias("label")
    merged_df = assign.merge_compressed(compression_set_df)
    return merged_df.select(
        label_col, F.col("cluster").alias("merged_label"), "n_points", "centroid"
    )


_CS_CENTROIDS = (
    f"(SELECT label AS point_id, mean AS x, i FROM dimensions WHERE label >= {K})"
)
ASSIGNED_LABELS_SQL = f"""{_POINT_SUMMARIES_CTE} {_CLOSE_CLUSTERS_CTE_TEMPLATE.format(cells=_CS_CENTROIDS)}, targets AS (
        SELECT point_id AS label, first(cluster ORDER BY distance, cluster) AS target
        FROM close WHERE cluster BETWEEN 0 AND {K - 1} GROUP BY point_id
    ), final AS (
        SELECT point_id, if(label BETWEEN 0 AND {K - 1}, label, coalesce(target, -1)) AS cluster
        FROM usable LEFT JOIN targets USING (label) WHERE label IS NOT NULL
    )
    SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM final
"""


def absorb_side_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Merge compression-set clusters into nearby discard-set clusters.

    Saves the updated summaries and returns each labelled point's final cluster.
    """
    points_df = _load_points(spark, folder)
    discard_set_df, compression_set_df = _summarize_discard_and_compression_sets(
        points_df
    )
    cluster_mapping_df = assign.absorb_compressed(compression_set_df, discard_set_df)
    in_discard_set = F.col("cluster").between(0, K - 1)
    updated_df = assign.apply_moves(
        discard_set_df.union(compression_set_df), cluster_mapping_df
    ).filter(in_discard_set)
    write_table(updated_df, new_checkpoint_path(spark, "main"))
    labelled_df = points_df.select("point_id", F.col("label").alias("cluster")).dropna()
    relabelled_df = assign.relabel(labelled_df, cluster_mapping_df)
    final_df = relabelled_df.withColumn(
        "cluster", F.when(in_discard_set, F.col("cluster")).otherwise(bfr.OUTLIER)
    )
    return with_group_size(final_df, "cluster", "cluster_size")


def bfr_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's BFR cluster (-1 for outliers) and write a report."""
    output_path = new_checkpoint_path(spark, "clusters")
    return jobs.report_clusters(
        spark, table_path(folder, "points"), K, output_path, POINT_WIDTH
    )


def bfr_round_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discard, compression and retained set sizes after each of the five chunks."""
    return bfr.bfr_cluster(_load_points(spark, folder), K).round_stats()


UPDATED_CLUSTERS_SQL = f"""{_ROUTED_POINTS_CTE}, grown AS (
        SELECT coalesce(label, cluster) AS joined, i, count(*) FILTER (label IS NULL) AS n_added,
            count(*) AS n_points, sum(x) AS total, sum(x * x) AS squares
        FROM cells LEFT JOIN routed USING (point_id)
        WHERE joined BETWEEN 0 AND {K - 1} GROUP BY 1, 2
    )
    SELECT joined AS label, n_added, n_points, list(total ORDER BY i) AS sums,
        list(squares ORDER BY i) AS sum_squares
    FROM grown GROUP BY ALL
"""


def grow_clusters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the unlabelled points into the discard set and return the updated summaries."""
    summaries_path = new_checkpoint_path(spark, "known")
    write_table(_summarize_discard_set(_load_points(spark, folder)), summaries_path)
    points_feed = backfill(spark, table_path(folder, "points"), "points")
    unlabelled_feed = replace(points_feed, rows=_filter_unlabelled(points_feed.rows))
    output_path = new_checkpoint_path(spark, "grown")
    checkpoint_path = new_checkpoint_path(spark, "checkpoint")
    updated_df = grow_clusters(
        spark,
        unlabelled_feed,
        summaries_path,
        output_path,
        checkpoint_path,
        POINT_WIDTH,
    )
    return updated_df.selectExpr(
        "cluster AS label", "n_added", "n_points", "sums", "sum_squares"
    )


def bfr_clusters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's BFR cluster, processing each micro-batch as one chunk."""
    feed = backfill(spark, table_path(folder, "points"), "points")
    output_path = new_checkpoint_path(spark, "clustering")
    checkpoint_path = new_checkpoint_path(spark, "checkpoint")
    return cluster_deliveries(spark, feed, output_path, checkpoint_path, K, POINT_WIDTH)


def _load_points(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_points(load_table(spark, folder, "points"), POINT_WIDTH)


def _filter_unlabelled(points_df: DataFrame) -> DataFrame:
    return points_df.filter(F.isnull("label")).drop("label")


def _summarize_discard_set(points_df: DataFrame) -> DataFrame:
    return summarise_clusters(
        points_df.filter(F.col("label").between(0, K - 1)), "label"
    )


def _summarize_discard_and_compression_sets(
    points_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    summaries_df = materialize(
        summarise_clusters(points_df.filter(F.col("label") >= 0), "label")
    )
    return summaries_df.filter(F.col("cluster") < K), summaries_df.filter(
        F.col("cluster") >= K
    )
