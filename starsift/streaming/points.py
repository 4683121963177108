"""Jobs that cluster a stream of points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.clustering.assign import ALPHA, assign_nearest
from starsift.operators.clustering.bfr import ClusteringState
from starsift.operators.clustering.summaries import (
    SUMMARY_SCHEMA,
    update_summaries,
    filter_valid_points,
)
from starsift.plans.checkpoints import materialize_and_split
from starsift.sources.versioned import AppendTable, StateTable, VersionedTable
from starsift.streaming.feeds import SourceLike, run_foreach_batch, resolve_source


def grow_clusters(
    spark: SparkSession,
    source: SourceLike,
    summaries: str,
    output: str,
    checkpoint: str,
    width: int,
    alpha: float = ALPHA,
) -> DataFrame:
    """Assign incoming points to nearby existing clusters and store unassigned points separately.

    Distances always use the first run's snapshot of the ``summaries`` table, so the result does not
    depend on arrival order. ``n_added`` counts the points added to each cluster.
    """
    clusters = StateTable(spark, f"{output}/clusters", SUMMARY_SCHEMA)
    retained = AppendTable(
        spark, f"{output}/retained", "point_id bigint, features array<double>"
    )
    snapshot = VersionedTable(spark, f"{checkpoint}/known", SUMMARY_SCHEMA)
    if not snapshot.next_version():
        snapshot.write(spark.read.schema(SUMMARY_SCHEMA).parquet(str(summaries)), 0)
    initial = snapshot.read()

    def process_batch(batch_df: DataFrame, version: int) -> None:
        points = filter_valid_points(batch_df, width).select("point_id", "features")
        unassigned, assigned = materialize_and_split(
            assign_nearest(points, initial, alpha), F.isnull("cluster")
        )
        retained.write(unassigned, version)
        clusters.write(
            update_summaries(
                clusters.read(before=version) if version else initial, assigned
            ),
            version,
        )

    stream = resolve_source(spark, source, "points")
    run_foreach_batch(
        stream, checkpoint, process_batch, settings={"width": width, "alpha": alpha}
    )
    current = clusters.read() if clusters.next_version() else initial
    initial_counts = initial.select("cluster", F.col("n_points").alias("at_start"))
    n_added = (F.col("n_points") - F.col("at_start")).alias("n_added")
    return current.join(initial_counts, "cluster").select(*clusters.columns, n_added)


def cluster_deliveries(
    spark: SparkSession,
    source: SourceLike,
    output: str,
    checkpoint: str,
    k: int,
    width: int,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Run one BFR round per micro-batch and return ``point_id, cluster`` for all points so far.

    Compression-set clusters stay separate in the stored state; they are merged into nearby main
    clusters only in the result.
    """
    clustering = ClusteringState(spark, output, k, alpha, seed)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        clustering.add_round(filter_valid_points(batch_df, width), version)

    settings = {"k": k, "width": width, "alpha": alpha, "seed": seed}
    run_foreach_batch(
        resolve_source(spark, source, "points"),
        checkpoint,
        process_batch,
        settings=settings,
    )
    return clustering.labels(absorb=True)
