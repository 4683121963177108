"""Incremental BFR clustering (Bradley, Fayyad and Reina, 1998).

Main clusters (the discard set) are the result. Side clusters (the compression set) are small groups
that match no main cluster yet, and retained points match no cluster at all. Summaries stay fixed
while a round's points are routed, so routing is parallel and independent of row order.
"""

from itertools import chain, islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.operators.clustering import assign
from starsift.operators.clustering.assign import ALPHA
from starsift.operators.clustering.kmeans import (
    OVERCLUSTERING_FACTOR,
    compress_retained,
    kmeans_without_outliers,
)
from starsift.operators.clustering.summaries import SUMMARY_SCHEMA, update_summaries
from starsift.plans.checkpoints import (
    mark_materialized,
    new_checkpoint_path,
    materialize,
    row_count,
)
from starsift.plans.ordering import number_rows
from starsift.sources import files
from starsift.sources.versioned import AppendTable, VersionedTable
from starsift.sources.writers import write_table

OUTLIER = -1
POINT_COLUMNS = ["point_id", "features"]
_ASSIGNMENT_SCHEMA = "point_id bigint, cluster int, features array<double>"


def assign_chunks(points: DataFrame, n_chunks: int = 5, seed: int = 0) -> DataFrame:
    """Add a random ``chunk`` from 1 to ``n_chunks``, equally sized with the remainder in the last.

    Only the ids and their hashes are sorted, to find the chunk boundaries.
    """
    require_at_least(1, n_chunks=n_chunks)
    id_hash = F.xxhash64(F.lit(seed), "point_id")
    numbered = number_rows(
        points.select(id_hash.alias("draw"), "point_id"), ["draw", "point_id"]
    )
    size = row_count(numbered) // n_chunks
    if not size:
        return points.withColumn("chunk", F.lit(n_chunks))
    bounds = numbered.filter(
        F.col("row_no").isin([size * n for n in range(1, n_chunks)])
    ).collect()
    bound_flags = (
        (id_hash > bound.draw)
        | ((id_hash == bound.draw) & (F.col("point_id") >= bound.point_id))
        for bound in bounds
    )
    return points.withColumn(
        "chunk", sum((flag.cast("int") for flag in bound_flags), F.lit(1))
    )


class ClusteringState:
    """Persisted clustering state, with one version per round.

    Main clusters have ids below ``k``. Each point's first cluster assignment is stored once,
    without its features. Later merges are tracked in each cluster's ``absorbed`` ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int,
        alpha: float = ALPHA,
        seed: int = 0,
    ):
        require_at_least(1, k=k)
        self.spark = spark
        self.k = k
        self.alpha = alpha
        self.seed = seed
        self.routed = AppendTable(spark, f"{folder}/routed", _ASSIGNMENT_SCHEMA)
        self.regrouped = AppendTable(spark, f"{folder}/regrouped", _ASSIGNMENT_SCHEMA)
        self.clusters = VersionedTable(
            spark, f"{folder}/clusters", f"{SUMMARY_SCHEMA}, absorbed array<int>"
        )
        self._is_main = F.col("cluster") < k

    def finished_rounds(self) -> int:
        """Return the number of committed rounds."""
        return self.clusters.next_version()

    def add_round(self, points: DataFrame, version: int, absorb: bool = False) -> None:
        """Run round ``version + 1``. With ``absorb``, merge side clusters into nearby main ones."""
        clusters = self.clusters.read(before=version)
        pages = assign.iter_summary_pages(clusters) if version else iter([])
        first_page = list(islice(pages, 1))
        if first_page and first_page[0].ids[0] < self.k:
            assigned = assign.assign_nearest(
                points, chain(first_page, pages), self.alpha, self.k
            )
            assigned = assigned.unionByName(
                self._retained(version), allowMissingColumns=True
            )
        else:
            pending = (
                points.select(*POINT_COLUMNS).union(self._retained(version))
                if version
                else points
            )
            assigned = kmeans_without_outliers(pending, self.k, self.seed)

        regrouped = compress_retained(
            self._record(assigned, version), self.k, self.seed + version
        )
        n_new = OVERCLUSTERING_FACTOR * self.k
        renumbered = regrouped.withColumn(
            "cluster", F.col("cluster") + self.k + version * n_new
        )
        # Recomputing the assignments is cheaper than persisting the features.
        members = assigned.unionByName(
            self.regrouped.write(renumbered, version), allowMissingColumns=True
        )
        fits_page = (
            sum(len(page.ids) for page in first_page) + n_new + self.k
            <= assign.PAGE_CLUSTERS
        )
        updated = update_summaries(
            clusters, members.dropna(subset="cluster"), fits_page
        )
        # Written last because this write commits the round.
        self.clusters.write(self._merge(updated, absorb, fits_page), version)

    def labels(self, absorb: bool = False) -> DataFrame:
        """Return ``point_id, cluster`` for all points so far; ``OUTLIER`` if in no main cluster.

        ``absorb`` previews the result of merging side clusters into nearby main ones.
        """
        n_rounds = self.finished_rounds()
        clusters = self.clusters.read(n_rounds)
        moves = assign.get_cluster_moves(self._absorb(clusters) if absorb else clusters)
        members = (
            self.routed.read(n_rounds)
            .union(self.regrouped.read(n_rounds))
            .drop("features")
            .dropna()
        )
        cluster = F.when(self._is_main, F.col("cluster")).otherwise(OUTLIER)
        retained = self._retained(n_rounds).select("point_id", F.lit(OUTLIER))
        return (
            assign.relabel(members, moves)
            .withColumn("cluster", cluster)
            .union(retained)
        )

    def round_stats(self) -> DataFrame:
        """Return the sizes of the main, side and retained sets after each committed round."""
        n_rounds = self.finished_rounds()
        rounds = self.spark.range(n_rounds, numPartitions=1).toDF("version")
        history = rounds.unionByName(
            self.clusters.history(n_rounds), allowMissingColumns=True
        ).unionByName(
            self.regrouped.ever_stored(n_rounds).filter(F.isnull("cluster")),
            allowMissingColumns=True,
        )
        main_points = F.sum(F.when(self._is_main, F.col("n_points")).otherwise(0))
        side_points = F.sum(F.when(~self._is_main, F.col("n_points")).otherwise(0))
        return history.groupBy(
            (F.col("version") + 1).cast("int").alias("round_no")
        ).agg(
            (main_points + side_points + F.count("point_id")).alias("n_loaded"),
            main_points.alias("main_points"),
            F.count_if(~self._is_main).alias("side_clusters"),
            side_points.alias("side_points"),
            F.count("point_id").alias("retained_points"),
        )

    def _retained(self, before: int) -> DataFrame:
        return (
            self.regrouped.written_in(before - 1)
            .filter(F.isnull("cluster"))
            .select(*POINT_COLUMNS)
        )

    def _record(self, assigned: DataFrame, version: int) -> DataFrame:
        """Persist the cluster assignments and return the unassigned points."""
        is_unassigned = F.isnull("cluster")
        metrics = Observation()
        pruned = assigned.withColumn(
            "features", F.when(is_unassigned, F.col("features"))
        )
        stored = self.routed.write(
            pruned.observe(metrics, F.count_if(is_unassigned).alias("left")), version
        )
        return mark_materialized(
            stored.filter(is_unassigned).select(*POINT_COLUMNS), metrics.get["left"]
        )

    def _merge(self, clusters: DataFrame, absorb: bool, fits_page: bool) -> DataFrame:
        """Merge nearby clusters, in a single task if they fit in one page.

        Each round adds a bounded number of clusters, so only very long runs exceed a page.
        """
        if fits_page:
            return assign.merge_page(clusters, self.k, self.alpha, absorb)
        clusters = materialize(clusters)
        side = assign.merge_compressed(clusters.filter(~self._is_main), self.alpha)
        merged = clusters.filter(self._is_main).unionByName(side)
        return self._absorb(merged) if absorb else merged

    def _absorb(self, clusters: DataFrame) -> DataFrame:
        main = clusters.filter(self._is_main)
        side = clusters.filter(~self._is_main)
        return assign.apply_moves(
            clusters, assign.absorb_compressed(side, main, self.alpha)
        )


def bfr_cluster(
    points: DataFrame,
    k: int,
    rounds: int = 5,
    alpha: float = ALPHA,
    seed: int = 0,
    state: str | None = None,
) -> ClusteringState:
    """Run BFR clustering on valid points, split into ``rounds`` random chunks.

    Pass the ``state`` directory of an interrupted run to resume after its last committed round.
    """
    spark = points.sparkSession
    state = state or new_checkpoint_path(spark, "clustering")
    clustering = ClusteringState(spark, state, k, alpha, seed)
    with_chunks = assign_chunks(points.select(*POINT_COLUMNS), rounds, seed)
    sizes = Observation()
    in_chunk = [F.col("chunk") == i + 1 for i in range(rounds)]
    observed = with_chunks.observe(
        sizes, *[F.count_if(c).alias(str(n)) for n, c in enumerate(in_chunk)]
    )
    chunked = write_table(
        observed, new_checkpoint_path(spark, "chunks"), partition_by=["chunk"]
    )
    settings = {"k": k, "rounds": rounds, "alpha": alpha, "seed": seed}
    files.record_or_validate_settings(
        spark, state, settings | {"n_points": sum(sizes.get.values())}
    )
    for version in range(clustering.finished_rounds(), rounds):
        chunk = mark_materialized(
            chunked.filter(in_chunk[version]).select(*POINT_COLUMNS),
            sizes.get[str(version)],
        )
        clustering.add_round(chunk, version, absorb=version + 1 == rounds)
    return clustering
