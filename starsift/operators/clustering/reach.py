"""Spatial range join that compares each cluster only with candidates within its search radius.

A k-d tree partitions space into cells with equal numbers of centroids. Each cluster is a build row
in the cell containing its centroid, and a probe row in every cell its radius overlaps. Distances
are scaled by the probe's standard deviation, so a pair is found whenever either cluster's radius
covers the other's centroid.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.clustering.shapes import as_matrix, scaled_distance
from starsift.plans.checkpoints import row_count
from starsift.plans.tasks import register_pickle_by_value, task_count

register_pickle_by_value(__name__)

CELL_CLUSTERS = 200
# Cell boundaries are estimated from a sample: clusters per cell, and a cap on total sampled values.
SAMPLES_PER_CELL = 16
MAX_SAMPLED_VALUES = 4_000_000
CLUSTERS_PER_TASK = 2_000
_MAX_VALUES_PER_BATCH = 2_000_000
_MAX_PROBES_PER_BATCH = 200_000
_CELL_ASSIGNMENT_SCHEMA = "cluster int, centroid array<double>, sd array<double>, cell bigint, is_visit boolean"

Batches = Iterator[pa.RecordBatch]


class Cells(NamedTuple):
    """A complete k-d tree. Node ``i`` sends lower values to ``2i + 1`` and higher to ``2i + 2``."""

    dimensions: np.ndarray
    borders: np.ndarray

    def touched(
        self, means: np.ndarray, radii: np.ndarray, hashes: np.ndarray
    ) -> tuple:
        """Return the row index, cell and primary-cell flag for every cell that a row overlaps.

        ``hashes`` break ties for means that lie exactly on a boundary.
        """
        row = np.arange(len(means))
        node = np.zeros(len(means), np.int64)
        is_primary = np.ones(len(means), bool)
        for level in range(len(self.borders).bit_length()):
            index = row, self.dimensions[node]
            offset = means[index] - self.borders[node]
            radius = radii[index]
            goes_right = np.where(
                offset == 0, hashes[row] >> level & 1 == 1, offset > 0
            )
            straddles = np.abs(offset) <= radius
            node = np.append(
                2 * node + 1 + goes_right, (2 * node + 2 - goes_right)[straddles]
            )
            row = np.append(row, row[straddles])
            is_primary = np.append(is_primary, ~straddles[straddles])
        return row, node, is_primary


def plan_cells(summaries: DataFrame) -> Cells:
    """Build a k-d tree with about ``CELL_CLUSTERS`` materialized summaries per cell.

    The cells only affect how the join is partitioned, not its result.
    """
    n_clusters = row_count(summaries)
    if n_clusters <= CELL_CLUSTERS:
        return Cells(np.int64([]), np.float64([]))
    max_cells = MAX_SAMPLED_VALUES // (
        2 * len(summaries.first().centroid) * SAMPLES_PER_CELL
    )
    n_cells = 2 ** int(
        math.log2(max(min(2 * n_clusters // CELL_CLUSTERS, max_cells), 1))
    )
    hash_ordered = summaries.select("cluster", "centroid", "sd").orderBy(
        F.xxhash64("cluster")
    )
    [sample] = (
        hash_ordered.limit(n_cells * SAMPLES_PER_CELL)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    means = as_matrix(sample["centroid"])
    sds = as_matrix(sample["sd"])

    node_rows = [np.arange(len(means))]
    cells = Cells(np.zeros(n_cells - 1, np.int64), np.zeros(n_cells - 1))
    for node in range(n_cells - 1):
        rows = node_rows[node]
        # Split where the means vary most relative to cluster spread, so few cross the boundary.
        between_sd = means[rows].std(axis=0)
        within_sd = np.median(sds[rows], axis=0)
        dimension = (
            between_sd / (within_sd + 1e-3 * between_sd.max() + np.finfo(float).tiny)
        ).argmax()
        rows = rows[np.argsort(means[rows, dimension])]
        node_rows += np.array_split(rows, 2)
        cells.dimensions[node], cells.borders[node] = dimension, np.median(
            means[rows, dimension]
        )
    return cells


def find_nearest_clusters(
    summaries: DataFrame, cells: Cells, alpha: float
) -> DataFrame:
    """Return ``cluster, nearest`` for materialized summaries with a neighbour within the threshold.

    The distance between two clusters is the smaller of the distances from each centroid to the
    other cluster. Ties go to the lowest id.
    """
    n_tasks = task_count(
        summaries.sparkSession, row_count(summaries), CLUSTERS_PER_TASK
    )
    candidates = (
        summaries.select(
            "cluster", "centroid", "sd", F.xxhash64("cluster").alias("draw")
        )
        .mapInArrow(partial(_assign_to_cells, cells, alpha), _CELL_ASSIGNMENT_SCHEMA)
        .repartition(n_tasks, "cell")
        .sortWithinPartitions("cell", "is_visit", "cluster")
        .mapInArrow(
            partial(_find_nearest_in_cells, alpha),
            "cluster int, distance double, nearest int",
        )
    )
    best = F.min(F.struct("distance", "nearest"))["nearest"]
    return candidates.groupBy("cluster").agg(best.alias("nearest"))


def _assign_to_cells(cells: Cells, alpha: float, batches: Batches) -> Batches:
    # Limit the batch size, since a wide cluster may overlap every cell.
    step = _MAX_PROBES_PER_BATCH // (len(cells.borders) + 1) + 1
    for batch in (
        b.slice(start, step) for b in batches for start in range(0, len(b), step)
    ):
        means = as_matrix(batch["centroid"])
        sds = as_matrix(batch["sd"])
        # Pad the radius slightly so that floating-point rounding cannot drop a pair.
        radii = sds * (alpha * math.sqrt(means.shape[1]) * (1 + 1e-9))
        row, cell, is_primary = cells.touched(means, radii, batch["draw"].to_numpy())
        replicated = batch.drop_columns("draw").take(np.append(row[is_primary], row))
        replicated = replicated.append_column(
            "cell", pa.array(np.append(cell[is_primary], cell))
        )
        yield replicated.append_column(
            "is_visit", pa.array(np.arange(len(replicated)) >= len(batch))
        )


def _find_nearest_in_cells(alpha: float, batches: Batches) -> Batches:
    """Buffer each cell's build rows, which sort first, then stream any number of probe rows."""
    for _, cell_batches in groupby(
        _split_batches_by_group(batches), key=lambda b: b["cell"][0].as_py()
    ):
        build_batches = []
        for batch in cell_batches:
            if not batch["is_visit"][0].as_py():
                build_batches.append(batch)
            elif build_batches:
                [build] = (
                    pa.Table.from_batches(build_batches).combine_chunks().to_batches()
                )
                yield from _find_nearest_matches(build, batch, alpha)


def _split_batches_by_group(batches: Batches) -> Batches:
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_visit"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(group_keys)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def _find_nearest_matches(
    build: pa.RecordBatch, probe: pa.RecordBatch, alpha: float
) -> Batches:
    """Yield each build row's nearest probe row within the threshold, and vice versa.

    Both inputs must be sorted by ascending cluster id.
    """
    means = as_matrix(build["centroid"])
    step = _MAX_VALUES_PER_BATCH // means.size + 1
    for chunk in (probe.slice(start, step) for start in range(0, len(probe), step)):
        offsets = means - as_matrix(chunk["centroid"])[:, None]
        distances = scaled_distance(offsets, as_matrix(chunk["sd"])[:, None])
        probe_ids = chunk["cluster"].to_numpy()
        build_ids = build["cluster"].to_numpy()
        distances[probe_ids[:, None] == build_ids] = np.inf
        for ids, other_ids, matrix in (probe_ids, build_ids, distances), (
            build_ids,
            probe_ids,
            distances.T,
        ):
            min_distance = matrix.min(axis=1)
            nearest = other_ids[matrix.argmin(axis=1)]
            candidates = pa.record_batch(
                {"cluster": ids, "distance": min_distance, "nearest": nearest}
            )
            yield candidates.filter(min_distance < alpha * math.sqrt(means.shape[1]))
