"""NumPy representation of a bounded page of cluster summaries, with batched distance computations.

Distances are Mahalanobis distances with a diagonal covariance: Euclidean after dividing each
dimension by the cluster's standard deviation. In a zero-variance dimension, an equal value
contributes 0 and any other value makes the distance infinite.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def scaled_distance(offsets: np.ndarray, sd: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row of ``offsets`` after dividing by ``sd``."""
    with np.errstate(divide="ignore", over="ignore"):
        scaled = np.divide(offsets, sd, out=np.zeros_like(offsets), where=offsets != 0)
        return np.sqrt(np.einsum("...j,...j->...", scaled, scaled))


class Shapes(NamedTuple):
    """Cluster summaries as parallel arrays, sorted by ascending id."""

    ids: np.ndarray
    sizes: np.ndarray
    centroids: np.ndarray
    sds: np.ndarray

    @classmethod
    def from_table(cls, summaries: pa.Table) -> "Shapes":
        """Create an instance from a non-empty Arrow table of summaries."""
        batch = summaries.sort_by("cluster").combine_chunks().to_batches()[0]
        ids = batch["cluster"].to_numpy()
        sizes = batch["n_points"].to_numpy()
        return cls(ids, sizes, as_matrix(batch["centroid"]), as_matrix(batch["sd"]))

    def part(self, indices: slice) -> "Shapes":
        """Return a slice of the clusters."""
        return Shapes(*(column[indices] for column in self))

    def nearest(
        self, points: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest cluster index (-1 if beyond the threshold) and distance."""
        clusters = zip(self.centroids, self.sds)
        distances = (scaled_distance(points - mean, sd) for mean, sd in clusters)
        return self._smallest(distances, len(points), alpha)

    def nearest_by_gap(
        self, others: "Shapes", alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``nearest`` for clusters, using the smaller of a pair's two directed distances."""

        def distances_to(index: int) -> np.ndarray:
            offsets = others.centroids - self.centroids[index]
            distance = np.minimum(
                scaled_distance(offsets, self.sds[index]),
                scaled_distance(offsets, others.sds),
            )
            return np.where(others.ids == self.ids[index], np.inf, distance)

        return self._smallest(
            map(distances_to, range(len(self.ids))), len(others.ids), alpha
        )

    def _smallest(
        self, distances, n_rows: int, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        min_distance = np.full(n_rows, alpha * np.sqrt(self.centroids.shape[1]))
        indices = np.full(n_rows, -1)
        for index, distance in enumerate(distances):
            is_closer = distance < min_distance
            min_distance[is_closer], indices[is_closer] = distance[is_closer], index
        return indices, min_distance

    def as_matches(
        self, indices: np.ndarray, distance: np.ndarray, is_side: np.ndarray
    ) -> pa.StructArray:
        """Build ``is_side, distance, cluster`` structs, null where no cluster matched."""
        fields = [is_side, distance, self.ids[indices]]
        names = ["is_side", "distance", "cluster"]
        return pa.StructArray.from_arrays(fields, names, mask=pa.array(indices < 0))

    def final_ids(self, first_side: int, alpha: float, absorb: bool) -> np.ndarray:
        """Return each cluster's id after merging side clusters with each other.

        With ``absorb``, side clusters are then merged into nearby main clusters.
        """
        n_main = self.ids.searchsorted(first_side)
        main = self.part(slice(n_main))
        side, merged_idx = self.part(slice(n_main, None))._merged(alpha)
        targets = side.ids
        if absorb:
            main_idx, _ = main.nearest(side.centroids, alpha)
            targets = np.where(main_idx < 0, targets, self.ids[main_idx])
        return np.concatenate([main.ids, targets[merged_idx]])

    def _merged(self, alpha: float) -> tuple["Shapes", np.ndarray]:
        """Merge mutual nearest neighbours within the threshold until none remain.

        Returns the merged clusters and each original cluster's index among them.
        """
        shapes = self
        merged_idx = np.arange(len(self.ids))
        while True:
            neighbour, _ = shapes.nearest_by_gap(shapes, alpha)
            indices = np.arange(len(neighbour))
            is_mutual = (neighbour >= 0) & (neighbour[neighbour] == indices)
            if not is_mutual.any():
                return shapes, merged_idx
            neighbour = np.where(is_mutual, neighbour, indices)
            roots, inverse = np.unique(
                np.minimum(indices, neighbour), return_inverse=True
            )
            shapes = shapes._pooled(roots, neighbour[roots])
            merged_idx = inverse[merged_idx]

    def _pooled(self, a: np.ndarray, b: np.ndarray) -> "Shapes":
        n_added = np.where(a == b, 0, self.sizes[b])
        sizes = self.sizes[a] + n_added
        weight = (n_added / sizes)[:, None]
        delta = self.centroids[b] - self.centroids[a]
        variance = (1 - weight) * (
            self.sds[a] ** 2 + weight * delta**2
        ) + weight * self.sds[b] ** 2
        return Shapes(
            self.ids[a], sizes, self.centroids[a] + weight * delta, np.sqrt(variance)
        )
