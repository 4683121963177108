"""Per-partition k-means steps: reduce points to weighted centres and compute partial aggregates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starsift.operators.clustering.shapes import as_matrix
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
_WEIGHTED_PASSES = 10


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return np.stack([_squared_norms(points - centre) for centre in centres])


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    sq_dists = squared_distances(points, centres)
    return sq_dists.argmin(axis=0).astype(np.int32), sq_dists.min(axis=0)


def condense(
    batches: Batches, n_centres: int, seed: int, k: int | None = None
) -> Batches:
    """Reduce a partition's ``features, weight`` rows to at most ``n_centres`` weighted centres.

    If ``k`` is set, merge these down to ``k`` centres and refine with weighted Lloyd iterations.
    """
    rng = np.random.default_rng(abs(seed))
    coreset = []
    for batch in batches:
        parts = [*coreset, (as_matrix(batch["features"]), batch["weight"].to_numpy())]
        points, weights = map(np.concatenate, zip(*parts))
        coreset = [
            _weighted_means(
                points,
                weights,
                _kmeans_plus_plus_groups(points, weights, n_centres, rng),
            )
        ]
    for points, weights in coreset:
        centres, sizes = points, weights
        if k:
            centres = merge_centres(points, weights, k)
            for _ in range(_WEIGHTED_PASSES):
                centres, sizes = _weighted_means(
                    points, weights, nearest_centres(points, centres)[0]
                )
        yield pa.record_batch({"features": list(centres), "weight": sizes})


def partial_totals(batches: Batches, centres: np.ndarray) -> Batches:
    """Yield one row per partition with each centre's count, squared error and summed offsets."""
    totals = np.zeros((len(centres), 2 + centres.shape[1]))
    for batch in batches:
        points = as_matrix(batch["features"])
        nearest, sq_dists = nearest_centres(points, centres)
        for column, values in enumerate(
            [None, sq_dists, *(points - centres[nearest]).T]
        ):
            totals[:, column] += np.bincount(nearest, values, len(centres))
    yield pa.record_batch({"totals": [totals.ravel()]})


def merge_centres(centres: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Merge weighted centres down to ``k`` using Ward linkage (Ward, 1963)."""
    centres = centres.copy()
    sizes = sizes.astype(float)
    active = np.ones(len(centres), bool)
    nearest = np.zeros(len(centres), int)
    min_cost = np.zeros(len(centres))
    stale = active
    while active.sum() > k:
        for i in np.flatnonzero(stale):
            costs = (
                _squared_norms(centres - centres[i])
                * sizes
                * sizes[i]
                / (sizes + sizes[i])
            )
            costs[~active] = costs[i] = np.inf
            nearest[i], min_cost[i] = costs.argmin(), costs.min()
        i = min_cost.argmin()
        pair = [i, nearest[i]]
        centres[i], sizes[i] = (
            np.average(centres[pair], 0, sizes[pair]),
            sizes[pair].sum(),
        )
        active[pair[1]], min_cost[pair[1]] = False, np.inf
        stale = active & np.isin(nearest, pair)
    return centres[active]


def _kmeans_plus_plus_groups(
    points: np.ndarray, weights: np.ndarray, n_groups: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to its nearest k-means++ seed (Arthur and Vassilvitskii, 2007)."""
    groups = np.zeros(len(points), int)
    min_sq_dists = np.full(len(points), np.inf)
    sample_weights = weights
    for group in range(n_groups):
        cum_weights = np.cumsum(sample_weights)
        if not cum_weights[-1]:
            break
        sq_dists = _squared_norms(
            points - points[cum_weights.searchsorted(rng.random() * cum_weights[-1])]
        )
        groups[sq_dists < min_sq_dists] = group
        sample_weights = weights * np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return groups


def _weighted_means(
    points: np.ndarray, weights: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the weighted mean and total weight of each group.

    Summing offsets from the group's first point keeps the mean of identical points exact.
    """
    _, first_idx, groups = np.unique(groups, return_index=True, return_inverse=True)
    sizes = np.bincount(groups, weights)
    offsets = points - points[first_idx][groups]
    sums = np.column_stack(
        [np.bincount(groups, weights * column) for column in offsets.T]
    )
    return points[first_idx] + sums / sizes[:, None], sizes


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
