"""Per-task kernels that cluster user factors into cones by direction and bound business scores."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _to_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_axis(batches: Batches, axes: np.ndarray) -> Batches:
    """Add each user's nearest ``cone`` and their unit vector's distance to its axis, ``spread``."""
    for batch in batches:
        unit_factors = normalise_rows(_to_matrix(batch["user_factors"]))
        cone = (unit_factors @ axes.T).argmax(axis=1)
        spread = np.linalg.norm(unit_factors - axes[cone], axis=1)
        yield batch.append_column("cone", pa.array(cone)).append_column(
            "spread", pa.array(spread)
        )


@dataclass(frozen=True)
class Cones:
    """Unit cone ``axes`` and ``radii``, each axis's maximum distance to its users' unit vectors."""

    axes: np.ndarray
    radii: np.ndarray

    def ceilings(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return an upper bound per business and cone on the score of a unit-norm user in it."""
        factors = _to_matrix(batch["business_factors"])
        return factors @ self.axes.T + np.outer(
            np.linalg.norm(factors, axis=1), self.radii
        )

    def highest_ceilings(self, batches: Batches, count: int) -> Batches:
        """Yield ``cone, ceiling`` for the top ``count`` upper bounds of each cone in this task."""
        top_bounds = np.empty((0, len(self.axes)))
        for batch in batches:
            top_bounds = np.sort(np.vstack([top_bounds, self.ceilings(batch)]), axis=0)[
                -count:
            ]
        cone = np.tile(np.arange(len(self.axes)), len(top_bounds))
        yield pa.record_batch({"cone": cone, "ceiling": top_bounds.ravel()})

    def shortlist(self, batches: Batches, cutoffs: np.ndarray) -> Batches:
        """Yield each business once for every ``cone`` where its upper bound meets the cutoff."""
        for batch in batches:
            business_indices, cone = np.nonzero(self.ceilings(batch) >= cutoffs)
            yield batch.take(business_indices).append_column("cone", pa.array(cone))
