"""Inverted-file (IVF) cells: cluster vectors by cosine similarity and pick the cells to probe."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import flatten_values
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_KMEANS_ITERATIONS = 10
_MAX_SCORES_PER_BATCH = 1_000_000


class Cells(NamedTuple):
    """Centroids and per-cell row counts for vectors of the same dimension."""

    centres: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> "Cells":
        """Fit spherical k-means to a sample, which must already be shuffled."""
        sample = _normalize_vectors(sample)
        cells = cls(sample[:n_cells], np.zeros(n_cells))
        for _ in range(_KMEANS_ITERATIONS):
            labels = cells.nearest(sample)
            sums = np.zeros(cells.centres.shape)
            np.add.at(sums, labels, sample)
            cells = cls(
                _normalize_vectors(sums), np.bincount(labels, minlength=n_cells)
            )
        return cells

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector."""
        return np.concatenate(
            [scores.argmax(axis=1) for scores in self._scores(vectors)]
        )

    def rankings(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all cell indices by descending similarity, one batch of queries at a time."""
        return (np.argsort(-scores, kind="stable") for scores in self._scores(queries))

    def route(
        self, queries: np.ndarray, n_probes: int, min_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return the flattened cell indices to probe and the number of cells per query.

        Each query probes its ``n_probes`` nearest cells, plus more if needed to cover ``min_rows``.
        """
        probed_cells, probe_counts = [], []
        for ranking in self.rankings(queries):
            sizes = self.n_rows[ranking]
            probe_mask = sizes.cumsum(axis=1) - sizes < min_rows
            probe_mask[:, :n_probes] = True
            probed_cells.append(ranking[probe_mask])
            probe_counts.append(probe_mask.sum(axis=1))
        return np.concatenate(probed_cells), np.concatenate(probe_counts)

    def _scores(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = _MAX_SCORES_PER_BATCH // len(self.centres) + 1
        for start in range(0, len(vectors), batch_size):
            yield _normalize_vectors(
                vectors[start : start + batch_size]
            ) @ self.centres.T


def group_by_width(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Group ``width, vector`` rows by width, yielding the width, its rows and a vector matrix."""
    for width in pc.unique(rows["width"]).to_pylist():
        group = rows.filter(pc.equal(rows["width"], width))
        yield width, group, flatten_values(group["vector"]).reshape(-1, width)


def get_cells(cells_by_width: dict[int, tuple], width: int) -> Cells:
    """Look up the cells for ``width``, falling back to a single cell if there are none."""
    return Cells(*cells_by_width.get(width, (np.zeros((1, width)), np.zeros(1))))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(tiny)
