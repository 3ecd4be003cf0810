"""Spherical (cosine) k-means steps for batches of sparse rows, each given as a list of feature bucket indices."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round similarities so that floating-point summation order cannot break ties between centroids.
_DECIMALS = 9


@dataclass(frozen=True)
class CosineClusters:
    """Per-bucket feature ``weights`` shared by all rows, and unit-length centroids (all zeros for an empty cluster)."""

    weights: np.ndarray
    centres: np.ndarray

    @property
    def empty(self) -> np.ndarray:
        """Indices of the clusters that have no centroid."""
        return np.flatnonzero(~self.centres.any(axis=1))

    def seeded_from(
        self, rows: pa.ListArray, ranks: np.ndarray, is_complete: bool
    ) -> CosineClusters:
        """Seed each empty cluster with the row least similar to the current centroids, breaking ties by lowest rank.

        ``rows`` must be the leading rows of a table sorted by similarity and rank. Unless they cover the whole
        table (``is_complete``), seeding stops once a row outside the batch could be the next seed. A row
        identical to an existing centroid is never used as a seed.
        """
        row_indices, buckets, values = self._unit_vectors(rows)
        centroids = self.centres.copy()
        similarity = self.likeness(rows)
        cutoff = similarity[-1], ranks[-1]
        for cluster_id in self.empty:
            seed_index = np.lexsort([ranks, similarity])[0]
            centroid = centroids[cluster_id]
            if (
                similarity[seed_index] >= 1
                or not is_complete
                and (similarity[seed_index], ranks[seed_index]) > cutoff
            ):
                break
            seed_mask = row_indices == seed_index
            centroid[buckets[seed_mask]] = values[seed_mask]
            similarity = np.maximum(
                similarity,
                np.bincount(row_indices, values * centroid[buckets], len(rows)).round(
                    _DECIMALS
                ),
            )
        return CosineClusters(self.weights, centroids)

    def likeness(self, rows: pa.ListArray) -> np.ndarray:
        """Return each row's cosine similarity to its nearest centroid, or infinity if it has no weighted buckets."""
        has_weight, similarities = self._cosines(rows)
        return np.where(has_weight, similarities.max(axis=0), np.inf)

    def nearest(self, rows: pa.ListArray) -> np.ndarray:
        """Return each row's nearest cluster index, or -1 if it has no weighted buckets."""
        has_weight, similarities = self._cosines(rows)
        return np.where(has_weight, similarities.argmax(axis=0), -1)

    def sums(self, rows: pa.ListArray, assignments: np.ndarray) -> np.ndarray:
        """Sum the normalized rows by assigned cluster, in the layout of the flattened centroid matrix."""
        row_indices, buckets, values = self._unit_vectors(rows)
        return np.bincount(
            assignments[row_indices] * len(self.weights) + buckets,
            values,
            self.centres.size,
        )

    def moved_to(self, sums: np.ndarray) -> CosineClusters:
        totals = sums.reshape(self.centres.shape)
        return CosineClusters(
            self.weights,
            totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-300),
        )

    def _cosines(self, rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with weighted buckets, and the centroid-by-row cosine similarity matrix."""
        row_indices, buckets, values = self._unit_vectors(rows)
        similarities = np.stack(
            [
                np.bincount(row_indices, values * centroid[buckets], len(rows))
                for centroid in self.centres
            ]
        )
        return np.bincount(row_indices, minlength=len(rows)) > 0, similarities.round(
            _DECIMALS
        )

    def _unit_vectors(
        self, rows: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the L2-normalized rows in COO format (row index, bucket, value), omitting zero-weight entries."""
        row_indices = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        buckets = rows.flatten().to_numpy()
        has_weight = self.weights[buckets] > 0
        row_indices = row_indices[has_weight]
        buckets = buckets[has_weight]
        values = self.weights[buckets]
        return (
            row_indices,
            buckets,
            values / np.sqrt(np.bincount(row_indices, values**2))[row_indices],
        )
