"""K-means with deterministic initialization, for points with two or three standardized features.

MLlib samples its initial centroids per partition, so its clusters depend on how the input is partitioned. This
implementation first aggregates the points onto a fixed grid and tries several initializations on that bounded
summary. The best result is then refined on the full dataset, which takes a few passes instead of dozens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 200
NUM_RANDOM_STARTS = 10

# The grid has 129 cells per dimension. Out-of-range values are clamped to the outermost cells.
_CELLS_PER_DEVIATION = 16
_GRID_DEVIATIONS = 4

# Round results so that floating-point summation order cannot break ties between equally good solutions.
_DECIMALS = 10


def nearest_centre(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``cluster``."""

    def build_candidate(index: int, centroid: list[float]) -> Column:
        distance = sum(
            (F.col(name) - value) ** 2
            for name, value in zip(feature_cols, centroid, strict=True)
        )
        return F.struct(distance.alias("distance"), F.lit(index).alias("cluster"))

    return F.array_min(
        F.array(
            *(
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids.tolist())
            )
        )
    )


def fit_centres(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, tolerance: float = 0.002
) -> np.ndarray:
    """Fit ``k`` centroids, sorted ascending, or fewer if there are fewer than ``k`` distinct points.

    ``points_df`` must be non-empty and materialized. The fit has converged once the fraction of points
    reassigned in an iteration is at most ``tolerance``.
    """
    prev_centroids = None
    centroids = _fit_on_grid(points_df, feature_cols, k)
    for _ in range(MAX_ITERATIONS):
        means, reassigned_fraction = _run_lloyd_step(
            points_df, feature_cols, k, centroids, prev_centroids
        )
        if reassigned_fraction <= tolerance and len(means) == len(centroids) == len(
            prev_centroids
        ):
            break
        prev_centroids, centroids = centroids, means
    return centroids


def _run_lloyd_step(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    centroids: np.ndarray,
    prev_centroids: np.ndarray | None,
) -> tuple[np.ndarray, float]:
    """Return the cluster means and the fraction of points reassigned since ``prev_centroids``.

    If there are fewer than ``k`` clusters, the point farthest from its centroid seeds a new one.
    """
    prev_cluster = (
        F.lit(-1)
        if prev_centroids is None
        else nearest_centre(feature_cols, prev_centroids)["cluster"]
    )
    cluster_stats = (
        points_df.withColumn("nearest", nearest_centre(feature_cols, centroids))
        .groupBy("nearest.cluster")
        .agg(
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.max(F.array("nearest.distance", *feature_cols)).alias("edge"),
            F.count_if(F.col("nearest.cluster") != prev_cluster).alias("moved"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    means = [cluster.mean for cluster in cluster_stats]
    max_distance, *farthest_point = max(cluster.edge for cluster in cluster_stats)
    if len(means) < k and max_distance > 10 ** (-2 * _DECIMALS):
        means.append(farthest_point)
    reassigned_fraction = sum(cluster.moved for cluster in cluster_stats) / sum(
        cluster.size for cluster in cluster_stats
    )
    return np.unique(np.round(means, _DECIMALS), axis=0), reassigned_fraction


def _fit_on_grid(
    points_df: DataFrame, feature_cols: Sequence[str], k: int
) -> np.ndarray:
    """Return the lowest-cost centroids for the grid cells, across per-feature quantile and random initializations."""
    bound = F.lit(_GRID_DEVIATIONS)
    cell_keys = [
        F.floor(F.greatest(-bound, F.least(bound, name)) * _CELLS_PER_DEVIATION)
        for name in feature_cols
    ]
    summary_df = points_df.groupBy(*cell_keys).agg(
        F.array(*map(F.avg, feature_cols), F.count("*")).alias("summary")
    )
    cells = np.unique(
        np.round(
            [row.summary for row in summary_df.select("summary").collect()], _DECIMALS
        ),
        axis=0,
    )
    positions, weights = cells[:, :-1], cells[:, -1]

    initial_labels = []
    for order in np.argsort(positions, axis=0, kind="stable").T:
        quantile_labels = np.empty(len(order), int)
        quantile_labels[order] = (
            (np.cumsum(weights[order]) - weights[order] / 2) * k // weights.sum()
        )
        initial_labels.append(quantile_labels)
    for sampled_centroids in np.random.default_rng(0).choice(
        positions, (NUM_RANDOM_STARTS, k)
    ):
        initial_labels.append(
            _squared_distances(positions, sampled_centroids).argmin(axis=1)
        )
    return min(
        (_run_weighted_lloyd(positions, weights, labels) for labels in initial_labels),
        key=lambda result: result[0],
    )[1]


def _squared_distances(positions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((positions[:, None] - centroids) ** 2).sum(axis=2)


def _run_weighted_lloyd(
    positions: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on weighted grid cells and return the final mean squared distance and centroids."""
    for _ in range(MAX_ITERATIONS):
        centroids = np.array(
            [
                np.average(positions, 0, weights * (labels == label))
                for label in np.unique(labels)
            ]
        )
        distances = _squared_distances(positions, centroids)
        if np.array_equal(labels, distances.argmin(axis=1)):
            break
        labels = distances.argmin(axis=1)
    cost = np.average(distances.min(axis=1), weights=weights)
    return cost.round(_DECIMALS), np.unique(centroids.round(_DECIMALS), axis=0)
