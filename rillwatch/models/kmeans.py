"""Deterministic k-means whose result does not depend on how the input is partitioned.

Centroids are initialized from the points with the lowest key hashes. Lloyd's algorithm then runs
over all points in parallel. Coordinates are quantized and summed as integers, so every sum is
exact regardless of the order in which tasks finish.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, rint, transform, xxhash64

SEEDING_POINTS = 2_000
NUM_INITIALIZATIONS = 8
MAX_ITERATIONS = 50
QUANTIZATION_SCALE = 2.0**24


def kmeans(
    rows: DataFrame, vector_col: str, key: str, num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Return up to ``num_clusters`` centroids for ``vector_col``, whose arrays must be of modest size."""
    quantized = transform(
        vector_col, lambda x: rint(x * QUANTIZATION_SCALE).cast("long")
    )
    points = rows.select(quantized.alias(vector_col), key)
    sample_df = points.orderBy(xxhash64(key, lit(seed)), key).limit(SEEDING_POINTS)
    sample = np.array([point for point, _ in sample_df.collect()])
    if not len(sample):
        return sample
    rng = np.random.default_rng(seed)
    initializations = (
        _init_kmeans_plus_plus(sample, num_clusters, rng)
        for _ in range(NUM_INITIALIZATIONS)
    )
    candidates = [
        _run_lloyd(centres, partial(_cluster_sums, sample))
        for centres in initializations
    ]
    best = min(
        candidates,
        key=lambda centres: _squared_distances(sample, centres).min(axis=1).sum(),
    )
    return (
        _run_lloyd(best, partial(_distributed_cluster_sums, points.drop(key)))
        / QUANTIZATION_SCALE
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def _init_kmeans_plus_plus(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centroids, weighting points by squared distance to the nearest one so far."""
    centres = points[[rng.integers(len(points))]].astype(float)
    while (
        len(centres) < num_clusters
        and (sq_dists := _squared_distances(points, centres).min(axis=1)).any()
    ):
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
        )
    return centres


def _run_lloyd(
    centres: np.ndarray, compute_sums: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        sums = compute_sums(centres)
        sums = sums[sums[:, -1] > 0]
        centres, previous_centres = sums[:, :-1] / sums[:, -1:], centres
        if np.array_equal(centres, previous_centres):
            break
    return centres


def _cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centroid: the sum of its assigned points, followed by their count."""
    membership = (
        _squared_distances(points, centres).argmin(axis=1)
        == np.arange(len(centres))[:, None]
    )
    return np.column_stack([membership @ points, membership.sum(axis=1)])


def _distributed_cluster_sums(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums = _cluster_sums(
                batch[0].flatten().to_numpy().reshape(len(batch), -1), centres
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    totals = (
        points.mapInArrow(compute_partial_sums, "cell long, part long")
        .groupBy("cell")
        .sum("part")
    )
    return np.array([total for _, total in sorted(totals.collect())]).reshape(
        len(centres), -1
    )
