"""Theil-Sen slope estimation: the median of all pairwise slopes in a series.

A pair's slope is below ``s`` if ``y - s * x`` decreases from the earlier point to the later one.
Counting these inversions brackets the median. Only the pairs within the bracket are enumerated,
and the median is selected from their actual slopes, so the result is exact for any series length.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Up to this many points, computing all pairwise slopes is faster than bracketing the median.
MAX_BRUTE_FORCE_POINTS = 500
SAMPLED_SLOPES_PER_POINT = 16
PAIR_BATCH_SIZE = 1 << 20


def median_slope(xs: Column, ys: Column) -> Column:
    """Return the Theil-Sen slope of arrays of at least two points with strictly increasing ``xs``."""

    @pandas_udf("double")
    def theil_sen_udf(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(map(theil_sen, x, y), dtype=float)

    return theil_sen_udf(xs, ys)


def theil_sen(x: np.ndarray, y: np.ndarray) -> float:
    """Return the median pairwise slope of a series, or NaN if any ``y`` value is not finite."""
    x = (x - x[0]).astype(float)
    if not np.isfinite(y).all():
        return np.nan
    if len(x) <= MAX_BRUTE_FORCE_POINTS:
        return float(np.median(_pairwise_slopes(x, y, *np.triu_indices(len(x), 1))))

    num_pairs = len(x) * (len(x) - 1) // 2
    median_ranks = np.array([(num_pairs - 1) // 2, num_pairs // 2])
    for low, high in _iter_median_brackets(x, y, median_ranks):
        num_below, values, counts = _slopes_between(x, y, low, high)
        if num_below <= median_ranks[0] and median_ranks[1] < num_below + counts.sum():
            middle_slopes = values[
                np.searchsorted(num_below + np.cumsum(counts), median_ranks, "right")
            ]
            if low <= middle_slopes[0] and middle_slopes[1] <= high:
                break
    return float(middle_slopes.mean())


def _pairwise_slopes(
    x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    return (y[j] - y[i]) / (x[j] - x[i])


def _iter_median_brackets(
    x: np.ndarray, y: np.ndarray, median_ranks: np.ndarray
) -> Iterator[tuple[float, float]]:
    """Yield widening intervals around the median of sampled slopes, ending with (-inf, inf)."""
    pairs = np.random.default_rng(0).integers(
        len(x), size=(2, SAMPLED_SLOPES_PER_POINT * len(x))
    )
    sample = np.sort(_pairwise_slopes(x, y, *pairs[:, pairs[0] != pairs[1]]))
    median_index = len(sample) // 2
    half_width = int(1.5 * len(sample) ** 0.5)
    low = sample[median_index - half_width]
    high = sample[median_index + half_width]
    estimated_pairs = 2 * median_ranks[0] * half_width / median_index
    while estimated_pairs > PAIR_BATCH_SIZE and low < high:
        midpoint = low / 2 + high / 2
        estimated_pairs = estimated_pairs / 2
        is_above_median = (
            _count_inversions(_argsort_by_intercept(x, y, midpoint, side=0))
            > median_ranks[0]
        )
        low, high = (low, midpoint) if is_above_median else (midpoint, high)
    yield low, high
    while half_width < median_index:
        yield sample[median_index - half_width], sample[median_index + half_width]
        half_width *= 4
    yield -np.inf, np.inf


def _slopes_between(
    x: np.ndarray, y: np.ndarray, low: float, high: float
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of slopes below the interval, and the distinct slopes in it with counts.

    The interval is [``low``, ``high``], widened slightly to allow for rounding error.
    """
    low_order = _argsort_by_intercept(x, y, low, side=-1)
    high_order = _argsort_by_intercept(x, y, high, side=1)
    num_below = _count_inversions(low_order)
    if low == high == 0:
        # A flatlined series has many zero-slope pairs, so count them without enumerating them.
        return (
            num_below,
            np.zeros(1),
            np.array([_count_inversions(high_order) - num_below]),
        )
    values, counts = np.empty(0), np.empty(0)
    for i, j in _iter_inverted_pairs(np.argsort(low_order)[high_order]):
        slopes = _pairwise_slopes(x, y, low_order[i], low_order[j])
        # Avoid double counting: rounding can invert a pair already counted as below the interval.
        num_below -= np.count_nonzero(low_order[i] > low_order[j])
        values, inverse_indices = np.unique(
            np.append(values, slopes), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(counts, np.ones(len(slopes))))
    return num_below, values, counts


def _argsort_by_intercept(
    x: np.ndarray, y: np.ndarray, slope: float, side: int
) -> np.ndarray:
    """Return the indices that sort the points by ``y - slope * x``.

    The slope is perturbed in the direction of ``side`` by more than the maximum rounding error.
    """
    if np.isinf(slope):
        return np.argsort(-np.sign(slope) * x)
    tolerance = max(
        8 * np.spacing(abs(slope) * x[-1]) / np.diff(x).min(), np.finfo(float).tiny
    )
    offset = -(slope + side * tolerance) * x
    # Break ties with the sum's rounding error (TwoSum), so large values still compare accurately.
    intercept = y + offset
    return np.lexsort(
        [(y - (intercept - (intercept - y))) + (offset - (intercept - y)), intercept]
    )


def _count_inversions(permutation: np.ndarray) -> int:
    return sum(int(counts.sum()) for *_, counts in _iter_inversion_blocks(permutation))


def _iter_inversion_blocks(permutation: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Find the inversions between the left and right block halves at each merge sort level.

    Yields the left-half indices, the right-half indices and, for each right-half index, the start
    offset and count of the left-half indices that follow it in its block.
    """
    for level in range(len(permutation).bit_length()):
        merged = permutation[np.argsort(permutation >> (level + 1), kind="stable")]
        is_right_half = (merged >> level) & 1 == 1
        right_indices = merged[is_right_half]
        left_starts = np.flatnonzero(is_right_half) - np.arange(len(right_indices))
        left_ends = ((right_indices >> (level + 1)) + 1) << level
        yield merged[
            ~is_right_half
        ], right_indices, left_starts, left_ends - left_starts


def _iter_inverted_pairs(permutation: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all inversions as (lower, higher) index pairs, about ``PAIR_BATCH_SIZE`` per batch."""
    batch = np.empty((2, 0), np.int64)
    for left_indices, right_indices, starts, counts in _iter_inversion_blocks(
        permutation
    ):
        split_points = np.flatnonzero(np.diff(np.cumsum(counts) // PAIR_BATCH_SIZE)) + 1
        for right, start, count in zip(
            *(np.split(a, split_points) for a in (right_indices, starts, counts))
        ):
            left_offsets = np.arange(count.sum()) + np.repeat(
                start - (np.cumsum(count) - count), count
            )
            batch = np.append(
                batch, [left_indices[left_offsets], np.repeat(right, count)], axis=1
            )
            if batch.shape[1] >= PAIR_BATCH_SIZE:
                yield batch
                batch = batch[:, :0]
    yield batch
