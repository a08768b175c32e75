"""A support vector machine (SVM) for strings, with a gap-weighted subsequence kernel.

Two strings are similar if they share subsequences, which are down-weighted for each character they
skip (Lodhi et al., 2002). An inserted character therefore weakens a match without breaking it.

The Nystrom method (Williams and Seeger, 2001) embeds each string using its kernel values against a
few *landmark* strings, so that a linear SVM can be trained on the embeddings. The model is a
weighted sum of landmarks, which reduces to one weight per subsequence, so scoring cost does not
depend on the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillwatch.llm.batches import group_starts
from rillwatch.llm.words import GOLDEN_GAMMA, mix64

# Each subsequence occurrence is packed into one integer sort key: string index, hash, gap.
FEATURE_BITS = 40
GAP_BITS = 2
MIN_EIGENVALUE = 1e-5
NEWTON_STEPS = 25


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths`` with at most ``max_gap`` skipped characters.

    Each skipped character multiplies an occurrence's weight by ``decay``. Start and end markers
    count as characters, and the kernel is normalised to 1 for identical strings.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gap: int = 2
    decay: float = 0.7

    def __post_init__(self):
        if not 0 <= self.max_gap < 1 << GAP_BITS:
            raise ValueError(f"max_gap must be from 0 to {(1 << GAP_BITS) - 1}")

    def features(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in sorted COO form: string index, subsequence hash, weight."""
        delimited_text = "".join(f"\x02{string}\x03" for string in strings)
        char_hashes = mix64(
            np.frombuffer(delimited_text.encode("utf-32-le"), "<u4").astype(np.uint64)
        )
        string_ids = np.arange(len(strings), dtype=np.uint64).repeat(
            [len(s) + 2 for s in strings]
        )
        occurrences = np.sort(
            np.concatenate(list(self._occurrences(char_hashes, string_ids)))
        )
        starts = group_starts(occurrences >> GAP_BITS)
        gaps = (occurrences & (1 << GAP_BITS) - 1).astype(np.intp)
        weights = np.add.reduceat(
            (self.decay ** np.arange(1 << GAP_BITS))[gaps], starts
        )
        distinct_keys = (occurrences[starts] >> GAP_BITS).view(np.int64)
        rows = distinct_keys >> FEATURE_BITS
        norms = np.sqrt(np.bincount(rows, weights**2))
        return rows, distinct_keys & (1 << FEATURE_BITS) - 1, weights / norms[rows]

    def _occurrences(
        self, char_hashes: np.ndarray, string_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        key_prefixes = string_ids << FEATURE_BITS + GAP_BITS
        for length in self.lengths:
            for offsets in combinations(range(1, length + self.max_gap), length - 1):
                span = max(offsets, default=0)
                count = max(len(char_hashes) - span, 0)
                hashes = char_hashes[:count] * GOLDEN_GAMMA
                for offset in offsets:
                    hashes += char_hashes[offset : offset + count]
                    hashes *= GOLDEN_GAMMA
                packed_keys = (
                    key_prefixes[:count]
                    | hashes >> 64 - FEATURE_BITS << GAP_BITS
                    | span + 1 - length
                )
                yield packed_keys[string_ids[:count] == string_ids[span : span + count]]


@dataclass(frozen=True)
class StringKernelSvm:
    """A trained SVM, with one weight for each of the landmarks' ``subsequences`` and a ``bias``."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return decision values: roughly >= 1 for the positive class and <= -1 for the negative."""
        rows, columns, values = _project(self.kernel, strings, self.subsequences)
        return self.bias + np.bincount(
            rows, values * self.weights[columns], len(strings)
        )


class NystromBasis:
    """An embedding whose dot products approximate the kernel, and are exact for ``landmarks``."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]):
        rows, features, values = kernel.features(landmarks)
        self._kernel = kernel
        self._subsequences, columns = np.unique(features, return_inverse=True)
        self._landmarks = np.zeros(
            (len(self._subsequences), len(landmarks)), np.float32
        )
        self._landmarks[columns, rows] = values
        eigenvalues, eigenvectors = np.linalg.eigh(self._landmarks.T @ self._landmarks)
        is_significant = eigenvalues > MIN_EIGENVALUE
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def embed(self, strings: Sequence[str]) -> np.ndarray:
        """Return the embedding matrix, with one row per string."""
        rows, columns, values = _project(self._kernel, strings, self._subsequences)
        split_indices = np.searchsorted(rows, np.arange(1, len(strings)))
        sparse_rows = zip(
            np.split(values.astype(np.float32), split_indices),
            np.split(columns, split_indices),
        )
        kernel_values = [
            weights @ self._landmarks[features] for weights, features in sparse_rows
        ]
        return np.array(kernel_values) @ self._whitening

    def train(
        self, strings: Sequence[str], signed_labels: np.ndarray, cost: float
    ) -> StringKernelSvm:
        """Train an SVM by minimising the squared L2 norm plus ``cost`` times the squared hinge loss."""
        samples = np.column_stack([self.embed(strings), np.ones(len(strings))])
        samples *= signed_labels[:, None]
        *coefficients, bias = _minimise_squared_hinge(samples, cost)
        weights = self._landmarks @ (
            self._whitening @ np.array(coefficients, np.float32)
        )
        return StringKernelSvm(self._kernel, self._subsequences, weights, float(bias))


def _project(
    kernel: SubsequenceKernel, strings: Sequence[str], subsequences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return only the features found in ``subsequences``, using their positions as column indices."""
    rows, features, values = kernel.features(strings)
    columns = (
        pc.index_in(features, value_set=pa.array(subsequences)).fill_null(-1).to_numpy()
    )
    matched_indices = np.flatnonzero(columns >= 0)
    return rows[matched_indices], columns[matched_indices], values[matched_indices]


def _minimise_squared_hinge(signed_samples: np.ndarray, cost: float) -> np.ndarray:
    """Solve the primal problem by Newton's method with step halving (Keerthi and DeCoste, 2005)."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * (np.maximum(1 - signed_samples @ weights, 0) ** 2).sum()
        )

    weights = np.zeros(signed_samples.shape[1])
    for _ in range(NEWTON_STEPS):
        support_vectors = signed_samples[signed_samples @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - weights
        previous_loss = objective(weights)
        weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(weights) > 0.999 * previous_loss:
            break
    return weights
