"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rillwatch.llm.batches import Columns, binary_array, list_array, lengths_to_offsets
from rillwatch.llm.words import Words, hash_tuples, hash_windows, mix64

FINGERPRINT_SCHEMA = (
    "n_shingles long, set_key binary, bands array<long>, signature binary"
)
MAX_PERMUTATIONS = 288
# Probability that a pair exactly at the threshold shares no band. It drops quickly above that.
FALSE_NEGATIVE_RATE = 1e-6
# Reject a candidate pair if its estimate is this many standard deviations below the threshold.
MARGIN_SIGMAS = 5.5


@dataclass(frozen=True)
class MinHash:
    """Finds sets of ``width``-word shingles with a Jaccard similarity of at least ``threshold``.

    LSH band keys use the full MinHash values. Signatures keep only the lowest ``bits`` of each.
    """

    width: int = 5
    threshold: float = 0.8
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or not 0 < self.threshold <= 1
            or self.width < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, threshold in (0, 1] and width positive"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective ``(bands, rows per band)`` that meets ``FALSE_NEGATIVE_RATE``."""
        for rows_per_band in range(16, 0, -1):
            band_miss_prob = max(1 - self.threshold**rows_per_band, FALSE_NEGATIVE_RATE)
            num_bands = math.ceil(
                math.log(FALSE_NEGATIVE_RATE) / math.log(band_miss_prob)
            )
            if num_bands * rows_per_band <= MAX_PERMUTATIONS:
                break
        return num_bands, rows_per_band

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
        """
        words = Words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        window_hashes = hash_windows(word_hashes, self.width)
        sets = []
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count < self.width:
                sets.append(
                    hash_windows(word_hashes[start : start + count], max(count, 1))
                )
            else:
                shingles = np.sort(
                    window_hashes[start : start + count - self.width + 1]
                )
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        return sets

    def fingerprints(self, texts: pa.Array) -> Columns:
        """Compute the ``FINGERPRINT_SCHEMA`` columns. Equal shingle sets share a ``set_key``."""
        sets, (num_bands, rows_per_band) = self.shingle_sets(texts), self.banding
        minhashes = _compute_minhashes(sets, num_bands * rows_per_band)
        by_band = minhashes.reshape(len(sets), num_bands, rows_per_band)
        band_ids = np.broadcast_to(np.arange(num_bands), by_band.shape[:2])
        band_keys = hash_tuples([band_ids, *by_band.transpose(2, 0, 1)])
        signatures = self._pack(minhashes)
        row_offsets = np.arange(len(sets) + 1)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bands": list_array(
                row_offsets * num_bands, band_keys.ravel().view(np.int64)
            ),
            "signature": binary_array(
                row_offsets * signatures.shape[1], signatures.ravel()
            ),
        }

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for b-bit collisions."""
        mismatches = left ^ right
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            mismatches |= mismatches >> shift
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / math.prod(
            self.banding
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to be verified exactly."""
        collision_prob = 2.0**-self.bits
        match_prob = self.threshold + (1 - self.threshold) * collision_prob
        stddev = math.sqrt(match_prob * (1 - match_prob) / math.prod(self.banding)) / (
            1 - collision_prob
        )
        return self.threshold - MARGIN_SIGMAS * stddev

    def least_overlaps(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the minimum intersection sizes that meet the threshold, in exact arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return -(-numerator * (left_sizes + right_sizes) // (numerator + denominator))

    def _pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's MinHash values, padded to whole 64-bit words."""
        low_bits = (minhashes & (2**self.bits - 1)).astype(np.uint8)
        low_bits = np.pad(
            low_bits, ((0, 0), (0, -low_bits.shape[1] % (64 // self.bits)))
        )
        shifts = np.arange(0, 8, self.bits, dtype=np.uint8)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), -1, len(shifts)) << shifts, axis=2
        )


def _compute_minhashes(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return each set's minimum under each permutation (multiplication by an odd constant)."""
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    hashes = np.concatenate(sets).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.zeros((num_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for row, multiplier in zip(minhashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return minhashes.T
