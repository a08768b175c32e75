"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from rillwatch.llm.batches import binary_array, get_string_buffers

NEWLINE = ord("\n")
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
SHORT_SPAN_BYTES = 32


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are digits, lower-case letters a to z, or non-ASCII."""
    return (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )


class Words:
    """Word boundaries in a batch of texts. A word is a maximal run of ``is_word_byte`` bytes.

    ``data`` holds the newline-terminated texts, which start at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        text_offsets, data = get_string_buffers(texts)
        self.data = np.insert(data, text_offsets[1:], NEWLINE)
        self.text_offsets = text_offsets + np.arange(len(text_offsets))
        self._edges = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts, self.ends = self._edges.reshape(-1, 2).T.copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        separators_and_words = binary_array(np.append(0, self._edges), self.data)
        return separators_and_words.take(np.arange(1, len(self._edges), 2)).view(
            pa.large_string()
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are vectorised, 8 bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_blocks = uint64_windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        blocks = (
            uint64_windows[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + blocks)
        pending = pending[remaining_bytes > 8]
    view = memoryview(padded)
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_spans],
        np.uint64,
    )
    return hashes


def hash_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each row across equal-length columns of unsigned integers."""
    hashes = GOLDEN_GAMMA
    for column in columns:
        hashes = mix64(column.astype(np.uint64, copy=False) + hashes)
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes, indexed by its start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)
