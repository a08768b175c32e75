"""Document-level text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from rillwatch.llm.batches import group_sums
from rillwatch.llm.words import NEWLINE, Words, hash_spans, hash_windows, mix64

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Lead bytes of non-ASCII characters. Each such code point has exactly one.
UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
BYTE_CLASSES = {
    "word_chars": bytes(set(range(0x80)) - set(b" \t\n\v\f\r")) + UTF8_LEAD_BYTES,
    "n_symbols": SYMBOLS.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_ends": b".?",
    "n_exclamations": b"!",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
STATISTICS = (
    "n_words",
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_distinct_words",
)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Words are split on ASCII whitespace.

    - Each entry in ``BYTE_CLASSES`` counts the characters in that class.
    - ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    - ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    - ``n_stutters`` counts words identical to the preceding word.
    """
    words = Words(texts)
    # Salt the hashes per text so that words only match within the same text.
    hashes = words.hashes() ^ np.repeat(_salts(len(texts)), words.counts)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = hashes[1:] == hashes[:-1]
    return {
        "n_words": words.counts,
        **_count_byte_classes(words),
        **_count_lines(words),
        "n_repeat_words": group_sums(_repeated_word_mask(hashes), words.offsets),
        "n_stutters": group_sums(repeats_previous, words.offsets),
        "n_distinct_words": _count_distinct(hashes, words.offsets),
    }


def _salts(count: int) -> np.ndarray:
    return mix64(np.arange(count, dtype=np.uint64))


def _count_byte_classes(words: Words) -> dict[str, np.ndarray]:
    texts = np.split(words.data, words.text_offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in texts])
    return {
        name: histograms[:, list(byte_class)].sum(axis=1)
        for name, byte_class in BYTE_CLASSES.items()
    }


def _count_lines(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == NEWLINE)
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.text_offsets)
    counts = np.diff(offsets)
    hashes = hash_spans(words.data, starts, ends) ^ np.repeat(
        _salts(len(counts)), counts
    )
    return {"n_lines": counts, "n_dup_lines": counts - _count_distinct(hashes, offsets)}


def _count_distinct(salted_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_hashes = np.concatenate(
        [np.sort(group) for group in np.split(salted_hashes, offsets[1:-1])]
    )
    is_first_occurrence = np.ones(len(sorted_hashes), bool)
    is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return group_sums(is_first_occurrence, offsets)


def _repeated_word_mask(hashes: np.ndarray) -> np.ndarray:
    # A window spanning two texts switches salts at a unique position, so it matches no other window.
    window_hashes = hash_windows(hashes, REPEAT_WINDOW)
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated
