"""Memoization of per-word computations, since most words in a corpus occur many times."""

from collections.abc import Callable, Sequence
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillwatch.llm.batches import (
    binary_array,
    get_string_buffers,
    list_array,
    list_offsets,
    chunk_by_size,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Each lookup scans the whole cache, so larger text slices mean fewer scans.
PIECE_SLICE_BYTES = 4 << 20
CACHE_BYTES = 64 << 20
COMPUTE_BATCH_BYTES = 32 << 10
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
PUNCTUATION_CHARS = '!"#$%&()*+,-./:;?'


class PieceCache:
    """Memoizes a vectorized string function, caching at most ``CACHE_BYTES``."""

    def __init__(self, compute_fn: Callable[[pa.Array], Sequence], kind: pa.DataType):
        self._function, self._kind = compute_fn, kind
        self._known = pa.schema(
            {"piece": pa.large_string(), "value": kind}
        ).empty_table()

    def __call__(self, pieces: pa.Array) -> pa.Array:
        encoded = pieces.dictionary_encode()
        dict_indices = pc.index_in(self._known["piece"], value_set=encoded.dictionary)
        values = self._known["value"].filter(dict_indices.is_valid()).chunks
        hits = dict_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        values.append(self._learn(encoded.dictionary.take(misses)))
        value_indices = np.empty(len(encoded.dictionary), np.int32)
        value_indices[np.concatenate([hits, misses])] = np.arange(len(value_indices))
        return pa.concat_arrays(values).take(value_indices[encoded.indices.to_numpy()])

    def _learn(self, pieces: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(pieces).to_numpy(), COMPUTE_BATCH_BYTES)
        computed = [
            pa.array(self._function(pieces[chunk]), self._kind) for chunk in chunks
        ]
        values = pa.chunked_array(computed, self._kind).combine_chunks()
        new_entries = pa.record_batch([pieces, values], schema=self._known.schema)
        batches = [*self._known.to_batches(), new_entries]
        if sum(batch.nbytes for batch in batches) > CACHE_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            batches = batches[: len(batches) // 2]
        self._known = pa.Table.from_batches(batches, self._known.schema)
        return values


class PieceEncoder:
    """Tokenizes texts by splitting them into short pieces and caching each piece's token ids.

    Texts are split before a space or newline that follows a non-whitespace character, and before
    any of ``PUNCTUATION_CHARS`` that follows a Latin letter. The pre-tokenizer patterns of
    byte-level and word-level BPE end a match at these boundaries and never look across them, so the
    ids are the same as for the unsplit text.
    """

    def __init__(self, encode: Callable[[pa.Array], Sequence]):
        self._ids_of = PieceCache(encode, TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        text_offsets, data = get_string_buffers(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        ids = self._ids_of(binary_array(split_points, data).view(pa.large_string()))
        return list_array(
            list_offsets(ids)[np.searchsorted(split_points, text_offsets)],
            ids.flatten(),
        )


def pack_ids(ids: pa.Array) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    packed = binary_array(4 * list_offsets(ids), ids.flatten().to_numpy().astype("<u4"))
    return packed.cast(pa.binary())


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(data[1:] <= ord(max(PUNCTUATION_CHARS))) + 1
    current = data[candidates]
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    after_space = (prev <= ord(" ")) | (
        (prev >= 0x80) & _byte_lookup_table(UNICODE_SPACE_BYTES)[prev2]
    )
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    after_accent = (prev2 == 0xC3) & (prev != 0x97) & (prev != 0xB7)
    after_letter = _byte_lookup_table(ascii_letters.encode())[prev] | after_accent
    is_split_point = np.zeros(len(data) + 1, bool)
    is_space = _byte_lookup_table(b" \n")[current]
    is_punctuation = _byte_lookup_table(PUNCTUATION_CHARS.encode())[current]
    is_split_point[candidates] = (is_space & ~after_space) | (
        is_punctuation & after_letter
    )
    return is_split_point


def _byte_lookup_table(byte_values: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
