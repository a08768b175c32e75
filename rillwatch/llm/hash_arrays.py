"""Count tables aggregated by Spark shuffles and stored as sorted hash arrays.

A table is range-partitioned into shards by its 64-bit keys. Each shard is an uncompressed Arrow
file of sorted keys and their counts, so a worker can memory-map it and search it in place.

Counts are shuffled in *blocks*: one Spark row holds a task's partial sums for one shard as
compressed columns. This takes a few bytes per entry, compared with dozens for one row per entry.
Keys are hashes and each task emits a key only once, so frequent words do not cause shard skew.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from rillwatch.llm.batches import Columns, group_starts, lengths_to_offsets
from rillwatch.llm.task_files import unique_attempt_filename, create, memory_map_table

# The average bucket in a shard holds between one and two times this many keys.
KEYS_PER_BUCKET = 8
HEAD_BITS = 16


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned integers in ascending order and return them with their original indices.

    ``sort`` is several times faster than ``argsort``, so the indices are packed into the values'
    low bits. A second pass reorders the few values that differ only in the truncated bits.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = values >> np.uint64(truncated_bits)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    sort_indices = packed.view(np.int64)
    sorted_values = values.take(sort_indices)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        fixup_indices = np.argsort(sorted_values, kind="stable")
        return sorted_values.take(fixup_indices), sort_indices.take(fixup_indices)
    return sorted_values, sort_indices


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique unsigned integers and the inverse indices, like ``np.unique``."""
    sorted_values, sort_indices = sort_with_indices(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse_indices = np.empty(len(values), np.int64)
    inverse_indices[sort_indices] = np.cumsum(is_first) - 1
    return sorted_values.compress(is_first), inverse_indices


def iter_shard_slices(
    sorted_keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, slice]]:
    """Yield the ID of each shard these keys map to, with its slice of ``sorted_keys``."""
    shard_ids = (sorted_keys >> 32) * np.uint64(num_shards) >> 32
    for start, end in pairwise([*group_starts(shard_ids).tolist(), len(shard_ids)]):
        yield int(shard_ids[start]), slice(start, end)


@dataclass
class Counts:
    """Columns of ``symbols`` and ``counts``, with rows sorted by their unique ``keys``."""

    keys: np.ndarray
    symbols: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def summed(
        cls,
        keys: np.ndarray,
        symbols: Sequence[np.ndarray],
        counts: Sequence[np.ndarray],
    ) -> "Counts":
        """Group rows by key and sum their counts."""
        sorted_keys, sort_indices = sort_with_indices(keys)
        starts = group_starts(sorted_keys)
        first_indices = sort_indices.take(starts)
        sums = [
            np.add.reduceat(column.take(sort_indices), starts, dtype=np.int64)
            for column in counts
        ]
        return cls(
            sorted_keys.take(starts),
            [column.take(first_indices) for column in symbols],
            sums,
        )

    def blocks(self, num_shards: int) -> Iterator[tuple[int, list[bytes]]]:
        """Yield each shard's compressed symbol and count columns, delta-encoding the first."""
        columns = [downcast_unsigned(column) for column in self.symbols + self.counts]
        compressor = zstandard.ZstdCompressor(level=1)
        for shard_id, shard_slice in iter_shard_slices(self.keys, num_shards):
            first_column, sort_indices = sort_with_indices(columns[0][shard_slice])
            other_columns = (
                column[shard_slice].take(sort_indices) for column in columns[1:]
            )
            deltas = np.diff(first_column, prepend=first_column.dtype.type(0))
            yield shard_id, [
                _pack(column, compressor) for column in (deltas, *other_columns)
            ]

    def write(self, folder: str, stem: str) -> str:
        """Write the keys and counts as one shard and return its file name."""
        arrays = _encode_keys(self.keys) | _encode_counts(self.counts)
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(list_arrays, list(arrays))
        name = unique_attempt_filename(stem, "arrow")
        with create(folder, name) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)
        return name


def unpack_blocks(blocks: Sequence[Sequence[bytes]]) -> list[np.ndarray]:
    """Decode the blocks and concatenate them into one array per column."""
    decompressor = zstandard.ZstdDecompressor()

    def decode_block(block: Sequence[bytes]) -> list[np.ndarray]:
        deltas, *other_columns = (
            _decompress_array(packed, decompressor) for packed in block
        )
        return [np.cumsum(deltas, dtype=deltas.dtype), *other_columns]

    return [np.concatenate(column) for column in zip(*map(decode_block, blocks))]


def _encode_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Bucket sorted keys by their high bits, so those bits need not be stored per key.

    The next bits form the key's *head*, which is almost always unique within its bucket, and the
    remaining bits form its *tail*. They are stored separately so that a lookup reads few bytes.
    """
    key_range = int(keys[-1] - keys[0]) + 1
    low_bits = min((key_range * KEYS_PER_BUCKET // len(keys)).bit_length(), 63)
    buckets = keys >> low_bits
    tail_bits = max(low_bits - HEAD_BITS, 0)
    return {
        "layout": np.array([low_bits, tail_bits, buckets[0]], np.uint64),
        "starts": downcast_unsigned(
            lengths_to_offsets(np.bincount((buckets - buckets[0]).view(np.int64)))
        ),
        "heads": (keys >> tail_bits).astype(f"u{HEAD_BITS // 8}"),
        "tails": downcast_unsigned(keys & (1 << tail_bits) - 1),
    }


def _encode_counts(columns: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """Dictionary-encode the count rows, which have low cardinality, with one code per key."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = pa.array(codes * (int(column.max()) + 1) + column).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
    row_index_by_code = np.empty(len(encoded.dictionary), np.int64)
    row_index_by_code[codes] = np.arange(len(codes))
    unique_rows = downcast_unsigned(
        np.column_stack([column[row_index_by_code] for column in columns])
    )
    return {"codes": downcast_unsigned(codes), "counts": unique_rows.ravel()}


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Byte-shuffle and compress an array; the high-order bytes compress well when grouped."""
    byte_planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return bytes([values.itemsize]) + compressor.compress(byte_planes.ravel())


def _decompress_array(
    packed: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    byte_planes = np.frombuffer(decompressor.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.ascontiguousarray(byte_planes.T).view(f"u{packed[0]}").ravel()


class Shard:
    """A memory-mapped shard file. All 64 bits of each key are preserved and compared."""

    def __init__(self, folder: str, name: str, width: int):
        table = memory_map_table(folder, name)
        arrays = {
            column: table[column].chunk(0).values.to_numpy()
            for column in table.column_names
        }
        if "heads" not in arrays:
            raise ValueError(
                f"{name} is stored in an earlier layout; train the model again"
            )
        self._low_bits, self._tail_bits, self._first_bucket = arrays["layout"].tolist()
        self._starts = arrays["starts"]
        self._heads = arrays["heads"]
        self._tails = arrays["tails"]
        self._codes = arrays["codes"]
        self._counts = arrays["counts"].reshape(-1, width)

    def keys(self) -> np.ndarray:
        """Return all keys in sorted order."""
        bucket_sizes = np.diff(self._starts).astype(np.int64)
        buckets = np.arange(len(bucket_sizes), dtype=np.uint64) + self._first_bucket
        heads = self._heads.astype(np.uint64) << self._tail_bits
        return buckets.repeat(bucket_sizes) << self._low_bits | heads | self._tails

    def counts(self, indices: np.ndarray) -> np.ndarray:
        """Return the row of counts at each index."""
        return self._counts.take(self._codes.take(indices, mode="clip"), axis=0)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index and whether it was found, using a vectorised binary search."""
        buckets = (keys >> self._low_bits).view(np.int64) - self._first_bucket
        starts, ends = (
            self._starts.take(bucket_ids, mode="clip")
            for bucket_ids in (buckets, buckets + 1)
        )
        heads = (keys >> self._tail_bits).astype(self._heads.dtype)
        tails = keys & (1 << self._tail_bits) - 1
        indices, remaining = starts.astype(np.int64), downcast_unsigned(ends - starts)
        for power in reversed(range(int(remaining.max()).bit_length())):
            step = remaining.dtype.type(1 << power)
            is_below = self._heads[step - 1 :].take(indices, mode="clip") < heads
            advance = (is_below & (remaining >= step)).view(np.uint8) * step
            indices += advance
            remaining -= advance

        def probe(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
            """Return masks of the keys that match at their index and those that may match later."""
            same_head = self._heads.take(indices[rows], mode="clip") == heads[rows]
            same_head &= remaining[rows] > 0
            stored_tails = self._tails.take(indices[rows], mode="clip")
            return same_head & (stored_tails == tails[rows]), same_head & (
                stored_tails < tails[rows]
            )

        is_found, is_pending = probe(slice(None))
        pending_rows = np.flatnonzero(is_pending)
        while len(pending_rows):
            indices[pending_rows] += 1
            remaining[pending_rows] -= 1
            is_found[pending_rows], is_pending = probe(pending_rows)
            pending_rows = pending_rows[is_pending]
        return indices, is_found


@dataclass(frozen=True)
class HashArray:
    """A stored table with ``width`` counts per key.

    ``files`` maps each shard ID to its file name and number of entries.
    """

    folder: str
    shards: int
    width: int
    files: dict[int, tuple[str, int]]

    def __len__(self) -> int:
        return sum(size for _, size in self.files.values())

    def entries(self, name: str) -> Columns:
        """Read one shard file as a signed ``key`` column and a ``counts`` list column."""
        shard = Shard(self.folder, name, self.width)
        keys = shard.keys().view(np.int64)
        counts = shard.counts(np.arange(len(keys))).ravel()
        return {
            "key": keys,
            "counts": pa.FixedSizeListArray.from_arrays(counts, self.width),
        }


class MappedHashArray:
    """A task-local view of a ``HashArray`` that memory-maps shards lazily."""

    def __init__(self, array: HashArray):
        self._array = array
        self._mapped: dict[int, Shard] = {}
        self._ranks, offset = {}, 0
        for shard_id, (_, size) in sorted(array.files.items()):
            self._ranks[shard_id], offset = offset, offset + size

    def look_up(
        self, keys: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the counts and 1-based rank of each key, or zeros if the key is missing.

        The result has one column per key in ``keys[selection]``, one row per count, and a final
        row for the rank.
        """
        unique_keys, inverse_indices = distinct(keys)
        result = np.empty((len(unique_keys), self._array.width + 1), np.int64)
        is_found = np.zeros(len(unique_keys), bool)
        for shard_id, rows in iter_shard_slices(unique_keys, self._array.shards):
            if shard_id in self._ranks:
                shard = self._shard(shard_id)
                indices, is_found[rows] = shard.find(unique_keys[rows])
                result[rows, :-1], result[rows, -1] = shard.counts(indices), indices + (
                    self._ranks[shard_id] + 1
                )
        result[np.flatnonzero(~is_found)] = 0
        return result.take(inverse_indices[selection], axis=0).T

    def _shard(self, shard_id: int) -> Shard:
        if shard_id not in self._mapped:
            array = self._array
            self._mapped[shard_id] = Shard(
                array.folder, array.files[shard_id][0], array.width
            )
        return self._mapped[shard_id]
