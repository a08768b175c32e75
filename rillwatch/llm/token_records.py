"""A tokenised corpus stored as checksummed record files, with an index for random access.

    records/<shard>-<attempt>.rec   the documents in one doc_id range, in ascending order
    index/                          Parquet: the file, offset and length of each record
    shards/                         Parquet: record count, token count and token offset per file

``shards`` is written last and acts as the commit marker: a folder without it is incomplete. Record
files that it does not list are ignored.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from rillwatch.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    WorkerSingleton,
    list_array,
    list_offsets,
    map_batches,
    lengths_to_offsets,
    chunk_by_size,
    slice_text_batches,
)
from rillwatch.llm.corpus import broadcast_if_small, select_keyed_texts
from rillwatch.llm.library_tokenizers import LibraryTokenizer, TokenizerFile
from rillwatch.llm.pieces import PIECE_SLICE_BYTES, pack_ids
from rillwatch.llm.record_format import decode_record, encode_record
from rillwatch.llm.task_files import (
    unique_attempt_filename,
    create,
    resolve_folder_uri,
    open_file,
)

INDEX_SCHEMA = (
    "doc_id long, shard int, file string, offset long, length long,"
    " start_in_shard long, n_tokens long"
)
SHARD_SCHEMA = "shard int, file string, n_records long, n_tokens long, shard_start long"
READ_TASK_BYTES = 32 << 20


@dataclass(frozen=True)
class TokenRecords:
    """Reader and writer for the token record files in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str | Path,
        end_id: int,
        files: int | None = None,
    ) -> "TokenRecords":
        """Tokenise each text, append ``end_id``, and write one record per row to a new folder.

        Records are sorted by ``doc_id``, nulls first, with ties broken by a hash of the text. A
        null text produces only ``end_id``. Token ids are stored as uint16 if the vocabulary fits,
        otherwise as uint32. The number of ``files`` defaults to one per shuffle partition.
        """
        if not 0 <= end_id < 2**31:
            raise ValueError("end_id must be a token id")
        spark = docs.sparkSession
        tokenizer_file = TokenizerFile(tokenizer_path)
        records = cls(spark, folder)
        end_token = np.array(
            end_id, "<u2" if max(tokenizer_file.highest_id, end_id) < 2**16 else "<u4"
        )
        write_shard = partial(
            _write_shard, records._files(), tokenizer_file.shared(spark), end_token
        )
        sort_cols = ("doc_id", "text_key")
        partition_args = (files, *sort_cols) if files else sort_cols
        sorted_docs = (
            select_keyed_texts(docs)
            .repartitionByRange(*partition_args)
            .sortWithinPartitions(*sort_cols)
        )
        map_batches(sorted_docs, write_shard, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )

        # An unpartitioned window is safe here because there is only one row per file.
        shard_window = Window.orderBy("shard")
        shards = (
            records._entries()
            .groupBy("shard", "file")
            .agg(count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
            .withColumn(
                "shard_start", F.sum("n_tokens").over(shard_window) - col("n_tokens")
            )
        )
        shards.write.parquet(f"{folder}/shards")
        return records

    def shards(self) -> DataFrame:
        """Return one row per record file; the ``shard`` column defines the file order."""
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def index(self) -> DataFrame:
        """Return one row per record, with its global token offset in ``start``."""
        shard_starts = broadcast_if_small(self.shards().select("shard", "shard_start"))
        return (
            self._entries()
            .join(shard_starts, "shard")
            .withColumn("start", col("shard_start") + col("start_in_shard"))
            .drop("shard_start", "start_in_shard")
        )

    def read(self, shuffle_seed: int | None = None, packed: bool = False) -> DataFrame:
        """Read all records in stored order, or deterministically shuffled by ``shuffle_seed``."""
        sort_key = (
            col("start")
            if shuffle_seed is None
            else xxhash64(lit(shuffle_seed), "start")
        )
        total_bytes = self._entries().agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            total_bytes // READ_TASK_BYTES, self.spark.sparkContext.defaultParallelism
        )
        entries = (
            self.index()
            .repartitionByRange(num_partitions, sort_key)
            .sortWithinPartitions(sort_key)
        )
        return self.fetch(entries, packed)

    def fetch(self, entries: DataFrame, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``token_ids`` for the given index rows, preserving order.

        ``token_ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
        A corrupt record fails the job.
        """
        schema = (
            f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
        )
        return map_batches(
            entries, partial(_fetch_records, self._files(), packed), schema
        )

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def _files(self) -> str:
        return resolve_folder_uri(self.spark, f"{self.folder}/records")


def _write_shard(
    folder: str,
    tokenizer: WorkerSingleton[LibraryTokenizer],
    end: np.ndarray,
    batches: Batches,
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    filename = unique_attempt_filename(f"{shard:06}", "rec")
    file = None
    bytes_written = 0
    tokens_written = 0
    with ExitStack() as stack:
        for batch in slice_text_batches(batches, PIECE_SLICE_BYTES):
            file = file or stack.enter_context(create(folder, filename))
            encoded = tokenizer.get().encode(batch["text"])
            token_offsets = list_offsets(encoded)
            token_ids = np.insert(
                encoded.flatten().to_numpy().astype(end.dtype), token_offsets[1:], end
            )
            token_offsets += np.arange(len(token_offsets))
            spans = zip(batch["doc_id"].to_pylist(), pairwise(token_offsets.tolist()))
            frames = [
                encode_record(doc_id, token_ids[start:stop])
                for doc_id, (start, stop) in spans
            ]
            file.write(b"".join(frames))
            byte_offsets = lengths_to_offsets([len(frame) for frame in frames])
            yield {
                "doc_id": batch["doc_id"],
                "shard": [shard] * len(batch),
                "file": [filename] * len(batch),
                "offset": bytes_written + byte_offsets[:-1],
                "length": np.diff(byte_offsets),
                "start_in_shard": tokens_written + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
            bytes_written, tokens_written = (
                bytes_written + byte_offsets[-1],
                tokens_written + token_offsets[-1],
            )


def _fetch_records(folder: str, packed: bool, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for chunk in chunk_by_size(batch["length"].to_numpy(), SLICE_BYTES):
            entries = batch[chunk]
            locations = zip(
                *(entries[name].to_pylist() for name in ("file", "offset", "length"))
            )
            doc_ids, token_arrays = zip(
                *map(decode_record, _read_frames(folder, list(locations)))
            )
            token_lists = list_array(
                lengths_to_offsets(list(map(len, token_arrays))),
                np.concatenate(token_arrays),
            )
            token_ids = pack_ids(token_lists) if packed else token_lists
            yield {"doc_id": doc_ids, "start": entries["start"], "token_ids": token_ids}


def _read_frames(folder: str, locations: list[tuple[str, int, int]]) -> Iterator[bytes]:
    """Yield the bytes at each (file, offset, length), coalescing adjacent records into one read."""
    split_indices = [
        i
        for i, ((file, offset, length), next_location) in enumerate(
            pairwise(locations), 1
        )
        if next_location[:2] != (file, offset + length)
    ]
    for first, stop in pairwise([0, *split_indices, len(locations)]):
        filename, offset, _ = locations[first]
        frame_offsets = lengths_to_offsets(
            [length for _, _, length in locations[first:stop]]
        ).tolist()
        with open_file(folder, filename) as file:
            data = file.read_at(frame_offsets[-1], offset)
        yield from (data[start:end] for start, end in pairwise(frame_offsets))
