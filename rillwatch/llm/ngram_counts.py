"""Word and n-gram counts of a corpus for Kneser-Ney smoothing, without pruning.

The vocabulary is counted first, followed by the highest-order n-grams. Each subsequent shuffle
aggregates one order, writes it, and derives the next lower order from it. The tables are:

    words         the frequency of each token
    grams<n>      each n-gram's count; below the highest order, its continuation count (the number
                  of distinct preceding tokens)
    contexts<n>   for the n-grams that extend a context: the sum of their counts, and how many of
                  those counts are 1, 2 and greater

The combined shuffle data is larger than the model. An n-gram shares its second-to-last token with
its context and with its suffixes down to bigrams, so the work is partitioned by that token into
independent *splits* (the ``share`` column). One pass over the texts stages the blocks of all
splits. The splits are then aggregated sequentially, and the blocks and shuffle files of each are
released before the next one starts.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length

from rillwatch.llm.batches import Batches, Columns, map_batches, slice_text_batches
from rillwatch.llm.hash_arrays import (
    Counts,
    HashArray,
    MappedHashArray,
    downcast_unsigned,
    unpack_blocks,
)
from rillwatch.llm.words import Words, hash_tuples
from rillwatch.sources.files import (
    Folder,
    freeing_scratch,
    create_scratch_dir,
    materialize,
    materialize_with_cleanup,
)

# A row is either a block of partial counts for a shard, or the metadata of a written shard.
BLOCK_SCHEMA = (
    "table string, shard int, block array<binary>, file string, summary array<long>"
)
END_SYMBOL = 0
TOKENS_PER_FLUSH = 1_500_000
# The high bits of a key identify its split, so no shard spans two splits.
SPLIT_BITS = 2
NUM_SPLITS = 1 << SPLIT_BITS
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class HashedTokens:
    """Word hashes of a batch of ASCII-lowercased texts, with an end token after each text."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.ascii_lower(texts))
        self.hashes = np.insert(words.hashes(), words.offsets[1:], END_SYMBOL)
        self.offsets = words.offsets + np.arange(len(words.offsets))

    def keys(self) -> np.ndarray:
        """Return each token's key in the ``words`` table."""
        return hash_tuples([self.hashes])

    def ngrams(self, symbols: np.ndarray, order: int, begin: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token as columns, left-padding texts with ``begin``."""
        columns = [symbols.astype(np.uint64)]
        for _ in range(order - 1):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self.offsets[:-1]] = begin
        return columns


def compute_table_keys(table: str, symbols: list[np.ndarray]) -> np.ndarray:
    """Compute the key in ``table`` for each row of symbols."""
    hashes = hash_tuples(symbols)
    if len(symbols) == 1:
        return hashes
    split_symbols = symbols[-1 if "contexts" in table else -2].astype(
        np.uint64, copy=False
    )
    return split_symbols << 64 - SPLIT_BITS | hashes >> SPLIT_BITS


def begin_symbol(vocabulary: HashArray) -> int:
    """Return the start-of-text symbol, which does not collide with any word's rank."""
    return len(vocabulary) + 1


def make_ngram_reader(
    vocabulary: HashArray, use_ranks: bool, order: int
) -> Callable[[HashedTokens], list[np.ndarray]]:
    """Return a function that builds n-grams from vocabulary ranks (more compact) or word hashes."""
    mapped_vocabulary = MappedHashArray(vocabulary)

    def read_ngrams(tokens: HashedTokens) -> list[np.ndarray]:
        symbols = (
            mapped_vocabulary.look_up(tokens.keys())[-1] if use_ranks else tokens.hashes
        )
        return tokens.ngrams(symbols, order, begin_symbol(vocabulary))

    return read_ngrams


class NgramCounter:
    """Writes count tables for ``texts`` to ``folder``, one shard per ``shard_bytes`` of text."""

    def __init__(self, texts: DataFrame, folder: str, shard_bytes: int):
        self._texts = texts.select("text")
        self._folder = folder
        with _eager_shuffle_cleanup(texts.sparkSession):
            total_bytes = (
                self._texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
            )
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        self._shards = NUM_SPLITS * max(
            parallelism, math.ceil(total_bytes / shard_bytes / NUM_SPLITS)
        )
        self._receipts: list[Row] = []

    def count_words(self) -> HashArray:
        """Write and return the ``words`` table."""
        with _eager_shuffle_cleanup(self._texts.sparkSession):
            self._finish(
                self._counted("words", lambda tokens: [tokens.hashes]), begin=0
            )
        return self.table("words")

    def count_ngrams(self, order: int, use_ranks: bool) -> None:
        """Write the n-gram and context tables up to ``order``."""
        vocabulary = self.table("words")
        read_ngrams = make_ngram_reader(vocabulary, use_ranks, order)
        begin = begin_symbol(vocabulary)
        rows = self._counted(f"grams{order}", read_ngrams)
        with _eager_shuffle_cleanup(self._texts.sparkSession), freeing_scratch():
            if order > 1:
                rows = self._down_to_single_tokens(rows, order, begin)
            self._finish(rows, begin)

    def table(self, name: str) -> HashArray:
        """Return a previously written table."""
        files = {
            r.shard: (r.file, r.summary[0]) for r in self._receipts if r.table == name
        }
        return HashArray(
            self._folder, self._shards, 4 if "contexts" in name else 1, files
        )

    def summary(self, name: str) -> list[int]:
        """Return a table's number of entries, total count, and counts-of-counts for 1 to 4."""
        summaries = [r.summary for r in self._receipts if r.table == name]
        return np.sum([[0] * 6, *summaries], axis=0).tolist()

    def _counted(self, table: str, read: Callable) -> DataFrame:
        return map_batches(
            self._texts, partial(_count_ngrams, table, read, self._shards), BLOCK_SCHEMA
        )

    def _down_to_single_tokens(
        self, blocks: DataFrame, order: int, begin: int
    ) -> DataFrame:
        """Write all orders above unigrams, split by split, and return the rows left to merge."""
        spark = blocks.sparkSession
        staging_dir = Folder(spark, create_scratch_dir(spark, "shares"))
        blocks = blocks.withColumn(
            "share", floor(col("shard") * NUM_SPLITS / self._shards)
        )
        blocks.write.partitionBy("share").parquet(f"{staging_dir.path}/blocks")

        def aggregate_split(split: int) -> DataFrame:
            staged = spark.read.schema(blocks.schema).parquet(
                f"{staging_dir.path}/blocks"
            )
            rows = materialize(
                self._merged(staged.filter(col("share") == split).drop("share"), begin)
            )
            staging_dir.discard(f"blocks/share={split}")
            for _ in range(order - 2):
                rows = self._merged(rows, begin)
            return rows

        split_dfs = (
            materialize_with_cleanup(partial(aggregate_split, split))
            for split in range(NUM_SPLITS)
        )
        return reduce(DataFrame.union, split_dfs)

    def _merged(self, rows: DataFrame, begin: int) -> DataFrame:
        folder, shards = self._folder, self._shards

        def merge_blocks(blocks: pa.Table) -> pa.Table:
            if blocks["file"][0].is_valid:
                return blocks
            return pa.Table.from_pylist(
                list(_merge_shard(blocks, folder, shards, begin)), blocks.schema
            )

        return rows.groupBy("table", "shard").applyInArrow(merge_blocks, BLOCK_SCHEMA)

    def _finish(self, rows: DataFrame, begin: int) -> None:
        self._receipts += self._merged(rows, begin).drop("block").collect()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _group_by_split(symbols: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Partition n-gram columns by split. Unigrams have no split and stay in a single group."""
    if len(symbols) == 1:
        return [symbols]
    split_indices = (
        np.flatnonzero(symbols[-2] & NUM_SPLITS - 1 == split)
        for split in range(NUM_SPLITS)
    )
    return [[column.take(indices) for column in symbols] for indices in split_indices]


def _count_ngrams(
    table: str, read: Callable, shards: int, batches: Batches
) -> Iterator[Columns]:
    for symbols in _coalesce_slices(
        read(HashedTokens(batch["text"])) for batch in slice_text_batches(batches)
    ):
        keys = compute_table_keys(table, symbols)
        ones = np.ones(len(symbols[0]), np.uint8)
        shard_ids, blocks = zip(*Counts.summed(keys, symbols, [ones]).blocks(shards))
        table_names = [table] * len(blocks)
        nulls = [None] * len(blocks)
        yield {
            "table": table_names,
            "shard": shard_ids,
            "block": blocks,
            "file": nulls,
            "summary": nulls,
        }


def _coalesce_slices(parts: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Buffer each split's columns across slices, so more is pre-aggregated before the shuffle."""
    buffers = defaultdict(list)

    def flush(split: int) -> list[np.ndarray]:
        return [np.concatenate(column) for column in zip(*buffers.pop(split))]

    for symbols in parts:
        for split, columns in enumerate(
            _group_by_split([downcast_unsigned(column) for column in symbols])
        ):
            if len(columns[0]):
                buffers[split].append(columns)
                if sum(len(part[0]) for part in buffers[split]) >= TOKENS_PER_FLUSH:
                    yield flush(split)
    yield from map(flush, sorted(buffers))


def _merge_shard(
    blocks: pa.Table, folder: str, shards: int, begin: int
) -> Iterator[dict]:
    """Aggregate and write one shard, yielding its metadata and the next lower order's blocks."""
    table = blocks["table"][0].as_py()
    shard = blocks["shard"][0].as_py()
    columns = unpack_blocks(blocks["block"].to_pylist())
    key_end = -4 if "contexts" in table else -1
    merged = Counts.summed(
        compute_table_keys(table, columns[:key_end]),
        columns[:key_end],
        columns[key_end:],
    )
    counts = merged.counts[0]
    summary = [
        len(counts),
        counts.sum(),
        *(np.count_nonzero(counts == n) for n in range(1, 5)),
    ]
    file = merged.write(folder, f"{table}-{shard:06}")
    yield {"table": table, "shard": shard, "file": file, "summary": summary}

    order = len(merged.symbols)
    if "grams" in table and order > 1:
        context = merged.symbols[:-1]
        suffix = merged.symbols[1:]
        derived_tables = {
            f"contexts{order}": (
                context,
                [counts, counts == 1, counts == 2, counts > 2],
            ),
            # No token can precede the start of a text, so those n-grams keep their raw count.
            f"grams{order - 1}": (suffix, [np.where(suffix[0] == begin, counts, 1)]),
        }
        for name, (symbols, values) in derived_tables.items():
            partial_counts = Counts.summed(
                compute_table_keys(name, symbols), symbols, values
            )
            for shard_id, block in partial_counts.blocks(shards):
                yield {"table": name, "shard": shard_id, "block": block}
