"""Exact token counts for texts of any length, by encoding overlapping chunks and splicing them.

A large text is split into overlapping chunks that any task can encode. A chunk that starts mid-word
is initially misaligned, so adjacent chunks are spliced at a pre-token boundary that both share. By
induction, that position is also a true boundary of the full text:

- The split pattern has no lookbehind, so from any true boundary onwards a chunk is split exactly
  like the full text. The first chunk starts at one, and each later chunk has one at its splice.
- The pattern and the special strings look ahead by a bounded number of characters, so boundaries
  are reliable up to that *lookahead margin* before the end of the chunk. Later ones are ignored.
- BPE merges never cross pre-tokens, so the tokens between two true boundaries match the full text's.

If adjacent chunks share no such boundary, for example inside a very long word, the text is split
again with a larger overlap. In the worst case it ends up as a single chunk.
"""

from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    array_min,
    bool_and,
    coalesce,
    col,
    lit,
    map_keys,
    octet_length,
)

from rillwatch.llm.batches import (
    Batches,
    Columns,
    WorkerSingleton,
    batch_to_columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from rillwatch.llm.corpus import semi_join_documents, join_documents, select_keyed_texts
from rillwatch.llm.library_tokenizers import LibraryTokenizer, TokenizerFile
from rillwatch.llm.pieces import PIECE_SLICE_BYTES
from rillwatch.sources.files import materialize

CHUNK_SCHEMA = "doc_id long, text_key long, n_bytes long, number int, is_last boolean"
CHUNK_BOUNDARY_SCHEMA = "n_tokens long, head map<int, int>, tail map<int, int>"
# Length of the longest contraction in the split pattern.
PATTERN_LOOKAHEAD = 3
WIDENING_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = 16_000,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` per text, using byte-level BPE.

    The count matches the tokenizer library's for the full text, without BOS/EOS tokens, truncation
    or padding. A special string counts as one token, and a null text has zero bytes and tokens. The
    chunk size and initial overlap, both in characters, affect performance but not the token count.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    if not tokenizer_file.is_byte_level():
        raise ValueError(
            "chunks can only be spliced for a byte-level BPE without a normaliser"
        )
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    tokenizer = tokenizer_file.shared(docs.sparkSession)
    lookahead_margin = PATTERN_LOOKAHEAD + max(
        map(len, tokenizer_file.special_strings), default=0
    )

    texts_df = select_keyed_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    needs_chunking = col("n_bytes") > chunk_chars + overlap
    count_dfs = [_count_single_chunks(texts_df.filter(~needs_chunking), tokenizer)]
    pending_df = texts_df.filter(needs_chunking)
    while True:
        stride = max(chunk_chars, overlap)
        chunks_df = map_batches(
            pending_df,
            partial(_split_into_chunks, stride, overlap),
            f"{CHUNK_SCHEMA}, text string",
        )
        repartitioned_df = chunks_df.repartition("doc_id", "text_key", "number")
        encode = partial(
            _encode_chunk_boundaries, tokenizer, stride, overlap - lookahead_margin
        )
        merged_df = materialize(
            _merge_chunk_counts(
                materialize(
                    map_batches(
                        repartitioned_df,
                        encode,
                        f"{CHUNK_SCHEMA}, {CHUNK_BOUNDARY_SCHEMA}",
                    )
                )
            )
        )
        count_dfs.append(merged_df.filter("aligned").select(count_dfs[0].columns))
        unaligned_df = merged_df.filter(~col("aligned"))
        if unaligned_df.isEmpty():
            return reduce(DataFrame.unionByName, count_dfs)
        pending_df = semi_join_documents(texts_df, unaligned_df)
        overlap = overlap * WIDENING_FACTOR


def _count_single_chunks(
    texts_df: DataFrame, tokenizer: WorkerSingleton[LibraryTokenizer]
) -> DataFrame:
    """Count tokens in texts that fit in one chunk, which need no splicing, offsets or shuffle."""

    def count_batch_tokens(chunks: pa.Array) -> Columns:
        return {"n_tokens": pc.list_value_length(tokenizer.get().encode(chunks))}

    counts_df = map_texts(
        texts_df.drop("text_key"),
        count_batch_tokens,
        "n_tokens long",
        PIECE_SLICE_BYTES,
    )
    return counts_df.withColumn("n_chunks", lit(1))


def _split_into_chunks(
    stride: int, overlap: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        chunk_starts = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        rows = [row for row, _ in chunk_starts]
        yield {
            name: batch[name].take(rows) for name in ("doc_id", "text_key", "n_bytes")
        } | {
            "number": [start // stride for _, start in chunk_starts],
            "is_last": [
                start + stride + overlap >= len(texts[row])
                for row, start in chunk_starts
            ],
            "text": [
                texts[row][start : start + stride + overlap]
                for row, start in chunk_starts
            ],
        }


def _encode_chunk_boundaries(
    tokenizer: WorkerSingleton[LibraryTokenizer],
    stride: int,
    trusted: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Encode each chunk and map the boundary offsets in its two overlaps to preceding token counts."""
    for batch in slice_text_batches(batches):
        boundary_columns = {"n_tokens": [], "head": [], "tail": []}
        for text in batch["text"].to_pylist():
            offsets, tokens_before, n_tokens = tokenizer.get().boundaries(text)
            boundary_columns["n_tokens"].append(n_tokens)
            for name, overlap_offsets in (
                ("head", offsets),
                ("tail", offsets - stride),
            ):
                is_trusted = (overlap_offsets >= 0) & (overlap_offsets <= trusted)
                boundary_columns[name].append(
                    list(
                        zip(
                            overlap_offsets[is_trusted].tolist(),
                            tokens_before[is_trusted].tolist(),
                        )
                    )
                )
        yield batch_to_columns(batch) | boundary_columns


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum each text's token counts, and set ``aligned`` if all adjacent chunks share a boundary."""
    key_cols = ("doc_id", "text_key")
    deduplicated_df = chunks_df.dropDuplicates([*key_cols, "number"])
    next_chunks_df = deduplicated_df.select(
        *key_cols, (col("number") - 1).alias("number"), "head"
    )
    overlaps_df = (
        deduplicated_df.filter(~col("is_last"))
        .select(*key_cols, "number", "tail")
        .unionByName(
            next_chunks_df.filter(col("number") >= 0), allowMissingColumns=True
        )
        .groupBy(*key_cols, "number")
        .agg(
            any_value("tail", True).alias("tail"), any_value("head", True).alias("head")
        )
    )
    splice_offset = array_min(array_intersect(map_keys("tail"), map_keys("head")))
    # Before the splice point, count the left chunk's tokens instead of the right chunk's.
    token_delta = col("tail")[splice_offset] - col("head")[splice_offset]
    totals_df = overlaps_df.groupBy(*key_cols).agg(
        F.sum(token_delta).alias("gained"),
        bool_and(splice_offset.isNotNull()).alias("aligned"),
    )
    return join_documents(chunks_df.filter("is_last"), totals_df, "left").select(
        *key_cols,
        "n_bytes",
        (col("n_tokens") + coalesce("gained", lit(0))).alias("n_tokens"),
        (col("number") + 1).alias("n_chunks"),
        coalesce("aligned", lit(True)).alias("aligned"),
    )
