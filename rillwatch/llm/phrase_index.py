"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. A *segment* is one Parquet row that stores the sorted term
positions for about a megabyte of whole documents. The postings of even the most frequent term are
therefore spread across segments, and neither indexing nor searching shuffles them.

A search starts from the postings of the phrase's rarest term in the segment, and intersects them
with those of the other terms, shifted by their offsets, in order of increasing frequency.

Words are runs of digits, ASCII letters and non-ASCII characters. ASCII letters are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, octet_length, pmod, xxhash64

from rillwatch.llm.batches import (
    Batches,
    Columns,
    WorkerSingleton,
    list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    slice_text_batches,
)
from rillwatch.llm.corpus import select_keyed_texts, sanitize_text
from rillwatch.llm.words import Words, alphanumeric
from rillwatch.sources.files import materialize

# Terms are separated by spaces. Frequencies and positions are little-endian 32-bit integers.
SEGMENT_SCHEMA = (
    "doc_id array<long>, text_key array<long>, n_words array<long>,"
    " terms string, frequencies binary, positions binary"
)
MATCH_SCHEMA = "doc_id long, text_key long, phrase_id long, start long, end long"
SEGMENT_BYTES = 1 << 20
# Rows are very wide, so the Parquet writer must check its buffer size after every row.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
PHRASE_BLOCK_BYTES = 16 << 20
CANDIDATE_BATCH_SIZE = 1 << 20
POSITION_BITS = 32


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored as Parquet in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES):
        """Index every word in ``docs`` and write the result to ``folder``, which must not exist."""
        build_segments = partial(_build_inverted_index, segment_bytes=segment_bytes)
        map_batches(
            select_keyed_texts(docs), build_segments, SEGMENT_SCHEMA
        ).write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_key`` and ``n_words`` for each indexed row."""
        return self._segments().select(
            inline(arrays_zip("doc_id", "text_key", "n_words"))
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Find every occurrence of the phrases ``(phrase_id, text)`` as a span of word positions.

        The result has ``doc_id``, ``text_key``, ``phrase_id``, ``start`` and the exclusive ``end``.
        ``slop`` is the total number of other words allowed between the phrase's words; a match is
        then a minimal span that contains them in order. A phrase without words matches nothing.
        Phrases are broadcast in blocks of about ``block_bytes``, and each block requires one scan
        of the index.
        """
        phrases = materialize(
            phrases.select("phrase_id", sanitize_text(col("text")).alias("text"))
        )
        total_bytes = phrases.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
        num_blocks = math.ceil(total_bytes / block_bytes)
        match_dfs = []
        for block_id in range(num_blocks):
            block = phrases.filter(
                pmod(xxhash64("phrase_id", "text"), num_blocks) == block_id
            )
            shared_phrases = WorkerSingleton(self.spark, _PhraseMatrix, block.toArrow())
            search_fn = partial(_search_segments, shared=shared_phrases, slop=slop)
            match_dfs.append(
                materialize(map_batches(self._segments(), search_fn, MATCH_SCHEMA))
            )
        return reduce(DataFrame.unionByName, match_dfs)

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(SEGMENT_SCHEMA).parquet(self.folder)


def _build_inverted_index(batches: Batches, segment_bytes: int) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, segment_bytes):
        words = Words(pc.ascii_lower(batch["text"]), alphanumeric)
        encoded = words.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        postings = np.sort(term_ids << POSITION_BITS | np.arange(len(term_ids)))
        yield {
            "doc_id": _singleton_list_array(batch["doc_id"]),
            "text_key": _singleton_list_array(batch["text_key"]),
            "n_words": _singleton_list_array(words.counts),
            "terms": pc.binary_join(
                _singleton_list_array(encoded.dictionary.cast(pa.string())), " "
            ),
            "frequencies": [np.bincount(term_ids).astype("<u4").tobytes()],
            "positions": [postings.astype("<u4").tobytes()],
        }


def _singleton_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return list_array([0, len(values)], values)


def _search_segments(
    batches: Batches, shared: WorkerSingleton, slop: int
) -> Iterator[Columns]:
    phrases = shared.get()
    for batch in batches:
        for row in batch.to_struct_array():
            yield from _Segment(row).search(phrases, slop)


class _PhraseMatrix:
    """Phrases grouped by length, each group stored as a matrix of indices into ``terms``."""

    def __init__(self, table: pa.Table):
        words = Words(pc.ascii_lower(table["text"].combine_chunks()), alphanumeric)
        encoded = words.strings().dictionary_encode()
        phrase_ids = table["phrase_id"].combine_chunks()
        term_ids = encoded.indices.to_numpy()
        self.terms = encoded.dictionary
        self.by_length = []
        for length in np.unique(words.counts[words.counts > 0]):
            rows = np.flatnonzero(words.counts == length)
            matrix = term_ids[words.offsets[rows, None] + np.arange(length)]
            self.by_length.append((phrase_ids.take(rows), matrix))


class _Segment:
    """One segment's postings as a sorted array of ``term << 32 | position``."""

    def __init__(self, row: pa.StructScalar):
        self._row = row
        self._doc_offsets = lengths_to_offsets(row["n_words"].values.to_numpy())
        # An extra term with no postings represents all out-of-vocabulary terms.
        self._frequencies = np.append(
            np.frombuffer(row["frequencies"].as_py(), "<u4"), 0
        )
        term_ids = np.repeat(np.arange(len(self._frequencies)), self._frequencies)
        postings = term_ids << POSITION_BITS | np.frombuffer(
            row["positions"].as_py(), "<u4"
        )
        # Sentinels at both ends keep next and previous lookups in bounds.
        self._postings = np.concatenate([[-1 << 62], postings, [1 << 62]])
        self._firsts = lengths_to_offsets(self._frequencies) + 1

    def search(self, phrases: _PhraseMatrix, slop: int) -> Iterator[Columns]:
        """Yield the matches of all phrases, processing candidates in bounded batches."""
        segment_terms = pc.split_pattern(self._row["terms"], " ").values.cast(
            pa.large_string()
        )
        local_ids = (
            pc.index_in(phrases.terms, value_set=segment_terms)
            .fill_null(len(segment_terms))
            .to_numpy()
        )
        for phrase_ids, matrix in phrases.by_length:
            candidates = np.flatnonzero(
                (local_ids < len(segment_terms))[matrix].all(axis=1)
            )
            term_ids = local_ids[matrix[candidates]].astype(np.int64)
            for chunk in chunk_by_size(
                self._frequencies[term_ids].min(axis=1), CANDIDATE_BATCH_SIZE
            ):
                phrase_idx, start, end = self._spans(term_ids[chunk], slop)
                yield self._located(
                    phrase_ids.take(candidates[chunk][phrase_idx]), start, end
                )

    def _spans(self, term_ids: np.ndarray, slop: int) -> np.ndarray:
        """Return the phrase index and segment-relative start and end of each match."""
        by_frequency = np.argsort(self._frequencies[term_ids], axis=1)
        anchor_offsets = by_frequency[:, 0]
        rarest_terms = term_ids[np.arange(len(term_ids)), anchor_offsets]
        counts = self._frequencies[rarest_terms]
        phrase_idx = np.repeat(np.arange(len(term_ids)), counts)
        anchors = self._postings[concat_ranges(self._firsts[rarest_terms], counts)]
        start = (
            anchors
            - (rarest_terms[phrase_idx] << POSITION_BITS)
            - anchor_offsets[phrase_idx]
        )
        for offsets in by_frequency.T[1:]:
            offset = offsets[phrase_idx]
            earliest = start + offset - slop * (offset < anchor_offsets[phrase_idx])
            within_slop = (
                self._next(term_ids[phrase_idx, offset], earliest) <= earliest + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        if slop:
            return self._shortest_spans(term_ids, phrase_idx, start, slop)
        return np.stack([phrase_idx, start, start + term_ids.shape[1]])

    def _shortest_spans(
        self,
        term_ids: np.ndarray,
        phrase_idx: np.ndarray,
        latest_start: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Match terms forward from each candidate start, then backward to minimize the span."""
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        end = (latest_start[:, None] - np.arange(slop + 1)).ravel()
        for column in term_ids.T:
            end = self._next(column[phrase_idx], end) + 1
            found = end <= self._doc_offsets[-1]
            phrase_idx, end = phrase_idx[found], end[found]
        start = end
        for column in term_ids.T[::-1]:
            start = self._previous(column[phrase_idx], start)
        within_slop = end - start <= term_ids.shape[1] + slop
        return np.unique(np.stack([phrase_idx, start, end])[:, within_slop], axis=1)

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one (past the end if none)."""
        term_prefixes = term_ids << POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, term_prefixes + positions)]
            - term_prefixes
        )

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one."""
        term_prefixes = term_ids << POSITION_BITS
        return (
            self._postings[
                np.searchsorted(self._postings, term_prefixes + positions) - 1
            ]
            - term_prefixes
        )

    def _located(
        self, phrase_ids: pa.Array, start: np.ndarray, end: np.ndarray
    ) -> Columns:
        doc_idx = np.searchsorted(self._doc_offsets, start, "right") - 1
        within_doc = np.flatnonzero(end <= self._doc_offsets[doc_idx + 1])
        doc_idx = doc_idx[within_doc]
        return {
            "doc_id": self._row["doc_id"].values.take(doc_idx),
            "text_key": self._row["text_key"].values.take(doc_idx),
            "phrase_id": phrase_ids.take(within_doc),
            "start": start[within_doc] - self._doc_offsets[doc_idx],
            "end": end[within_doc] - self._doc_offsets[doc_idx],
        }
