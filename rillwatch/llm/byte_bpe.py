"""Byte-level BPE tokenisation of a corpus, with a transducer encoder and a streaming decoder."""

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rillwatch.llm.batches import (
    Batches,
    Columns,
    WorkerSingleton,
    get_string_buffers,
    list_offsets,
    map_batches,
    map_texts,
)
from rillwatch.llm.bpe_transducer import MergeTable, Transducer
from rillwatch.llm.corpus import select_texts
from rillwatch.llm.pieces import PieceEncoder, pack_ids
from rillwatch.llm.utf8_stream import Utf8Stream

# Pre-tokenisation pattern used by GPT-2 and vocabularies derived from it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
ID_BATCH_SIZE = 4096
REPLACEMENT_CHAR_BYTES = "�".encode()


def encode_documents(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per document, matching tiktoken without special tokens."""
    codec = _shared_codec(docs, ranks_file)

    def encode(texts: pa.Array) -> Columns:
        return {"token_ids": codec.get().encode(texts)}

    return map_texts(select_texts(docs), encode, "token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``token_ids``.

    A null list decodes to an empty string. Null or unknown ids and invalid UTF-8 sequences decode
    to U+FFFD.
    """
    codec = _shared_codec(encoded, ranks_file)

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": codec.get().decode(batch["token_ids"]),
            }

    token_ids_df = encoded.select("doc_id", col("token_ids").cast("array<int>"))
    return map_batches(token_ids_df, decode, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Encode and decode each document in one pass, to show that the round trip is lossless.

    The result has ``doc_id``, ``token_ids``, ``packed_ids`` (the same ids as little-endian unsigned
    32-bit integers) and the ``decoded`` text.
    """
    codec = _shared_codec(docs, ranks_file)

    def round_trip(texts: pa.Array) -> Columns:
        ids = codec.get().encode(texts)
        return {
            "token_ids": ids,
            "packed_ids": pack_ids(ids),
            "decoded": codec.get().decode(ids),
        }

    added_schema = "token_ids array<int>, packed_ids binary, decoded string"
    return map_texts(select_texts(docs), round_trip, added_schema)


def read_ranks(ranks_file: str | Path) -> dict[bytes, int]:
    """Read a vocabulary in tiktoken format: one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BpeCodec:
    """A per-worker BPE encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int]):
        transducer = Transducer(MergeTable(ranks))
        # This regex engine uses the same Unicode version for character classes as tiktoken's.
        splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        # The encoder must not reference the codec: the cycle would keep its tables alive after the job.
        self._encoder = PieceEncoder(
            partial(_encode_pieces, ranks, splitter, transducer)
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        tokens = [
            tokens_by_rank.get(rank, REPLACEMENT_CHAR_BYTES)
            for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._encoder(texts)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = pc.fill_null(id_lists.flatten(), self._unknown).to_numpy()
        texts = []
        for start, end in pairwise(list_offsets(id_lists).tolist()):
            chunk_offsets = [*range(start, end, ID_BATCH_SIZE), end]
            texts.append(
                "".join(
                    self.decode_stream(ids[a:b] for a, b in pairwise(chunk_offsets))
                )
            )
        return texts

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any buffered bytes."""
        stream = Utf8Stream()
        for chunk in chunks:
            clamped_ids = np.minimum(np.asarray(chunk).astype(np.uint32), self._unknown)
            yield stream.feed(
                get_string_buffers(self._tokens.take(clamped_ids))[1].tobytes()
            )
        yield stream.finish()


def _encode_pieces(
    ranks: dict[bytes, int], splitter: Split, transducer: Transducer, pieces: pa.Array
) -> list[list[int]]:
    def encode(text: str) -> list[int]:
        ids = []
        for pre_token, _ in splitter.pre_tokenize_str(text):
            data = pre_token.encode()
            ids += [ranks[data]] if data in ranks else transducer.encode(data)
        return ids

    return [*map(encode, pieces.to_pylist())]


def _shared_codec(df: DataFrame, ranks_file: str | Path) -> WorkerSingleton[BpeCodec]:
    return WorkerSingleton(df.sparkSession, BpeCodec, read_ranks(ranks_file))
