"""Wrappers for Hugging Face ``tokenizers`` vocabularies, loaded once per worker."""

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rillwatch.llm.batches import WorkerSingleton, list_array, lengths_to_offsets
from rillwatch.llm.pieces import PUNCTUATION_CHARS, TOKEN_IDS_TYPE, PieceEncoder

# The pre-tokenizer pattern for word-level BPE, which drops whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers whose output for a word does not depend on its context.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORDS_PER_CALL = 64


class TokenizerFile:
    """A ``tokenizer.json`` config with truncation, padding and BOS/EOS insertion disabled."""

    def __init__(self, path: str | Path):
        self.path = path
        overrides = {"truncation": None, "padding": None, "post_processor": None}
        self._settings = json.loads(Path(path).read_text(encoding="utf-8")) | overrides
        added_tokens = self._settings["added_tokens"]
        self.special_strings = [token["content"] for token in added_tokens]
        token_ids = [
            *self._settings["model"]["vocab"].values(),
            *(token["id"] for token in added_tokens),
        ]
        self.highest_id = max(token_ids)
        has_boundary_flags = any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        is_splittable = not has_boundary_flags and set(
            f" \n{PUNCTUATION_CHARS}"
        ).isdisjoint("".join(self.special_strings))
        is_splittable &= self._settings["model"]["type"] == "BPE"
        if not is_splittable or not (self.is_byte_level() or self.is_word_level()):
            raise ValueError(
                f"{path} is not known to encode a text's parts as it does the whole"
            )

    def is_byte_level(self) -> bool:
        """Return whether text is passed unmodified to the byte-level BPE split pattern."""
        pre_tokenizer = self._settings["pre_tokenizer"] or {}
        uses_pattern = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        return (
            uses_pattern
            and not pre_tokenizer["add_prefix_space"]
            and not self._settings["normalizer"]
        )

    def is_word_level(self) -> bool:
        """Return whether text is normalised word by word and then split by ``WORD_PATTERN``."""
        normalizer = self._settings["normalizer"]
        steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
        pre_tokenizer = (self._settings["pre_tokenizer"] or {}).get(
            "pretokenizers", [{}]
        )[0]
        uses_word_pattern = (
            pre_tokenizer.get("pattern") == {"Regex": WORD_PATTERN}
            and pre_tokenizer["invert"]
        )
        return uses_word_pattern and all(step in LOCAL_NORMALIZERS for step in steps)

    def shared(self, spark: SparkSession) -> "PerWorker[LibraryTokenizer]":
        """Return a per-worker tokenizer for use in tasks. The broadcast is the size of the file."""
        return WorkerSingleton(spark, LibraryTokenizer, json.dumps(self._settings))


class LibraryTokenizer:
    """A worker-local tokenizer. ``encode`` returns the token IDs of whole texts."""

    def __init__(self, config_json: str):
        # Each task has one core, so the library's thread pool would only waste CPU and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self.encode = PieceEncoder(self._encode_pieces)
        # Input consumed per token: in words if there is an end-of-word suffix, otherwise in bytes.
        self._word_end = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._extents = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._extents[token_id] = (
                token.endswith(self._word_end) if self._word_end else len(token)
            )

    def boundaries(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each pre-token's start offset and first token index, and the total token count."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        start_indices = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        offsets = encoding.offsets
        return (
            np.array([offsets[index][0] for index in start_indices.tolist()]),
            start_indices,
            len(encoding),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        has_leading_space = pc.or_(
            pc.starts_with(pieces, " "), pc.starts_with(pieces, "\n")
        )
        is_alpha = pc.utf8_is_alpha(pc.utf8_slice_codeunits(pieces, 1))
        is_word = pc.and_(has_leading_space, is_alpha).to_numpy(zero_copy_only=False)
        non_word_ids = pa.array(
            self._ids(pieces.filter(~is_word).to_pylist()), TOKEN_IDS_TYPE
        )
        encoded = pa.concat_arrays(
            [non_word_ids, self._encode_words(pieces.filter(is_word))]
        )
        return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to amortise per-call overhead, then split the IDs by word."""
        texts = words.to_pylist()
        batch_ids = self._ids(
            ["".join(batch) for batch in batched(texts, WORDS_PER_CALL)]
        )
        token_ids = np.fromiter(chain.from_iterable(batch_ids), np.int32)
        token_offsets = lengths_to_offsets(self._extents[token_ids])
        byte_lengths = pc.binary_length(words).to_numpy()
        word_offsets = lengths_to_offsets(
            np.sign(byte_lengths) if self._word_end else byte_lengths
        )
        if token_offsets[-1] != word_offsets[-1]:
            # Normalisation split a word (e.g. lowercasing a dotted capital I), so encode each separately.
            return pa.array(self._ids(texts), TOKEN_IDS_TYPE)
        return list_array(np.searchsorted(token_offsets, word_offsets), token_ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
