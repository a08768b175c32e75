"""Test the BPE transducer against tiktoken and the streaming decoder against ``bytes.decode``."""

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwatch.llm import byte_bpe
from rillwatch.llm.bpe_transducer import MergeTable, Transducer
from rillwatch.llm.corpus import resolve_tokenizer_file
from rillwatch.llm.utf8_stream import Utf8Stream
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.one_of(st.sampled_from(" \n  '.,#×sltAé1"), st.characters(codec="utf-8"))
)
UTF8_BOUNDARY_BYTE_STRATEGY = st.sampled_from(
    b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4"
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def build_tiktoken_encoding(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_file(request.param))
    return byte_bpe.BpeCodec(ranks), build_tiktoken_encoding(ranks)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, reference = codecs
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids) == texts


@pytest.mark.parametrize("seed", range(12))
def test_dense_random_merges_match_tiktoken_across_transition_table_resets(seed):
    rng = random.Random(seed)
    ranks = dict(SINGLE_BYTE_RANKS)
    tokens = [b"a", b"b", b"c"][: 2 + seed % 2]
    while len(tokens) < 30:
        left, right = rng.choices(tokens, k=2)
        encoded = build_tiktoken_encoding(ranks, ".+").encode_ordinary(
            (left + right).decode()
        )
        if encoded == [ranks[left], ranks[right]]:
            ranks[left + right] = len(ranks)
            tokens.append(left + right)
    transducer = Transducer(MergeTable(ranks), max_transitions=50)
    reference = build_tiktoken_encoding(ranks, ".+")
    for _ in range(100):
        data = b"".join(rng.choices(tokens, k=12))
        assert transducer.encode(data) == reference.encode_ordinary(data.decode())


def test_lookahead_does_not_grow_with_input_size():
    transducer = Transducer(
        MergeTable(byte_bpe.read_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken")))
    )
    for pattern in (b"a", b"-", b"ab", b"the", random.Random(0).randbytes(50)):
        transducer.encode(pattern * 5000)
    assert transducer.longest_lookahead() < 300


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(UTF8_BOUNDARY_BYTE_STRATEGY).map(bytes)))
def test_streaming_utf8_decode_matches_bytes_decode(chunks):
    stream = Utf8Stream()
    text = "".join(map(stream.feed, chunks)) + stream.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_multi_token_character_on_last_token(codecs):
    codec, reference = codecs
    token_ids = reference.encode_ordinary("𒀀")
    assert len(token_ids) > 1
    assert list(codec.decode_stream([token_id] for token_id in token_ids)) == [""] * (
        len(token_ids) - 1
    ) + ["𒀀", ""]


def test_documents_round_trip(spark):
    path = resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    rows = make_edge_case_rows()
    reference = build_tiktoken_encoding(byte_bpe.read_ranks(path))
    encoded_df = byte_bpe.encode_documents(documents(spark, rows), path).cache()
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows
    )
    decoded_df = byte_bpe.decode_documents(encoded_df, path)
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_unknown_ids_decode_to_replacement_character(codecs):
    token_ids = pa.array([None, [], [64, None, -1, 10**6, 64]], pa.list_(pa.int32()))
    assert codecs[0].decode(token_ids) == ["", "", "a���a"]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256"):
        MergeTable({b"a": 0})
    with pytest.raises(ValueError, match="before"):
        MergeTable(SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257})
