"""Test token counts and record files against the tokenizers library applied to whole texts."""

import io
import json
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rillwatch.llm import pieces
from rillwatch.llm.corpus import resolve_tokenizer_file
from rillwatch.llm.library_tokenizers import LibraryTokenizer, TokenizerFile
from rillwatch.llm.record_format import CorruptRecordError, encode_record, scan_records
from rillwatch.llm.token_counts import count_tokens
from rillwatch.llm.token_records import TokenRecords
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t  ́\x01.,!-×'s7éΣİ😀",
    *["  ", "'ll", "word", "The", "<|endoftext|>", "<|startoftext|>", "<|end"],
]


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_random_texts(count, max_fragments):
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cached_encoding_matches_reference_token_ids(name, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 50_000)
    tokenizer = LibraryTokenizer(resolve_tokenizer_file(name).read_text())
    encode = load_reference_encoder(name)
    for texts in (
        [""],
        EDGE_CASE_TEXTS[1:],
        *(make_random_texts(500 + n, 30) for n in range(6)),
    ):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_rejects_tokenizer_that_does_not_support_chunking(tmp_path):
    config = json.loads(resolve_tokenizer_file(BYTE_LEVEL).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="parts"):
        TokenizerFile(tmp_path / "other.json")


def test_chunked_token_counts_match_whole_text_counts(spark):
    rows = [*enumerate(make_random_texts(150, 300)), *make_edge_case_rows()]
    encode = load_reference_encoder(BYTE_LEVEL)

    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_file(BYTE_LEVEL), 50, overlap=24
    )

    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)
    assert counts_df.filter("n_chunks > 5").count() > 10


def test_chunk_overlap_grows_only_for_documents_that_need_it(spark):
    rows = [(1, "ab " * 400), (2, "ab " * 200 + "z" * 150 + " ab" * 150)]
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_file(BYTE_LEVEL), 100, overlap=30
    )
    expected_counts = [
        len(load_reference_encoder(BYTE_LEVEL)(text)) for _, text in rows
    ]
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens", "n_chunks") == [
        (1, expected_counts[0], 12),
        (2, expected_counts[1], 4),
    ]


def test_detects_corruption_and_truncation_at_every_offset():
    record = encode_record(7, np.array([1, 2, 70_000], "<u4"))
    [(doc_id, ids)] = scan_records(io.BytesIO(record))
    assert (doc_id, ids.tolist()) == (7, [1, 2, 70_000])
    for offset in range(len(record)):
        # Inject synthetic corruption.
        flipped = record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :]
        for corrupted in (flipped, record[: max(offset, 1)], bytes(len(record))):
            with pytest.raises(CorruptRecordError):
                list(scan_records(io.BytesIO(corrupted)))


def test_records_round_trip_in_stored_and_shuffled_order(spark, tmp_path):
    generator = TextGenerator(8)
    encode = load_reference_encoder(WORD_LEVEL)
    rows = [
        (n * 37 % 101 - 5, generator.text(n % 5)) for n in range(101)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_file(WORD_LEVEL)
    records = TokenRecords.write(
        docs_df, str(tmp_path), tokenizer_path, end_id=1, files=4
    )

    stored = records.read().collect()

    expected = sort_rows((doc_id, [*encode(text), 1]) for doc_id, text in rows)
    assert sort_rows((row.doc_id, row.token_ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows[:-2]),
    ]
    lengths = [len(row.token_ids) for row in stored]
    assert [row.start for row in stored] == list(accumulate(lengths[:-1], initial=0))

    files = [
        tmp_path / "records" / row.file
        for row in records.shards().orderBy("shard").collect()
    ]
    scanned = [
        record
        for file in files
        for record in scan_records(io.BytesIO(file.read_bytes()))
    ]
    assert len(files) > 1
    assert [ids.tolist() for _, ids in scanned] == [row.token_ids for row in stored]

    packed = [
        np.frombuffer(row.token_ids, "<u4")
        for row in records.read(packed=True).collect()
    ]
    assert [ids.tolist() for ids in packed] == [row.token_ids for row in stored]

    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "records" / "000000-lost.rec").write_bytes(b"half")
    shuffled = records.read(shuffle_seed=1).collect()
    assert shuffled == records.read(shuffle_seed=1).collect() != stored
    assert sorted(shuffled, key=lambda row: row.start) == stored

    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        records.read().collect()
