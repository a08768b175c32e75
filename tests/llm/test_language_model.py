"""Test the persisted language model against a pure-Python Kneser-Ney reference implementation."""

import math
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from rillwatch.llm import ngram_counts, queries, queries_sql
from rillwatch.llm.hash_arrays import Counts, HashArray, MappedHashArray
from rillwatch.llm.language_model import LanguageModel
from tests.llm.support import (
    TextGenerator,
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support.data import assert_same_rows, collect_rows

BEGIN, END = " begin", " end"


def tokenize_text(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        END,
    ]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            lower_order_counts, count_of_counts = Counter(), Counter(counts.values())
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (BEGIN,) else 1
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = lower_order_counts
        self.totals = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.following.items()
        }

    def grams(self, text):
        padded = [BEGIN] * (self.order - 1) + tokenize_text(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.following[context].get(ngram[-1], 0),
            self.totals[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def phrases(seed, count):
    """Generate texts from recurring trigrams, so that each word strongly predicts the next."""
    trigram_gen = TextGenerator(11)
    text_gen = TextGenerator(seed)
    trigrams = [" ".join(trigram_gen.words(3)) for _ in range(300)]
    return [
        " ".join(text_gen.random.choices(trigrams, k=8) + text_gen.words(4))
        for _ in range(count)
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(phrases(1, 100), order=3)
    for context in [
        (BEGIN, BEGIN),
        ("never", "seen"),
        model.grams(phrases(1, 1)[0])[3][:2],
    ]:
        outcomes = [*model.following[()], "unknown"]
        assert sum(
            model.probability((*context, word)) for word in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = [*enumerate(phrases(1, 150)), *make_edge_case_rows()]
    rows = train_rows + list(enumerate([*phrases(2, 30), "never seen"], 500))
    LanguageModel.train(documents(spark, train_rows), str(tmp_path), order)

    scored_df = LanguageModel.load(spark, str(tmp_path)).score(documents(spark, rows))

    reference = ReferenceLanguageModel([text for _, text in train_rows], order)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize_text(text)),
            "score": reference.score(text),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(scored_df.select("doc_id", "n_tokens", "score"), expected)


def test_join_fallback_matches_memory_mapped_scores_exactly(spark, tmp_path):
    train_df = documents(spark, list(enumerate(phrases(1, 150))))
    docs_df = documents(spark, [*enumerate(phrases(2, 30)), *make_edge_case_rows()])
    mapped_df = LanguageModel.train(train_df, f"{tmp_path}/mapped", 3).score(docs_df)
    joined_df = LanguageModel.train(
        train_df, f"{tmp_path}/joined", 3, max_mapped=0
    ).score(docs_df, 0)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(mapped_df)
    assert all(
        row.score > row.base_score for row in mapped_df.filter("doc_id < 30").collect()
    )


def test_model_trained_without_ranks_can_be_memory_mapped(spark, tmp_path):
    texts = phrases(1, 150)
    rows = [*enumerate(phrases(2, 30)), *make_edge_case_rows()]
    train_df = documents(spark, list(enumerate(texts)))
    model = LanguageModel.train(train_df, str(tmp_path), 3, max_mapped=0)

    scored_df = model.score(documents(spark, rows))

    reference = ReferenceLanguageModel(texts, 3)
    expected = [
        {"doc_id": doc_id, "score": reference.score(text)} for doc_id, text in rows
    ]
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


def test_training_cleans_up_shuffle_files(spark, tmp_path):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_ids():
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*")
        }

    initial_ids = list_shuffle_ids()
    LanguageModel.train(
        documents(spark, list(enumerate(phrases(1, 150)))), str(tmp_path), 3
    )
    deadline = time.monotonic() + 2
    # One shuffle may remain: the corpus size aggregation, which holds only one number per task.
    while len(list_shuffle_ids() - initial_ids) > 1:
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_training_does_not_rescan_input_per_split(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, list(enumerate(phrases(1, 150))))
    LanguageModel.train(
        docs_df.mapInArrow(count_rows, docs_df.schema), str(tmp_path), 3
    )

    # One scan each for the corpus size, the vocabulary and the n-grams.
    assert rows_read.value == 3 * 150


@pytest.mark.parametrize("texts", [[], [None], ["one"]])
def test_training_handles_empty_splits(spark, tmp_path, texts):
    model = LanguageModel.train(
        documents(spark, list(enumerate(texts))), str(tmp_path), 3
    )

    scored_df = model.score(documents(spark, [(0, "one two")]))

    assert_same_rows(
        scored_df.select("score"),
        [{"score": ReferenceLanguageModel(texts, 3).score("one two")}],
    )


def test_splits_are_flushed_separately_without_losing_ngrams(monkeypatch):
    monkeypatch.setattr(ngram_counts, "TOKENS_PER_FLUSH", 100)
    slices = np.random.default_rng(1).integers(300, size=(30, 3, 50), dtype=np.uint64)

    flushes = [
        np.stack(columns)
        for columns in ngram_counts._coalesce_slices(map(list, slices))
    ]

    assert Counter(zip(*np.hstack(flushes))) == Counter(zip(*np.hstack(slices)))
    assert all(
        len(set(columns[-2] % ngram_counts.NUM_SPLITS)) == 1 for columns in flushes
    )
    assert max(len(columns[0]) for columns in flushes) < 100 + 50


@pytest.mark.parametrize("size", [0, 1, 1_024, 5_000])
@pytest.mark.parametrize("kind", [np.uint8, np.uint32, np.uint64])
def test_keys_differing_in_low_bits_are_aggregated_separately(kind, size):
    high_bits, low_bits = np.random.default_rng(size).integers(
        8, size=(2, size), dtype=kind
    )
    keys = high_bits << np.iinfo(kind).bits - 3 | low_bits

    sums = Counts.summed(keys, [keys], [np.ones(size, np.uint8)])

    expected_keys, expected_counts = np.unique(keys, return_counts=True)
    assert sums.keys.tolist() == sums.symbols[0].tolist() == expected_keys.tolist()
    assert sums.counts[0].tolist() == expected_counts.tolist()


def test_outlier_count_does_not_widen_all_shard_entries(tmp_path):
    keys = np.arange(10_000, dtype=np.uint64)
    counts = [
        np.append(1 << 40, np.arange(1, len(keys)) % modulus)
        for modulus in (2, 3, 4, 5)
    ]

    file_name = Counts(keys, [keys], counts).write(tmp_path.as_uri(), "contexts")

    table = HashArray(tmp_path.as_uri(), 1, len(counts), {0: (file_name, len(keys))})
    assert np.array_equal(MappedHashArray(table).look_up(keys)[:-1], counts)
    assert (tmp_path / file_name).stat().st_size < 10 * len(keys)


@pytest.mark.parametrize(
    ("size", "bits"), [(1, 64), (2, 64), (255, 9), (5_000, 40), (5_000, 64)]
)
def test_lookup_distinguishes_keys_differing_by_one_bit(tmp_path, size, bits):
    keys = np.unique(
        ~np.random.default_rng(size).integers(1 << bits, size=size, dtype=np.uint64)
    )
    file_name = Counts(keys, [keys], [np.arange(len(keys)) + 1]).write(
        tmp_path.as_uri(), "grams"
    )
    table = HashArray(tmp_path.as_uri(), 1, 1, {0: (file_name, len(keys))})

    lookup_keys = np.concatenate(
        [keys, *(keys ^ np.uint64(1 << bit) for bit in range(64))]
    )
    ranks = {key: rank for rank, key in enumerate(keys.tolist(), start=1)}
    expected = [ranks.get(key, 0) for key in lookup_keys.tolist()]
    assert MappedHashArray(table).look_up(lookup_keys).tolist() == [expected, expected]
    assert np.array_equal(table.entries(file_name)["key"], keys.view(np.int64))


@pytest.mark.parametrize("crowd", [3, 300])
def test_lookup_distinguishes_keys_with_identical_high_bits(tmp_path, crowd):
    prefixes = np.sort(
        np.random.default_rng(crowd).integers(1 << 54, size=50, dtype=np.uint64)
    )
    lookup_keys = (
        prefixes[:, None] << 10 | np.arange(2 * crowd + 1, dtype=np.uint64)
    ).ravel()
    is_stored = lookup_keys % 2 == 1
    keys = lookup_keys[is_stored]
    file_name = Counts(keys, [keys], [np.arange(len(keys)) + 1]).write(
        tmp_path.as_uri(), "grams"
    )
    table = HashArray(tmp_path.as_uri(), 1, 1, {0: (file_name, len(keys))})

    expected = (np.cumsum(is_stored) * is_stored).tolist()
    assert MappedHashArray(table).look_up(lookup_keys).tolist() == [expected, expected]


def test_language_model_query_uses_trigram_model(spark, tmp_path):
    rows = list(enumerate(phrases(1, 150)))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    scored_df = queries.language_model_scores(spark, str(tmp_path))

    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 7 != 2], order=3
    )
    expected = [
        {"doc_id": doc_id, "score": reference.score(text)} for doc_id, text in rows
    ]
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


def test_language_model_query_base_columns_match_sql(spark, fleet):
    rows = collect_rows(
        queries.language_model_scores(spark, fleet).drop("score", "perplexity")
    )
    doc_ids = [row["doc_id"] for row in rows]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in doc_ids],
        }
    )
    assert_same_rows(
        rows, run_corpus_sql(fleet, queries_sql.WORD_FREQUENCY_SCORES, folds=folds)
    )
