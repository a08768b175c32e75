"""Test text statistics, calibrated quality rules and the additive quality classifier."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from rillwatch.llm import quality_rules, queries, queries_sql
from rillwatch.llm.additive_model import fit_additive_model
from rillwatch.llm.binomial import clopper_pearson_upper_bound
from rillwatch.llm.corpus import clean_binary_labels, sample_labelled_documents, load
from rillwatch.llm.quality_classifier import QualityClassifier
from tests.llm.support import (
    TextGenerator,
    run_corpus_sql,
    documents,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support.data import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, is_repetitive = len(
        re.findall(r"[#*$%&|<>]", text)
    ), 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        is_repetitive or len(words) < 20,
    )


def make_text_with_symbols(text_gen, share):
    return " ".join(
        word + "##" * (text_gen.random.random() < share) for word in text_gen.words(60)
    )


def test_only_base_rule_applies_without_labels(spark):
    distinct_words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        distinct_words[:19],
        distinct_words[:20],
        *(distinct_words[:n] + distinct_words[:15] for n in (85, 84)),
    ]
    rows = [
        (n, " ".join(words)) for n, words in enumerate(boundary_cases)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows).withColumn("lang", lit(None))

    result_df = quality_rules.apply_quality_rules(
        docs_df, create_df(spark, [], LABELS_SCHEMA)
    )

    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert [row[-1] for row in expected[:4]] == [True, False, False, True]
    assert collect_sorted_tuples(
        result_df, "doc_id", *BASE_COLUMNS, "kept"
    ) == sort_rows((*r, not r[-1]) for r in expected)


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 59), (3, 40), (20, 1000)])
def test_binomial_cdf_at_clopper_pearson_bound_equals_alpha(failures, trials):
    rate = clopper_pearson_upper_bound(failures, trials, 0.05)
    counts = range(failures + 1)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in counts
    )
    assert sum(terms) == pytest.approx(0.05)
    assert clopper_pearson_upper_bound(trials, trials, 0.05) == 1


def test_per_stratum_risk_bound_holds_on_unlabelled_documents(spark):
    text_gen = TextGenerator(3)
    # Good documents in the null stratum have nearly as many symbols as bad documents.
    doc_specs = [("plain", 1, 0.1)] * 4 + [("plain", 0, 0.5)] * 4 + [(None, 1, 0.4)] * 2
    doc_specs = doc_specs * 400 + [("rare", 1, 0.1), ("rare", 0, 0.9)] * 10
    rows = [
        (n, make_text_with_symbols(text_gen, symbol_rate), *lang_and_quality)
        for n, (*lang_and_quality, symbol_rate) in enumerate(doc_specs)
    ]
    docs_df = create_df(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )
    metrics_df = quality_rules.measure(docs_df).cache()

    calibration = quality_rules.calibrate(
        metrics_df, docs_df.filter("doc_id >= 2000"), risk=0.05
    )

    strata = {row.stratum: row for row in calibration.strata.collect()}
    assert set(strata) == {"plain", None}
    assert strata["plain"].cutoffs["symbols"] < strata[None].cutoffs["symbols"] < 1
    for row in strata.values():
        assert row.risk_bound == pytest.approx(
            clopper_pearson_upper_bound(row.n_rejected, row.n_good, 0.05 / 3)
        )
    results = quality_rules.apply_calibration(metrics_df, calibration).join(
        docs_df, "doc_id"
    )
    results = results.filter("doc_id < 2000 OR lang = 'rare'").groupBy(
        "lang", "quality"
    )
    pass_rates = {
        (lang, quality): rate
        for lang, quality, rate in results.agg(avg(col("kept").cast("int"))).collect()
    }
    assert min(pass_rates["plain", 1], pass_rates[None, 1]) >= 0.95
    assert pass_rates["plain", 0] < 0.3
    assert pass_rates["rare", 0] == 1


def test_quality_rule_query_matches_sql_and_rarely_rejects_good_documents(spark, fleet):
    result_df = queries.quality_rule_verdicts(spark, fleet).cache()
    expected = run_corpus_sql(fleet, queries_sql.BASE_QUALITY_COUNTS)
    assert_same_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)
    labelled_df = result_df.join(load(spark, fleet, "labels"), "doc_id")
    rejected_df = labelled_df.filter("NOT kept AND NOT base_failed")
    assert rejected_df.count() > 10
    assert rejected_df.filter("quality = 1").count() <= 3


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(features[:4000], labels[:4000], pairs=pairs)
        return model, np.mean(
            (model.probabilities(features[4000:]) > 0.5) == labels[4000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.97
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_classifier_is_accurate_on_held_out_documents(spark, fleet):
    predictions_df = queries.quality_scores(spark, fleet).join(
        load(spark, fleet, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(predictions_df.filter("held_out"), "quality", "predicted")
    )
    assert confusion_matrix[0, 0] > 10 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]


def test_classifier_scores_edge_case_rows(spark):
    text_gen = TextGenerator(4)
    rows = [
        (n, make_text_with_symbols(text_gen, 0.9 * (n % 2))) for n in range(60)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    labels_df = create_df(
        spark, [(doc_id, 1 - (doc_id or 0) % 2) for doc_id, _ in rows], LABELS_SCHEMA
    )

    classifier = QualityClassifier.fit(docs_df, labels_df)

    scored_rows = collect_sorted_tuples(
        docs_df.select("text", classifier.score(col("text")).alias("score"))
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[None] == dict(scored_rows)[""]
    filtered_df = classifier.keep_good(docs_df).filter("doc_id < 60")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 60, 2))


def test_sample_respects_max_rows_and_excludes_invalid_labels(spark):
    labels_df = create_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_tuples(clean_binary_labels(labels_df, "quality")) == [(1, 1)]
    docs_df = documents(spark, [(n, "text") for n in range(30)] * 2)
    labels_df = create_df(spark, [(n, 1) for n in range(500)], LABELS_SCHEMA)
    assert (
        sample_labelled_documents(docs_df, labels_df, "quality", max_rows=10).count()
        == 10
    )
