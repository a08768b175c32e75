"""Test the kernel against a reference implementation and the classifier on held-out texts.

The insults and the sentences containing them are synthetic test data.
"""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from rillwatch.llm import queries
from rillwatch.llm.corpus import load
from rillwatch.llm.subsequence_svm import NystromBasis, SubsequenceKernel
from rillwatch.llm.toxicity import ToxicityClassifier, fit_monotonic_calibration
from tests.llm.support import (
    TextGenerator,
    documents,
    create_df,
    make_edge_case_rows,
    collect_sorted_tuples,
)

INSULTS = ["blockhead", "nitwit", "numbskull", "dimwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_kernel(kernel, left, right):
    def extract_features(string):
        padded, weights = f"^{string}$", Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (gap := indices[-1] - indices[0] + 1 - length) <= kernel.max_gap:
                    weights["".join(padded[i] for i in indices)] += kernel.decay**gap
        return weights

    def dot(a, b):
        return sum(weight * b[key] for key, weight in a.items())

    a = extract_features(left)
    b = extract_features(right)
    return dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))


@pytest.fixture(scope="module")
def classifier(spark):
    generator, rows = TextGenerator(13), []
    for n in range(700):
        words = generator.words(10)
        if n < 60:
            words[n % 10] = INSULTS[n % len(INSULTS)]
        rows.append((n, " ".join(words)))
    # Add near-duplicates of one toxic sentence whose other words are harmless.
    shared_prefix = " ".join(generator.words(20))
    rows += [
        (n, f"{shared_prefix} nitwit harmless bystander {n}") for n in range(700, 730)
    ]
    labels = [(n, int(n < 60 or n >= 700)) for n, _ in rows]
    return ToxicityClassifier.fit(
        documents(spark, rows + make_edge_case_rows()),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def collect_scores(spark, classifier, rows):
    scored_df = documents(spark, rows).select(
        "text", classifier.score(col("text")).alias("score")
    )
    return collect_sorted_tuples(scored_df)


def test_embedding_dot_products_match_kernel_for_every_landmark():
    kernel = SubsequenceKernel()
    landmarks = ["banana", "bandana", "a", "ñandú", "banana"]
    samples = ["bananas", "b.a.n", "nab", "xyz", "aaaaaaa"]
    basis = NystromBasis(kernel, landmarks)
    expected = [[reference_kernel(kernel, a, b) for b in landmarks] for a in samples]
    np.testing.assert_allclose(
        basis.embed(samples) @ basis.embed(landmarks).T, expected, atol=1e-5
    )


def test_detects_obfuscated_insults_in_long_text(spark, classifier):
    obfuscated = [
        "NITWIT!",
        "n i t w i t",
        "n.i.t.w.i.t",
        "block-head",
        "blocckhead",
        "numbxskull",
    ]
    obfuscated += ["dimwiit", "nit​wit", "blockheads"]
    long_text = TextGenerator(14).text(2000)
    rows = [(n, f"{long_text} you {word}") for n, word in enumerate(obfuscated)]
    false_negatives = [
        text[len(long_text) :]
        for text, score in collect_scores(spark, classifier, rows)
        if score < 0.3
    ]
    assert false_negatives == []


def test_padding_long_text_does_not_lower_score(spark, classifier):
    paddings = (" ".join(map(str, range(count))) for count in (100, 50_000))
    rows = [(n, f"nitwit {padding}") for n, padding in enumerate(paddings)]
    (_, short_score), (_, long_score) = collect_scores(spark, classifier, rows)
    assert short_score == long_score > 0.3


def test_repeated_insult_scores_higher_than_single_occurrence(spark):
    generator = TextGenerator(16)

    def make_text(num_insults):
        endings = ["nitwit"] * num_insults + generator.words(12 - num_insults)
        return " ".join(
            f"{' '.join(generator.words(6))} {ending}." for ending in endings
        )

    rows = [(n, make_text(4 + n % 6 if n < 50 else int(n < 90))) for n in range(500)]
    labels_df = create_df(spark, [(n, int(n < 50)) for n, _ in rows], LABELS_SCHEMA)
    model = ToxicityClassifier.fit(documents(spark, rows), labels_df)

    base_text = make_text(1)
    texts = [base_text, base_text + " Nitwit." * 49, base_text + " nitwit" * 49]
    scores = dict(collect_scores(spark, model, list(enumerate(texts))))
    assert [scores[text] > 0.3 for text in texts] == [False, True, True]


def test_learns_toxic_phrase_made_of_harmless_words(spark):
    generator = TextGenerator(17)
    phrase = ["soggy", "paper", "hat"]

    def make_text(contiguous):
        gaps = [generator.words(0 if contiguous else 2) for _ in phrase]
        middle = [word for part, gap in zip(phrase, gaps) for word in (part, *gap)]
        return " ".join(
            [*generator.words(3), *middle, *generator.words(12 - len(middle))]
        )

    rows = [(n, make_text(n < 50)) for n in range(500)]
    labels_df = create_df(spark, [(n, int(n < 50)) for n, _ in rows], LABELS_SCHEMA)
    model = ToxicityClassifier.fit(documents(spark, rows), labels_df)

    toxic = [make_text(True), f"{generator.text(200)} You SOGGY papper-hat!"]
    clean = [make_text(False), *(text for _, text in make_edge_case_rows())]
    scores = collect_scores(spark, model, list(enumerate(toxic + clean)))
    assert {text for text, score in scores if score > 0.3} == set(toxic)


def test_negatively_correlated_feature_gets_zero_weight():
    labels = np.arange(200) % 2
    features = np.column_stack([labels, 1 - labels]) + np.random.default_rng(1).random(
        (200, 2)
    )
    correlated_weight, anticorrelated_weight, _ = fit_monotonic_calibration(
        features, labels
    )
    assert correlated_weight > 0 and anticorrelated_weight == 0


def test_clean_and_edge_case_texts_score_below_threshold(spark, classifier):
    generator = TextGenerator(15)
    rows = (
        [(n, generator.text()) for n in range(200)]
        + [(200, "harmless bystander")]
        + make_edge_case_rows()
    )
    scores = collect_scores(spark, classifier, rows)
    assert len(scores) == len(rows)
    assert all(dict(scores)[None] <= score < 0.3 for _, score in scores)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, None)]])
def test_keeps_all_documents_when_labels_are_uninformative(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert (
        ToxicityClassifier.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        .keep_clean(docs_df)
        .count()
        == 2
    )


def test_query_has_high_precision_and_recall_on_held_out_documents(spark, fleet):
    corpus_dir = fleet.replace("sf0.01", "sf0.1")
    predictions_df = queries.toxicity_scores(spark, corpus_dir).join(
        load(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(predictions_df.filter("held_out"), "toxic", "predicted")
    )
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
