"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

The SVM is trained on labelled sentences, each a bag of words: the cues of a toxic sentence must
reach the positive margin, and every word of a clean sentence must stay below the negative margin.
There are too many clean words to train on at once, so training uses hard negative mining: Spark
scores all clean words, and the highest-scoring ones are added to the training set and the
landmarks. If the labels reveal multi-word insults, a second SVM is trained in the same way on word
n-grams and scores every n-gram.

A text's features are the top three margins of its words and of its n-grams, the number of words and
n-grams with a positive margin, and the number of sentences containing them. Platt scaling (Platt,
1999) converts these into a probability. Chance matches are less likely in a short text, so its
top-scoring word may get extra weight.
"""

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, length, lit

from rillwatch.llm.additive_model import sigmoid
from rillwatch.llm.batches import (
    Columns,
    WorkerSingleton,
    group_starts,
    map_texts,
    text_score,
)
from rillwatch.llm.corpus import sample_labelled_documents, sanitize_text
from rillwatch.llm.pieces import PieceCache
from rillwatch.llm.subsequence_svm import (
    NystromBasis,
    StringKernelSvm,
    SubsequenceKernel,
)
from rillwatch.llm.toxic_words import (
    label_phrases,
    label_sentences,
    spoken_runs,
    spoken_words,
    deduplicate_examples,
)
from rillwatch.sources.files import materialize

MAX_TRAINING_CHARS = 40
MINING_PASSES = 2
SVM_COST = 10.0
NUM_OBFUSCATIONS = 6
CLEAN_MARGIN, TOXIC_MARGIN = -1.0, 1.0
CALIBRATION_STEPS = 50
TOP_K_WORDS = 3
# A text is short if its distinct word count is below this quantile of the toxic examples. Above it
# the labels say little about the effect of length, so padding a text lowers its score no further.
SHORT_TEXT_FRACTION = 0.95
# Lower bound on a text's distinct word count, roughly one sentence.
SENTENCE_WORDS = 10
# L2 penalties on the calibration weights and intercept.
WEIGHT_RIDGE, OFFSET_RIDGE = 0.3, 0.001


@dataclass(frozen=True)
class ToxicityClassifier:
    """A calibrated SVM toxicity classifier.

    ``machine`` scores words and ``phrase_machine`` scores n-grams; either is None if the labels
    give it no training data. ``curve`` holds the calibration weights followed by the intercept.
    """

    machine: StringKernelSvm | None
    curve: tuple[float, ...] = ()
    long_text_words: float = SENTENCE_WORDS
    phrase_machine: StringKernelSvm | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 16_000,
        max_words: int = 1_500,
        landmarks: int = 900,
        kernel: SubsequenceKernel = SubsequenceKernel(),
    ) -> "ToxicityClassifier":
        """Fit to ``labels (doc_id, toxic)`` using a sample of at most ``max_rows`` documents.

        Each training step collects at most ``max_words`` words to the driver. If no toxic word or
        phrase is found, e.g. because the labels are empty or single-class, every text scores 0.
        """
        sample = deduplicate_examples(
            sample_labelled_documents(docs, labels, "toxic", max_rows)
        )
        train = partial(
            train_on_sentences, kernel=kernel, max_words=max_words, landmarks=landmarks
        )
        sentences = label_sentences(sample)
        phrases = label_phrases(sample, sentences)
        word_svm = train(sentences)
        phrase_svm = None if phrases is None else train(phrases)
        if word_svm is None and phrase_svm is None:
            return cls(None)
        extract_signals = _create_signal_extractor(
            docs.sparkSession, word_svm, phrase_svm
        )

        def compute_signal_columns(texts: pa.Array) -> Columns:
            signals, distinct_counts = extract_signals(texts)
            return {"signs": signals.tolist(), "different": distinct_counts}

        signals_df = map_texts(
            sample, compute_signal_columns, "signs array<double>, different long"
        )
        table = signals_df.toArrow().sort_by("doc_id")
        distinct_counts = table["different"].to_numpy()
        targets = table["label"].to_numpy()
        long_text_words = max(
            float(np.quantile(distinct_counts[targets == 1], SHORT_TEXT_FRACTION)),
            SENTENCE_WORDS,
        )
        features = _build_calibration_features(
            np.array(table["signs"].to_pylist()), distinct_counts, long_text_words
        )
        return cls(
            word_svm,
            fit_monotonic_calibration(features, targets),
            long_text_words,
            phrase_svm,
        )

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. Null and empty texts score as clean."""
        if self.machine is None and self.phrase_machine is None:
            return lit(0.0)
        extract_signals = _create_signal_extractor(
            SparkSession.active(), self.machine, self.phrase_machine
        )
        (*weights, intercept), long_text_words = self.curve, self.long_text_words

        def predict_proba(texts: pa.Array) -> np.ndarray:
            features = _build_calibration_features(
                *extract_signals(texts), long_text_words
            )
            return sigmoid((features * weights).sum(axis=1) + intercept)

        return text_score(predict_proba, sanitize_text(text))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter ``docs`` to the rows scoring below ``threshold``, keeping all columns."""
        return docs.filter(self.score(docs["text"]) < threshold)


def train_on_sentences(
    sentences: DataFrame, kernel: SubsequenceKernel, max_words: int, landmarks: int
) -> StringKernelSvm | None:
    """Train an SVM on ``sentences (label, words)``. Return None if either class has no words."""
    word_counts = materialize(
        sentences.select("label", explode("words").alias("word"))
        .filter(length("word") <= MAX_TRAINING_CHARS)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), count("*").alias("sentences"))
    )

    def collect_top_words(
        words: DataFrame, sort_col: str, above: float = 0
    ) -> list[str]:
        # Filter on the driver: a Spark filter would score every word twice, using two Python
        # workers per task.
        top_words = words.orderBy(desc(sort_col), "word").limit(max_words)
        return [row.word for row in top_words.collect() if row[sort_col] > above]

    clean_words = word_counts.filter("toxic = 0")
    toxic_words = collect_top_words(word_counts.filter("toxic > 0"), "toxic")
    common_words = collect_top_words(clean_words, "sentences")
    if not toxic_words or not common_words:
        return None
    svm = _train_classifier(kernel, toxic_words, common_words, landmarks)
    hard_negatives = []
    for _ in range(MINING_PASSES):
        margin_cache = _create_margin_cache(sentences.sparkSession, svm)
        margin = text_score(partial(_get_word_margins, margin_cache), col("word"))
        scored_words = clean_words.withColumn("margin", margin)
        hard_negatives = (
            collect_top_words(scored_words, "margin", above=CLEAN_MARGIN)
            + hard_negatives
        )
        svm = _train_classifier(
            kernel,
            toxic_words,
            list(dict.fromkeys(hard_negatives + common_words)),
            landmarks,
        )
    return svm


def _train_classifier(
    kernel: SubsequenceKernel, toxic_words: list[str], clean: list[str], landmarks: int
) -> StringKernelSvm:
    obfuscations = sorted(
        set(_generate_obfuscations(toxic_words)) - {*toxic_words, *clean}
    )
    landmark_words = (toxic_words[: landmarks // 2] + clean)[:landmarks]
    labels = np.repeat([1, -1], [len(toxic_words) + len(obfuscations), len(clean)])
    return NystromBasis(kernel, landmark_words).train(
        toxic_words + obfuscations + clean, labels, SVM_COST
    )


def _generate_obfuscations(toxic_words: list[str]) -> Iterator[str]:
    """Yield variants with a doubled character or an inserted underscore, as extra positives."""
    for word in toxic_words:
        rng = random.Random(word)
        for _ in range(NUM_OBFUSCATIONS):
            position = rng.randint(1, len(word))
            yield word[:position] + rng.choice([word[position - 1], "_"]) + word[
                position:
            ]


def _create_margin_cache(
    spark: SparkSession, svm: StringKernelSvm
) -> WorkerSingleton[PieceCache]:
    def compute_margins(words: pa.Array) -> np.ndarray:
        return svm.margins(words.to_pylist())

    return WorkerSingleton(
        spark, lambda _: PieceCache(compute_margins, pa.float64()), None
    )


def _get_word_margins(
    shared: WorkerSingleton[PieceCache], words: pa.Array
) -> np.ndarray:
    return shared.get()(words.cast(pa.large_string())).to_numpy()


def _create_signal_extractor(
    spark: SparkSession, *svms: StringKernelSvm | None
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    return partial(
        _extract_toxicity_signals,
        *(svm and _create_margin_cache(spark, svm) for svm in svms),
    )


def _extract_toxicity_signals(
    of_words: WorkerSingleton[PieceCache] | None,
    of_runs: WorkerSingleton[PieceCache] | None,
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's signals (top margins and log hit counts) and its distinct word count.

    A hit is a word or n-gram with a positive margin. ``of_words`` and ``of_runs`` are the margin
    caches for words and n-grams.
    """
    extractors = [
        (spoken_words, of_words),
        *([(spoken_runs, of_runs)] if of_runs else []),
    ]
    margin_stats, hits = [], []
    for tokenize, margin_cache in extractors:
        terms, text_indices, sentence_indices = tokenize(texts)
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary
        margins = (
            _get_word_margins(margin_cache, vocabulary)
            if margin_cache
            else np.full(len(vocabulary), CLEAN_MARGIN)
        )
        margin_stats.append(
            _top_word_margins(margins, term_ids, text_indices, len(texts))
        )
        is_hit = margins[term_ids] > 0
        hits.append([text_indices[is_hit], sentence_indices[is_hit]])

    text_indices, sentence_indices = np.concatenate(hits, axis=1)
    sentence_text_indices = text_indices[
        np.unique(sentence_indices, return_index=True)[1]
    ]
    hit_counts = [
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, sentence_text_indices)
    ]
    excess_margins, distinct_counts = zip(*margin_stats)
    # The margins already reflect the first hit, so counts of 0 and 1 both map to 0.
    return (
        np.column_stack([*excess_margins, *np.log(np.maximum(hit_counts, 1))]),
        distinct_counts[0],
    )


def _top_word_margins(
    margins: np.ndarray, term_ids: np.ndarray, text_indices: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top-k margins in excess of ``CLEAN_MARGIN``, and its distinct term count.

    A repeated term is ranked only once. ``texts`` is the number of texts.
    """
    text_term_keys = np.sort(text_indices.astype(np.int64) << 32 | term_ids)
    text_indices, term_ids = np.divmod(
        text_term_keys[group_starts(text_term_keys)], 1 << 32
    )
    distinct_counts = np.bincount(text_indices, minlength=texts)
    margins = np.minimum(margins, TOXIC_MARGIN)[term_ids]

    candidates = np.flatnonzero(margins > CLEAN_MARGIN)
    candidates = candidates[
        np.lexsort((-margins[candidates], text_indices[candidates]))
    ]
    margins = margins[candidates]
    text_indices = text_indices[candidates]
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    is_top_k = ranks < TOP_K_WORDS
    excess_margins = np.zeros((texts, TOP_K_WORDS))
    excess_margins[text_indices[is_top_k], ranks[is_top_k]] = (
        margins[is_top_k] - CLEAN_MARGIN
    )
    return excess_margins, distinct_counts


def _build_calibration_features(
    signals: np.ndarray, distinct_counts: np.ndarray, long_text_words: float
) -> np.ndarray:
    """Append the top word margin scaled by text brevity. A fully clean text gets all zeros."""
    brevity = np.log(
        long_text_words / distinct_counts.clip(SENTENCE_WORDS, long_text_words)
    )
    return np.column_stack([signals, signals[:, 0] * brevity])


def fit_monotonic_calibration(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit non-negative weights and an intercept, so a more toxic word never lowers the score."""
    feature_mask = np.ones(features.shape[1])
    while (coefficients := _fit_platt_scaling(features * feature_mask, labels))[
        :-1
    ].min() < 0:
        feature_mask[coefficients[:-1].argmin()] = 0
    return tuple(coefficients.tolist())


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, smoothing the targets towards 0.5 to keep coefficients finite."""
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], WEIGHT_RIDGE), OFFSET_RIDGE)
    coefficients = np.zeros(design.shape[1])
    for _ in range(CALIBRATION_STEPS):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.diag(
            ridge
        )
        coefficients += np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - coefficients * ridge
        )
    return coefficients
