"""Text quality scoring with an additive model over text statistics."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rillwatch.llm.additive_model import AdditiveModel, fit_additive_model
from rillwatch.llm.batches import map_texts, text_score
from rillwatch.llm.corpus import sample_labelled_documents, sanitize_text
from rillwatch.llm.text_statistics import text_statistics

# Maps each ratio feature to its (numerator, denominator) statistics.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "sentence_ends": ("n_sentence_ends", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutters", "n_words"),
    "vocabulary": ("n_distinct_words", "n_words"),
}
FEATURES = ("log_words", *RATIO_FEATURES)


@dataclass(frozen=True)
class QualityClassifier:
    """A quality classifier backed by an additive ``model`` over ``FEATURES`` (a few kilobytes)."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 30_000,
        **boosting_params,
    ):
        """Train on ``labels (doc_id, quality)`` using a sample of at most ``max_rows`` documents.

        Features, not texts, are collected to the driver. Without labels, every text scores 0.5.
        """
        sample = sample_labelled_documents(docs, labels, "quality", max_rows)
        schema = ", ".join(f"{name} double" for name in FEATURES)
        table = map_texts(sample, quality_features, schema).toArrow().sort_by("doc_id")
        feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
        return cls(
            fit_additive_model(
                feature_matrix, table["label"].to_numpy(), **boosting_params
            )
        )

    def score(self, text: Column) -> Column:
        """Predict from the text alone the probability of high quality. Null is scored as empty."""
        return text_score(
            partial(_predict_probabilities, self.model), sanitize_text(text)
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``threshold``, keeping all columns."""
        return docs.filter(self.score(docs["text"]) >= threshold)


def _predict_probabilities(model: AdditiveModel, texts: pa.Array) -> np.ndarray:
    return model.probabilities(np.column_stack(list(quality_features(texts).values())))


def quality_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for each text. All features are 0 for a text without words."""
    stats = text_statistics(texts)
    ratios = {
        name: stats[num] / np.maximum(stats[denom], 1)
        for name, (num, denom) in RATIO_FEATURES.items()
    }
    return {"log_words": np.log1p(stats["n_words"])} | ratios
