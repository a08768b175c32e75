"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of table lookups: one table per feature, plus one per selected feature pair.
Cyclic boosting adds a shallow tree to each table in turn with a small learning rate, so that
correlated features share their contribution. The selected pairs are those that best explain the
residuals of the main effects.
"""

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 12
MIN_LEAF_ROWS = 3
L2_PENALTY = 1.0
MAX_LEAF_VALUE = 4.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass
class Term:
    """A lookup ``table`` over one or two ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, rows: np.ndarray, features: tuple[int, ...], num_bins: int
    ) -> "Term":
        """Create a term with a zero-initialised table.

        Half the bin edges are quantiles. The rest are evenly spaced, to cover gaps in the data.
        """
        fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
        edges = tuple(
            np.union1d(
                np.quantile(column, fractions),
                column.min() + np.ptp(column) * fractions,
            )
            for column in rows[:, features].T
        )
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """A binary classifier whose log-odds are the ``intercept`` plus the sum of its ``terms``."""

    intercept: float
    terms: list[Term] = field(default_factory=list)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    cycles: int = 60,
    pairs: int = 6,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If a class is missing, it predicts the smoothed positive rate."""
    num_positives = int(labels.sum())
    model = AdditiveModel(
        float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    )
    if num_positives in (0, len(labels)):
        return model
    booster = _NewtonBooster(rows, labels, model.intercept)
    features = range(rows.shape[1])
    main_effects = [Term.blank(rows, (feature,), FEATURE_BINS) for feature in features]
    booster.cycle(main_effects, cycles, learning_rate)
    candidates = [
        Term.blank(rows, pair, PAIR_BINS) for pair in combinations(features, 2)
    ]
    top_interactions = sorted(candidates, key=booster.interaction, reverse=True)[:pairs]
    booster.cycle(top_interactions, cycles, learning_rate)
    return AdditiveModel(model.intercept, main_effects + top_interactions)


class _NewtonBooster:
    """Newton boosting for logistic loss. Histograms hold per-bin residuals, Hessians and counts."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, intercept: float):
        self._rows, self._labels = rows, labels
        self._log_odds = np.full(len(rows), intercept)

    def cycle(self, terms: list[Term], cycles: int, learning_rate: float) -> None:
        """Run ``cycles`` boosting rounds, each adding one tree to every term in turn."""
        cells_per_term = [term.cells(self._rows) for term in terms]
        for _ in range(cycles):
            for term, cells in zip(terms, cells_per_term):
                step = learning_rate * _fit_tree(self._histogram(term, cells))[1]
                term.table += step
                self._log_odds += step.ravel()[cells]

    def interaction(self, term: Term) -> float:
        """Return the interaction strength of a feature pair: the gain of one tree fitted to it."""
        return _fit_tree(self._histogram(term, term.cells(self._rows)))[0]

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        probs = sigmoid(self._log_odds)
        weights = (self._labels - probs, probs * (1 - probs), None)
        sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
        return np.reshape(sums, (3, *term.table.shape))


def _fit_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree and return its gain and per-bin leaf values."""
    if histogram.ndim == 2:
        split = _best_split_index(_split_gains(histogram))
        stumps = [
            _fit_stump(child)
            for child in np.split(histogram, [split + 1], axis=1)
            if child.size
        ]
        return sum(gain for gain, _ in stumps), np.concatenate(
            [values for _, values in stumps]
        )
    row_tree, (gain, column_values) = _fit_interaction_tree(
        histogram
    ), _fit_interaction_tree(histogram.swapaxes(1, 2))
    return row_tree if row_tree[0] >= gain else (gain, column_values.T)


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on the first feature, then on the second in each child."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    gains = _split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)
    split = _best_split_index(gains)
    values = np.empty(histogram.shape[1:])
    values[: split + 1], values[split + 1 :] = (
        _fit_stump(left[:, split])[1],
        _fit_stump(right[:, split])[1],
    )
    return gains[split], values


def _fit_stump(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    gains = _split_gains(histogram)
    split = _best_split_index(gains) + 1
    left = histogram[:, :split].sum(axis=1)
    right = histogram[:, split:].sum(axis=1)
    return gains[split - 1], np.where(
        np.arange(len(gains)) < split, _leaf_value(left), _leaf_value(right)
    )


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin of the last axis. The last entry is no split."""
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    return left[0] * _leaf_value(left) + right[0] * _leaf_value(right)


def _leaf_value(leaf_stats: np.ndarray) -> np.ndarray:
    residual, hessian, count = leaf_stats
    newton_step = np.clip(
        residual / (hessian + L2_PENALTY), -MAX_LEAF_VALUE, MAX_LEAF_VALUE
    )
    return newton_step * (count >= MIN_LEAF_ROWS)


def _best_split_index(gains: np.ndarray) -> int:
    """Return the index of the best split. Ties take the middle one, to bisect a gap in the data."""
    tied_indices = np.flatnonzero(gains == gains.max())
    return int(tied_indices[len(tied_indices) // 2])
