"""A generalised additive model with pairwise interactions, for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(KDD 2013). Cyclic boosting fits a shallow tree to one feature at a time, and each feature's trees
are summed into a lookup table over its bins. Tables for the feature pairs that best explain the
residuals are then fitted in the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_TREE_DEPTH = 2
_LEAF_PENALTY = 5.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose log odds are ``intercept`` plus a table lookup per feature and pair."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _assign_bins(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 64,
    n_cycles: int = 40,
    n_pairs: int = 6,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit a model to ``features`` and 0/1 ``labels``. With no training rows, it predicts 0.5."""
    edges = [_compute_bin_edges(values, n_bins) for values in features.T]
    bins = _assign_bins(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables: dict[Term, np.ndarray] = {}

    def build_histograms(term: Term) -> np.ndarray:
        """Sum the negative gradients and the Hessians of the loss in each cell of a term."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _sigmoid(log_odds)
        derivatives = (labels - probs, probs * (1 - probs))
        return np.array(
            [np.bincount(cells, x, np.prod(shape)).reshape(shape) for x in derivatives]
        )

    def boost(terms: Sequence[Term]) -> None:
        for term in list(terms) * n_cycles:
            sums = build_histograms(term)
            step = learning_rate * (
                _fit_feature_tree(sums)
                if len(term) == 1
                else _fit_interaction_tree(sums)[1]
            )
            tables[term] = tables.get(term, 0) + step
            log_odds[:] += step[tuple(bins[feature] for feature in term)]

    non_constant = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]
    boost([(feature,) for feature in non_constant])
    pairs = sorted(
        combinations(non_constant, 2),
        key=lambda pair: -_fit_interaction_tree(build_histograms(pair))[0],
    )
    boost(pairs[:n_pairs])
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins * 3 // 4), method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4 - 1]
    lower_idx = np.union1d(
        np.minimum(distinct.searchsorted(quantiles), len(distinct) - 2), widest_gaps
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _assign_bins(features: np.ndarray, edges: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [
        bin_edges.searchsorted(values)
        for bin_edges, values in zip(edges, features.T, strict=True)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_feature_tree(sums: np.ndarray, depth: int = _TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree to one feature and return its leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.repeat(_leaf_value(total), sums.shape[1])
    left = sums.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(_gain(left) + _gain(total - left))
    return np.concatenate(
        [
            _fit_feature_tree(child, depth - 1)
            for child in np.split(sums, [split], axis=1)
        ]
    )


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per feature and return its gain and per-cell values."""
    low_low = sums.cumsum(axis=1).cumsum(axis=2)
    low_high = low_low[:, :, -1:] - low_low
    high_low = low_low[:, -1:, :] - low_low
    leaves = (
        low_low,
        low_high,
        high_low,
        low_low[:, -1:, -1:] - low_low - low_high - high_low,
    )
    gains = sum(map(_gain, leaves))
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    values = np.array([_leaf_value(leaf[:, row, column]) for leaf in leaves])
    rows, columns = np.indices(gains.shape)
    return gains[row, column], values[2 * (rows > row) + (columns > column)]
