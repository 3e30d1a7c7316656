"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions", KDD 2013. Each round
iterates over the terms, fits a depth-2 tree to the residuals using only that term's bins, and adds
it to the term's lookup table with shrinkage. Main effects are fitted first, followed by the
pairwise interactions that best explain the remaining residuals.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from marketgauge.llm.optimize import sigmoid

BINS = 128
PAIR_BINS = 16
LEARNING_RATE = 0.2
TREE_DEPTH = 2
# L2 regularisation added to a leaf's Hessian sum, so leaves with few samples get small updates.
LEAF_PENALTY = 1.0


class Term(NamedTuple):
    """A lookup table of log-odds contributions, indexed by one or two binned features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            edges.searchsorted(samples[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A binary classifier whose log odds are the intercept plus each term's contribution."""

    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    prior: float = 0.5,
    rounds: int = 30,
    pairs: int = 8
) -> AdditiveModel:
    """Fit an additive model. All feature values must be finite.

    ``prior`` acts as one pseudo-observation and sets the prediction if there is no training data.
    """
    base_rate = (labels.sum() + prior) / (len(labels) + 1)
    intercept = float(np.log(base_rate / (1 - base_rate)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    samples, log_odds = np.asfortranarray(samples), np.full(len(labels), intercept)

    main_effects = [
        _init_term((i,), (_compute_bin_edges(values, BINS),))
        for i, values in enumerate(samples.T)
    ]
    _boost(main_effects, samples, labels, log_odds, rounds)

    pair_edges = [_compute_bin_edges(values, PAIR_BINS) for values in samples.T]
    derivatives = _logistic_derivatives(labels, log_odds)
    candidates = [
        _init_term((i, j), (pair_edges[i], pair_edges[j]))
        for i, j in combinations(range(samples.shape[1]), 2)
    ]
    candidates.sort(
        key=lambda term: -_find_best_pair_split(
            *_histograms(term, term.cells(samples), derivatives)
        )[0]
    )
    _boost(candidates[:pairs], samples, labels, log_odds, rounds)
    return AdditiveModel(intercept, main_effects + candidates[:pairs])


def _init_term(features: tuple[int, ...], edges: tuple[np.ndarray, ...]) -> Term:
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at the quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    lower_indices = np.union1d(distinct.searchsorted(quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place.

    Each term's step size is scaled by its gain relative to the best term's. Otherwise features that
    only correlate with a strong predictor would share its weight and override it on atypical samples.
    """
    binned = [(term, term.cells(samples)) for term in terms]

    def fit_term_tree(
        term: Term, cells: np.ndarray, derivatives: tuple
    ) -> tuple[np.ndarray, float]:
        histograms = _histograms(term, cells, derivatives)
        tree = (
            _fit_tree(*histograms, TREE_DEPTH)
            if term.table.ndim == 1
            else _fit_pair_tree(*histograms)
        )
        return tree, np.sum(tree * histograms[0])

    for _ in range(rounds):
        derivatives = _logistic_derivatives(labels, log_odds)
        gains = [fit_term_tree(term, cells, derivatives)[1] for term, cells in binned]
        for (term, cells), gain in zip(binned, gains, strict=True):
            tree, _ = fit_term_tree(
                term, cells, _logistic_derivatives(labels, log_odds)
            )
            tree *= LEARNING_RATE * (gain / max(*gains, 1e-12)) ** 2
            term.table[...] += tree
            log_odds += tree.take(cells)


def _logistic_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-sample residual (negative gradient) and Hessian of the logistic loss."""
    predicted = sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histograms(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _leaf_value(residuals: np.ndarray, hessians: np.ndarray) -> float:
    return residuals.sum() / (hessians.sum() + LEAF_PENALTY)


def _split_gains(residuals: list[np.ndarray], hessians: list[np.ndarray]) -> np.ndarray:
    """Compute the gain of each candidate split from its per-leaf residual and Hessian sums."""
    return np.sum(np.square(residuals) / (np.array(hessians) + LEAF_PENALTY), axis=0)


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value for each bin."""
    if not depth or len(residuals) < 2:
        return np.full(len(residuals), _leaf_value(residuals, hessians))

    def sum_left_right(histogram: np.ndarray) -> list[np.ndarray]:
        left = histogram.cumsum()[:-1]
        return [left, histogram.sum() - left]

    split = (
        _split_gains(sum_left_right(residuals), sum_left_right(hessians)).argmax() + 1
    )
    sides = slice(split), slice(split, None)
    return np.concatenate(
        [_fit_tree(residuals[side], hessians[side], depth - 1) for side in sides]
    )


def _find_best_pair_split(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int, int]:
    """Return the gain, row index and column index of the best joint split on both axes."""

    def sum_quadrants(histogram: np.ndarray) -> list[np.ndarray]:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]

    gains = _split_gains(sum_quadrants(residuals), sum_quadrants(hessians))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max(), row + 1, column + 1


def _fit_pair_tree(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Fit a tree with one split on each of two features and return the leaf value for each cell."""
    _, row, column = _find_best_pair_split(residuals, hessians)
    values = np.empty(residuals.shape)
    for rows in slice(row), slice(row, None):
        for columns in slice(column), slice(column, None):
            values[rows, columns] = _leaf_value(
                residuals[rows, columns], hessians[rows, columns]
            )
    return values
