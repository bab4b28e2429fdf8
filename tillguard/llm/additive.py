"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected pair. The tables are learned by
cyclic boosting: each round fits one shallow tree per table, with a small learning rate to spread the contribution
across correlated features. Interactions are fitted after the main effects, using the pairs with the highest gain on
the residuals.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 64
    # Number of adjacent bins merged along each axis of an interaction table.
    coarsening: int = 4
    n_pairs: int = 8
    rounds: int = 150
    pair_rounds: int = 50
    learning_rate: float = 0.03
    # L2 regularisation added to a leaf's Hessian, which keeps leaves with few or well-predicted rows near zero.
    leaf_penalty: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    coarsening: int
    intercept: float
    # Keyed by feature indices: one for a main effect, two for an interaction.
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[
                _get_cell_indices(bins, term, table.shape, self.coarsening)
            ]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to 0/1 ``labels``. Single-class input gives near-certain predictions; empty input gives 0.5."""
    edges = [_compute_bin_edges(values, config.bins) for values in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def fit_term_tree(
        cell_indices: np.ndarray, shape: tuple[int, ...]
    ) -> tuple[np.ndarray, float]:
        predicted = sigmoid(log_odds)
        derivatives = labels - predicted, predicted * (1 - predicted)
        gradient, hessian = (
            np.bincount(cell_indices, derivative, np.prod(shape)).reshape(shape)
            for derivative in derivatives
        )
        tree = _fit_shallow_tree(gradient, hessian, config.leaf_penalty, depth=2)
        return tree, float((tree * gradient).sum())

    def boost(
        terms: list[tuple[int, ...]], shape: tuple[int, ...], rounds: int
    ) -> None:
        cell_indices = {
            term: _get_cell_indices(bins, term, shape, config.coarsening)
            for term in terms
        }
        for term in terms * rounds:
            step = config.learning_rate * fit_term_tree(cell_indices[term], shape)[0]
            tables[term] = tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cell_indices[term]]

    boost([(feature,) for feature in range(len(edges))], (config.bins,), config.rounds)
    pair_shape = (-(-config.bins // config.coarsening),) * 2
    pairs = combinations(range(len(edges)), 2)
    gains = {
        pair: fit_term_tree(
            _get_cell_indices(bins, pair, pair_shape, config.coarsening), pair_shape
        )[1]
        for pair in pairs
    }
    boost(
        sorted(gains, key=gains.get, reverse=True)[: config.n_pairs],
        pair_shape,
        config.pair_rounds,
    )
    return AdditiveModel(edges, config.coarsening, intercept, tables)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute approximate quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    lower_indices = np.unique(np.minimum(lower_indices, len(distinct) - 2))
    lower_indices = lower_indices[lower_indices >= 0]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _get_cell_indices(
    bins: list[np.ndarray],
    term: tuple[int, ...],
    shape: tuple[int, ...],
    coarsening: int,
) -> np.ndarray:
    """Return each row's index into a term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    return bins[term[0]] // coarsening * shape[1] + bins[term[1]] // coarsening


def _fit_shallow_tree(
    gradient: np.ndarray, hessian: np.ndarray, penalty: float, depth: int
) -> np.ndarray:
    """Fit a tree to gradient and Hessian histograms and return each cell's leaf value (a Newton step)."""
    total_gradient = gradient.sum()
    total_hessian = hessian.sum()
    best_gain = total_gradient**2 / (total_hessian + penalty)
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        histograms = (
            np.stack([gradient, hessian])
            .swapaxes(1, axis + 1)
            .reshape(2, gradient.shape[axis], -1)
        )
        # A single split cannot detect a pure interaction, so score a pair's first split with its best child splits.
        gains = _compute_split_gains(
            histograms if depth > 1 else histograms.sum(axis=2, keepdims=True), penalty
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, total_gradient / (total_hessian + penalty))
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_shallow_tree(*child, penalty, depth - 1) for child in children],
        axis=best_split[1],
    )


def _compute_split_gains(histograms: np.ndarray, penalty: float) -> np.ndarray:
    """Compute each row split's gain from stacked gradient and Hessian histograms, allowing a column split per child."""
    prefix_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    child_sums = np.stack(
        [prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1]], axis=1
    )
    leaf_sums = child_sums, child_sums[..., -1:] - child_sums
    return (
        sum(gradient**2 / (hessian + penalty) for gradient, hessian in leaf_sums)
        .max(axis=2)
        .sum(axis=0)
    )
