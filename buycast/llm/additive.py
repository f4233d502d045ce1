"""A generalised additive model with pairwise interactions, trained by cyclic boosting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np

BINS = 256
PAIR_BINS = 32
LEAF_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for training the lookup tables.

    Attributes:
        cycles: Number of passes over the features. Each adds one tree to every feature's table.
        pairs: Number of pairwise interaction terms, each with its own table.
        pair_cycles: Number of passes over the interaction terms, after fitting the main effects.
        depth: Maximum depth of main-effect trees. Interaction trees split once on each feature.
    """

    cycles: int = 40
    pairs: int = 5
    pair_cycles: int = 15
    depth: int = 2
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """A classifier that sums log-odds from one lookup table per feature and per selected pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the model to 0/1 labels. With no training rows, it always predicts 0.5."""
        if not len(labels):
            return cls(0.0, [], {})
        edges = [
            np.quantile(column, np.arange(1, BINS) / BINS) for column in features.T
        ]
        model = cls(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)), edges, {})
        bins = model._bins(features)
        log_odds = np.full(len(labels), model.intercept)

        def fit_tree(term: Term) -> tuple[np.ndarray, float]:
            cells, shape = _cell_indices(bins, term)
            probability = _logistic(log_odds)
            gradient, curvature = (
                np.bincount(cells, values, np.prod(shape)).reshape(shape)
                for values in (labels - probability, probability * (1 - probability))
            )
            fit_fn = (
                _fit_pair_tree
                if len(term) == 2
                else partial(_fit_histogram_tree, depth=config.depth)
            )
            leaf_values = fit_fn(gradient, curvature)
            return leaf_values.ravel(), (leaf_values * gradient).sum()

        def boost(terms: list[Term], cycles: int) -> None:
            for term in terms * cycles:
                step = config.learning_rate * fit_tree(term)[0]
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step[_cell_indices(bins, term)[0]]

        boost([(feature,) for feature in range(len(edges))], config.cycles)
        pairs = sorted(
            combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1]
        )
        boost(pairs[: config.pairs], config.pair_cycles)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[_cell_indices(bins, term)[0]]
        return _logistic(log_odds)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _cell_indices(
    bins: list[np.ndarray], term: Term
) -> tuple[np.ndarray, tuple[int, ...]]:
    """Return each row's index into a term's flattened lookup table, and the table's shape."""
    if len(term) == 1:
        return bins[term[0]], (BINS,)
    first, second = (bins[feature] // (BINS // PAIR_BINS) for feature in term)
    return first * PAIR_BINS + second, (PAIR_BINS, PAIR_BINS)


def _gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient**2 / (curvature + LEAF_PENALTY)


def _fit_histogram_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy tree to a histogram and return each bin's leaf value (a Newton step)."""
    grad_sum = gradient.sum()
    hess_sum = curvature.sum()
    left_grad = gradient.cumsum()[:-1]
    left_hess = curvature.cumsum()[:-1]
    gains = _gain(left_grad, left_hess) + _gain(
        grad_sum - left_grad, hess_sum - left_hess
    )
    if not depth or gains.max(initial=0) <= _gain(grad_sum, hess_sum) + 1e-9:
        return np.full(gradient.shape, grad_sum / (hess_sum + LEAF_PENALTY))
    best_split = [gains.argmax() + 1]
    children = zip(np.split(gradient, best_split), np.split(curvature, best_split))
    return np.concatenate(
        [_fit_histogram_tree(*child, depth - 1) for child in children]
    )


def _fit_pair_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit a tree to a feature pair's 2D histogram and return each cell's leaf value.

    The two splits are chosen jointly, since each may have no gain on its own.
    """

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.stack(
            [top_left, top - top_left, left - top_left, top[-1] - top - left + top_left]
        )

    grad_sums = sum_quadrants(gradient)
    hess_sums = sum_quadrants(curvature)
    row, column = np.unravel_index(
        _gain(grad_sums, hess_sums).sum(axis=0).argmax(), gradient.shape
    )
    leaf_values = grad_sums[:, row, column] / (hess_sums[:, row, column] + LEAF_PENALTY)
    rows, columns = np.indices(gradient.shape)
    return leaf_values[2 * (rows > row) + (columns > column)]
