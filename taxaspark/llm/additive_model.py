"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair. Tables are trained
with cyclic boosting, where each term in turn fits one shallow tree over its own bins at a low learning rate.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import Self

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with little data.
_L2_REGULARIZATION = 0.5


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for cyclic boosting."""

    n_bins: int = 64
    n_cycles: int = 80
    n_pairs: int = 6
    n_pair_bins: int = 16
    n_pair_cycles: int = 40
    learning_rate: float = 0.08


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, binned by that feature's ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Its size depends only on the ``BoostingParams``."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        terms = [
            [
                term.features,
                [edges.tolist() for edges in term.edges],
                term.table.tolist(),
            ]
            for term in self.terms
        ]
        return json.dumps([self.intercept, terms])

    @classmethod
    def from_json(cls, text: str) -> Self:
        intercept, terms = json.loads(text)
        terms = (
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in terms
        )
        return cls(intercept, tuple(terms))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles and in the widest gaps, where classes tend to separate."""
    distinct = np.unique(values)
    n_gaps = n_bins // 8
    quantile_idx = np.searchsorted(
        distinct,
        np.quantile(values, np.linspace(0, 1, n_bins - n_gaps), method="lower"),
    )
    lower_idx = np.union1d(
        quantile_idx[quantile_idx < len(distinct) - 1],
        np.argsort(-np.diff(distinct))[:n_gaps],
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians in each cell of a term, stacked along a new first axis."""
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in derivatives
        ]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin of the last axis."""
    left_sums = histogram.cumsum(axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _leaf_steps(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree of the given depth on one feature and return the Newton step for each bin."""
    n_bins = histogram.shape[1]
    split = int(_split_gains(histogram).argmax()) + 1 if depth else n_bins
    if split == n_bins:
        return np.full(
            n_bins, histogram[0].sum() / (histogram[1].sum() + _L2_REGULARIZATION)
        )
    return np.concatenate(
        [
            _leaf_steps(child, depth - 1)
            for child in (histogram[:, :split], histogram[:, split:])
        ]
    )


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and steps of the best tree that splits on one feature, then splits each child on the other."""

    def fit_rows_first(sums: np.ndarray) -> tuple[float, np.ndarray]:
        left_sums = sums.cumsum(axis=1)
        gains = _split_gains(left_sums).max(axis=1) + _split_gains(
            left_sums[:, -1:] - left_sums
        ).max(axis=1)
        steps = np.empty(sums.shape[1:])
        for start, stop in pairwise([0, int(gains.argmax()) + 1, len(gains)]):
            steps[start:stop] = _leaf_steps(sums[:, start:stop].sum(axis=1), 1)
        return gains.max(), steps

    (row_gain, row_steps), (col_gain, col_steps) = fit_rows_first(
        histogram
    ), fit_rows_first(histogram.transpose(0, 2, 1))
    return (row_gain, row_steps) if row_gain >= col_gain else (col_gain, col_steps.T)


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _histogram(term, cells, _derivatives(labels, log_odds))
            steps = learning_rate * (
                _leaf_steps(histogram, 2)
                if len(term.features) == 1
                else _fit_pair_tree(histogram)[1]
            )
            term.table[...] += steps
            log_odds += steps.take(cells)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions with the highest gain on the residuals.

    Labels must be 0 or 1. With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    fine_edges = [_bin_edges(column, params.n_bins) for column in values.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    _boost(
        main_effects, values, labels, log_odds, params.n_cycles, params.learning_rate
    )

    coarse_edges = [_bin_edges(column, params.n_pair_bins) for column in values.T]
    derivatives = _derivatives(labels, log_odds)
    interactions = sorted(
        (_init_term(pair, coarse_edges) for pair in combinations(features, 2)),
        key=lambda term: -_fit_pair_tree(
            _histogram(term, term.cells(values), derivatives)
        )[0],
    )[: params.n_pairs]
    _boost(
        interactions,
        values,
        labels,
        log_odds,
        params.n_pair_cycles,
        params.learning_rate,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))
