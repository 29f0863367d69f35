"""A generalised additive model with pairwise interactions (GA2M), following Lou, Caruana, Gehrke and Hooker (2013).

A row's log-odds are an intercept plus one entry from each term's small lookup table, so a score can be broken down
by term. Training uses cyclic gradient boosting: shallow trees are fitted one term at a time and added to its table.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 128
_PAIR_BINS = 16
_LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to prevent large updates from leaves with few rows.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Term:
    """A main effect or pairwise interaction, stored as a lookup table with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, edges: dict[int, np.ndarray]) -> "Term":
        return cls(
            tuple(edges),
            tuple(edges.values()),
            np.zeros([len(axis) + 1 for axis in edges.values()]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, n_rounds: int = 60, pairs: int = 6
    ) -> "AdditiveModel":
        """Fit a main effect per feature, then the top `pairs` interactions ranked by gain on the residuals.

        If the training set is empty, the model always predicts 0.5.
        """
        if not len(samples):
            return cls(0.0, ())
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(samples), intercept)
        main_effects = [
            Term.blank({feature: _compute_bin_edges(values, _FEATURE_BINS)})
            for feature, values in enumerate(samples.T)
        ]
        _boost(main_effects, samples, labels, log_odds, n_rounds)

        coarse_edges = [
            (feature, _compute_bin_edges(values, _PAIR_BINS))
            for feature, values in enumerate(samples.T)
        ]
        interactions = [
            Term.blank(dict(pair)) for pair in combinations(coarse_edges, 2)
        ]
        interactions.sort(
            key=lambda term: -_quadrant_gains(
                _compute_gradient_histogram(term, term.cells(samples), labels, log_odds)
            ).max()
        )
        _boost(interactions[:pairs], samples, labels, log_odds, n_rounds)
        return cls(intercept, (*main_effects, *interactions[:pairs]))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _logistic(log_odds)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile edges, which resolve dense regions, with equal-width edges, which cover the gaps."""
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
) -> None:
    """Run cyclic gradient boosting, updating the term tables and `log_odds` in place."""
    bin_indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(n_rounds):
        for term, bin_indices in zip(terms, bin_indices_by_term):
            histogram = _compute_gradient_histogram(term, bin_indices, labels, log_odds)
            update = _LEARNING_RATE * (
                _fit_interval_tree(histogram, depth=2)
                if term.table.ndim == 1
                else _fit_quadrant_tree(histogram)
            )
            term.table[...] += update
            log_odds += update.ravel()[bin_indices]


def _compute_gradient_histogram(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and Hessian of the logistic loss per bin, stacked along the first axis."""
    probabilities = _logistic(log_odds)
    gradient_stats = (labels - probabilities, probabilities * (1 - probabilities))
    return np.stack(
        [
            np.bincount(bin_indices, stat, term.table.size).reshape(term.table.shape)
            for stat in gradient_stats
        ]
    )


def _gain(histogram: np.ndarray) -> np.ndarray:
    return histogram[0] ** 2 / (histogram[1] + _L2_REGULARIZATION)


def _fit_leaf(histogram: np.ndarray) -> np.ndarray:
    return np.full(
        histogram.shape[1:],
        histogram[0].sum() / (histogram[1].sum() + _L2_REGULARIZATION),
    )


def _fit_interval_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    if depth == 0 or histogram.shape[1] < 2:
        return _fit_leaf(histogram)
    left_sums = histogram.cumsum(axis=1)
    gains = (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1]
    # Splits across empty bins tie on gain; pick the middle one for the widest margin.
    best_splits = np.flatnonzero(gains == gains.max())
    split = best_splits[len(best_splits) // 2] + 1
    return np.append(
        _fit_interval_tree(histogram[:, :split], depth - 1),
        _fit_interval_tree(histogram[:, split:], depth - 1),
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting both axes immediately after each bin."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(total - top - left + top_left)
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    gains = _quadrant_gains(histogram)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    row_blocks = np.split(histogram, [row + 1], axis=1)
    return np.block(
        [
            [_fit_leaf(quadrant) for quadrant in np.split(block, [column + 1], axis=2)]
            for block in row_blocks
        ]
    )
