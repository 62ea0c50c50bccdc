"""Cumulative-link regression: P(grade > k) = sigmoid(weights . x - thresholds[k]).

All grades share the weights and differ only in their ordered thresholds. See McCullagh, "Regression
Models for Ordinal Data" (1980).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Weak L2 regularization keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 1e-3
# Feature scoring: the correlation, in standard errors, that is shrunk by half, and the maximum score.
_CHANCE_ERRORS, _FULL_EVIDENCE = 10, 0.1
# Number of top-weighted features that get the widest prior in the second fit.
_LEADING_COLUMNS = 30


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix with `width` columns. Row i is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def only(self, columns: np.ndarray) -> SparseRows:
        """Select `columns` and reindex them in the given order."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        reindexed = index_map[self.columns]
        if reindexed.min(initial=0) >= 0:
            return SparseRows(self.bounds, reindexed, self.values, len(columns))
        selected = np.flatnonzero(reindexed >= 0)
        return SparseRows(
            np.searchsorted(selected, self.bounds),
            reindexed[selected],
            self.values[selected],
            len(columns),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.bounds) > 0
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(
            weights[self.columns] * self.values, self.bounds[:-1][non_empty]
        )
        return sums

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        products = np.repeat(vector, np.diff(self.bounds))
        products *= self.values
        return np.bincount(self.columns, products, self.width)


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model for grades from 0 to `len(thresholds)`."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Return P(grade >= k) for k = 1, 2, ... per row. Their sum is the expected grade."""
        return _sigmoid(rows.times(self.weights)[:, None] - self.thresholds)


def fit(
    rows: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
    iterations: int,
    max_weights: int | None = None,
) -> OrdinalModel:
    """Fit a MAP estimate under a Gaussian prior. With no examples, the model always predicts the top grade.

    The first fit scales each feature's prior by how strongly its presence correlates with the grade. The
    second scales it by the weight from the first fit. This lets a few informative words outweigh thousands
    of noisy ones. If `max_weights` is set, only that many top-scoring features get a weight.
    """
    weights = np.zeros(rows.width, np.float32)
    if not len(grades):
        return OrdinalModel(weights, np.full(n_grades - 1, -np.inf))
    observed = np.unique(rows.columns)
    scores = score_features(
        _count_features_by_grade(rows.only(observed), grades, n_grades),
        np.bincount(grades, minlength=n_grades),
    )
    top_indices = np.argsort(-scores, kind="stable")[:max_weights]
    rows = rows.only(observed[top_indices])
    magnitudes = np.abs(
        _fit(rows, grades, n_grades, scores[top_indices], penalty, iterations).weights
    )
    cutoff = np.sort(magnitudes[magnitudes > 0])[-_LEADING_COLUMNS:].min(initial=np.inf)
    model = _fit(
        rows,
        grades,
        n_grades,
        _FULL_EVIDENCE * np.minimum(magnitudes / cutoff, 1),
        penalty,
        iterations,
    )
    weights[observed[top_indices]] = model.weights
    return OrdinalModel(weights, model.thresholds)


def _fit(
    rows: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    prior_scale: np.ndarray,
    penalty: float,
    iterations: int,
) -> OrdinalModel:
    """Optimize the weights in units of `prior_scale`, the lowest threshold and the log gaps between thresholds."""

    def to_model(params: np.ndarray) -> OrdinalModel:
        lowest = params[rows.width]
        log_gaps = params[rows.width + 1 :]
        return OrdinalModel(
            prior_scale * params[: rows.width],
            lowest + np.append(0, np.cumsum(np.exp(log_gaps))),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = to_model(params)
        loss, score_grad, threshold_grad = negative_log_likelihood(
            rows.times(model.weights), model.thresholds, grades
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(model.thresholds)
        )
        l2_grad = np.append(
            penalty * params[: rows.width], _THRESHOLD_PENALTY * params[rows.width :]
        )
        return (
            loss + l2_grad @ params / 2,
            np.append(prior_scale * rows.transposed_times(score_grad), gap_grad)
            + l2_grad,
        )

    return to_model(
        minimize(objective, np.zeros(rows.width + n_grades - 1), iterations)
    )


def negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to the scores and the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[grades] - scores
    upper = edges[grades + 1] - scores
    gap_factor = -np.expm1(-np.diff(edges))[grades]
    loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
    lower_grad = _sigmoid(lower) + 1 / gap_factor - 1
    upper_grad = 1 - 1 / gap_factor - _sigmoid(-upper)
    edge_grad = np.bincount(grades, lower_grad, len(edges)) + np.bincount(
        grades + 1, upper_grad, len(edges)
    )
    return loss.sum(), -lower_grad - upper_grad, edge_grad[1:-1]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on an objective that returns its value and gradient."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(iterations):
        step = -_lbfgs_direction(gradient, history)
        while True:
            if -(step @ gradient) < 1e-9:
                return params
            with np.errstate(all="ignore"):
                next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * (step @ gradient):
                break
            step /= 2
        if (curvature := step @ (grad_diff := next_gradient - gradient)) > 0:
            history.append((step, grad_diff, curvature))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - grad_diff @ direction / curvature) * step
    return direction


def score_features(feature_counts: np.ndarray, grade_counts: np.ndarray) -> np.ndarray:
    """Score each feature by the strongest correlation of its presence with any grade, shrunk for sampling noise.

    `grade_counts[grade]` is the number of examples with a grade, and `feature_counts[grade, column]` is how
    many of them contain the feature.
    """
    total = grade_counts.sum()
    feature_rate = feature_counts.sum(axis=0) / total
    max_corr = np.zeros(len(feature_rate))
    for joint_counts, grade_rate in zip(
        feature_counts, grade_counts / total, strict=True
    ):
        std_product = (
            np.sqrt(feature_rate * (1 - feature_rate) * grade_rate * (1 - grade_rate))
            + 1e-12
        )
        max_corr = np.maximum(
            max_corr,
            np.abs(joint_counts / total - feature_rate * grade_rate) / std_product,
        )
    return np.minimum(
        max_corr**2 / (max_corr + _CHANCE_ERRORS / np.sqrt(total)), _FULL_EVIDENCE
    )


def _count_features_by_grade(
    rows: SparseRows, grades: np.ndarray, n_grades: int
) -> np.ndarray:
    columns_by_grade = (
        rows.columns[np.repeat(grades == grade, np.diff(rows.bounds))]
        for grade in range(n_grades)
    )
    return np.stack(
        [np.bincount(columns, minlength=rows.width) for columns in columns_by_grade]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
