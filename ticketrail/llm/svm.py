"""Support vector machines on naive Bayes features, following Wang and Manning, "Baselines and Bigrams" (2012)."""

import warnings
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ticketrail.llm.arrays import counts_to_offsets, list_parent_indices, sigmoid

_TOLERANCE = 0.05
_MAX_PASSES = 2000
_CALIBRATION_FOLDS = 3
_EXAMPLES_PER_BATCH = 256


class Indicators(NamedTuple):
    """Sparse binary features: each example's distinct feature indices, concatenated, and the count per example.

    Even and odd indices form two feature groups, weighted equally regardless of how many of each an example has.
    """

    features: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "Indicators":
        return Indicators(
            self.features[np.repeat(mask, self.counts)], self.counts[mask]
        )

    def scaled(self, ratios: np.ndarray) -> np.ndarray:
        """Return each feature's log-count ratio, L2-normalised per example and feature group."""
        values = ratios[self.features]
        group_ids = list_parent_indices(self.counts) * 2 + (self.features & 1)
        return (
            values
            / np.sqrt(np.bincount(group_ids, values * values) + 1e-18).astype(
                np.float32
            )[group_ids]
        )

    def parts(self) -> Iterator["Indicators"]:
        """Yield the examples in batches to keep temporary arrays small."""
        offsets = counts_to_offsets(self.counts)
        for start, end in pairwise(
            [*range(0, len(self.counts), _EXAMPLES_PER_BATCH), len(self.counts)]
        ):
            yield Indicators(
                self.features[offsets[start] : offsets[end]], self.counts[start:end]
            )


class NaiveBayesSvm(NamedTuple):
    """A linear model on binary features scaled by their log-count ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, examples: Indicators) -> np.ndarray:
        dot_products = [
            np.bincount(
                list_parent_indices(batch.counts),
                batch.scaled(self.ratios) * self.weights[batch.features],
                len(batch.counts),
            )
            for batch in examples.parts()
        ]
        return np.concatenate([[], *dot_products]) + self.bias

    def probabilities(self, examples: Indicators) -> np.ndarray:
        return sigmoid(self.margins(examples))


def fit_calibrated(
    examples: Indicators, is_positive: np.ndarray, feature_count: int, cost: float
) -> NaiveBayesSvm:
    """Fit a model and calibrate its margins to log odds using Platt scaling on out-of-fold margins.

    The model always predicts probability 1 if there are no negative examples, and 0 if there are only negatives.
    """
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(feature_count, np.float32)
        return NaiveBayesSvm(zeros, zeros, np.inf if is_positive.all() else -np.inf)
    model = fit(examples, is_positive, feature_count, cost)
    fold_ids = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _CALIBRATION_FOLDS
    )
    margins = np.empty(len(is_positive))
    for held_out in (fold_ids == fold for fold in range(_CALIBRATION_FOLDS)):
        has_both_classes = len(np.unique(is_positive[~held_out])) == 2
        fold_model = (
            fit(examples.where(~held_out), is_positive[~held_out], feature_count, cost)
            if has_both_classes
            else model
        )
        margins[held_out] = fold_model.margins(examples.where(held_out))
    slope, intercept = _fit_platt_scaling(margins, is_positive)
    return NaiveBayesSvm(
        model.ratios, model.weights * np.float32(slope), model.bias * slope + intercept
    )


def fit(
    examples: Indicators, is_positive: np.ndarray, feature_count: int, cost: float
) -> NaiveBayesSvm:
    """Fit a model by minimising half the squared L2 norm of the weights plus ``cost`` times the hinge loss."""
    ratios = log_count_ratios(examples, is_positive, feature_count)
    rows = []
    for batch in examples.parts():
        split_indices = counts_to_offsets(batch.counts)[1:-1]
        rows += zip(
            np.split(batch.features, split_indices),
            np.split(batch.scaled(ratios), split_indices),
        )
    return NaiveBayesSvm(
        ratios,
        *dual_coordinate_descent(
            rows, np.where(is_positive, 1.0, -1.0), feature_count, cost
        ),
    )


def log_count_ratios(
    examples: Indicators, is_positive: np.ndarray, feature_count: int
) -> np.ndarray:
    """Return each feature's positive-to-negative log-count ratio with add-one smoothing, or 0 for unseen features."""
    examples_by_class = [examples.where(is_positive), examples.where(~is_positive)]
    counts = [
        np.bincount(class_examples.features, minlength=feature_count)
        for class_examples in examples_by_class
    ]
    seen = np.flatnonzero(counts[0] + counts[1])
    positive_probs, negative_probs = (
        (class_counts[seen] + 1) / (class_counts[seen] + 1).sum()
        for class_counts in counts
    )
    ratios = np.zeros(feature_count, np.float32)
    ratios[seen] = np.log(positive_probs / negative_probs)
    return ratios


def dual_coordinate_descent(
    rows: list, labels: np.ndarray, feature_count: int, cost: float
) -> tuple[np.ndarray, float]:
    """Solve for the weights and bias given sparse ``(features, values)`` rows, following Hsieh et al. (2008).

    Each step optimises one example's dual variable. Shrinking removes examples held at a bound by a large gradient
    from the active set until the rest have converged, and a final pass over all examples verifies the solution.
    """
    weights = np.zeros(feature_count, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    active_set = range(len(rows))
    shrink_threshold = np.inf
    for _ in range(_MAX_PASSES):
        order = rng.permutation(active_set).tolist()
        active_set = []
        max_violation = 0.0
        for index in order:
            (features, values), label, dual = rows[index], labels[index], duals[index]
            gradient = label * (float(weights.take(features) @ values) + bias) - 1
            is_clamped = (dual == 0 and gradient > 0) or (dual == cost and gradient < 0)
            if not (is_clamped and abs(gradient) > shrink_threshold):
                active_set.append(index)
            if not is_clamped:
                max_violation = max(max_violation, abs(gradient))
                duals[index] = min(
                    max(dual - gradient / hessian_diag[index], 0.0), cost
                )
                step = (duals[index] - dual) * label
                weights[features] += step * values
                bias += step
        shrink_threshold = max_violation
        if max_violation < _TOLERANCE:
            if len(order) == len(rows):
                return weights, bias
            active_set = range(len(rows))
            shrink_threshold = np.inf
    warnings.warn(
        f"the support vector machine has not converged after {_MAX_PASSES} passes",
        stacklevel=2,
    )
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit a logistic curve to smoothed targets using damped Newton steps, and return its slope and intercept."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        ).sum()

    while True:
        probs = sigmoid(inputs @ params)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        next_params = min(
            (params + step / 2**halvings for halvings in range(8)), key=log_loss
        )
        if log_loss(params) - log_loss(next_params) < 1e-9:
            return params
        params = next_params
