"""A binary linear-chain conditional random field (CRF), following Lafferty, McCallum and Pereira (2001).

The score of a label sequence is the sum of the feature weights at every position labelled 1, plus a transition
weight for each pair of adjacent labels. Each kind of transition has its own transition matrix.
"""

import warnings
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from ticketrail.llm.arrays import (
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    sigmoid,
)

_TOLERANCE = 1e-4
_MAX_STEPS = 1000
_LBFGS_HISTORY_SIZE = 30


class Chain(NamedTuple):
    """A training sequence with the feature names, transition kind and label of each position."""

    features: Sequence[Sequence[str]]
    kinds: Sequence[int]
    labels: Sequence[bool]


class ChainModel(NamedTuple):
    """A fitted CRF. ``transitions[kind][a][b]`` is the weight of the transition from label ``a`` to label ``b``."""

    weights: dict[str, float]
    transitions: list

    def score(self, features) -> float:
        """Return a position's emission score for label 1. Unknown features have zero weight."""
        return sum(self.weights.get(name, 0.0) for name in sorted(features))

    def decode(self, scores: Sequence[float], kinds: Sequence[int]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm."""
        if not scores:
            return []
        best, backpointers = (0.0, scores[0]), []
        for score, kind in zip(scores[1:], kinds[1:]):
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[kind]
            scores_0 = (best[0] + trans_00, best[1] + trans_10)
            scores_1 = (best[0] + trans_01, best[1] + trans_11)
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best = max(scores_0), max(scores_1) + score
        labels = [best[1] > best[0]]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[int(labels[-1])])
        return labels[::-1]


def fit_chains(
    chains: Sequence[Chain], kind_count: int, penalty: float = 1.0
) -> ChainModel:
    """Fit a CRF by maximising the conditional log likelihood minus the L2 term ``penalty * ||w||^2 / 2``."""
    likelihood = Likelihood(
        [chain for chain in chains if chain.labels], kind_count, penalty
    )
    weights, transitions = likelihood.split(
        _minimise(likelihood.loss, np.zeros(likelihood.size))
    )
    return ChainModel(
        dict(zip(likelihood.names, weights.tolist())), transitions.tolist()
    )


class Likelihood:
    """The CRF training objective. Chains are stored time-major, longest first, to vectorise each time step."""

    def __init__(self, chains: Sequence[Chain], kind_count: int, penalty: float):
        chains = sorted(chains, key=lambda chain: -len(chain.labels))
        time_steps = concat_ranges(
            0, np.array([len(chain.labels) for chain in chains], np.int64)
        )
        order = np.argsort(time_steps, kind="stable")
        patterns: dict[tuple, int] = {}
        pattern_ids = [
            patterns.setdefault(tuple(names), len(patterns))
            for chain in chains
            for names in chain.features
        ]
        self.names = sorted({name for pattern in patterns for name in pattern})
        self.size = len(self.names) + 4 * kind_count
        self._penalty = penalty

        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._feature = np.array(
            [feature_ids[name] for pattern in patterns for name in pattern], np.int64
        )
        self._holder = list_parent_indices(np.array(list(map(len, patterns)), np.int64))
        self._patterns = len(patterns)
        self._pattern_of = np.array(pattern_ids, np.int64)[order]
        self._kinds = np.array(
            [kind for chain in chains for kind in chain.kinds], np.int64
        )[order]
        labels = np.array(
            [label for chain in chains for label in chain.labels], np.int64
        )[order]

        batch_sizes = np.bincount(time_steps, minlength=1)
        offsets = counts_to_offsets(batch_sizes).tolist()
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]
        self._later = np.arange(batch_sizes[0], len(time_steps))
        self._earlier = self._later - np.repeat(batch_sizes[:-1], batch_sizes[1:])
        self._cells = (self._kinds[self._later, None] * 4 + np.arange(4)).ravel() + len(
            self.names
        )
        self._observed = self._counts(
            labels, np.eye(4)[labels[self._earlier] * 2 + labels[self._later]]
        )

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a parameter vector into feature weights and transition matrices."""
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the L2-regularised negative log likelihood and its gradient with the forward-backward algorithm.

        Messages are log odds of label 1, and ``log_norms`` holds the terms subtracted to keep label 0 at zero.
        """
        weights, transitions = self.split(parameters)
        scores = np.bincount(self._holder, weights[self._feature], self._patterns)[
            self._pattern_of
        ].astype(float)
        trans_00, trans_01, trans_10, trans_11 = transitions.reshape(-1, 4).T[
            :, self._kinds
        ]
        forward = scores.copy()
        backward = np.zeros(len(scores))
        log_norms = np.zeros(len(scores))
        for prev, curr in self._steps:
            log_norms[curr] = np.logaddexp(
                trans_00[curr], forward[prev] + trans_10[curr]
            )
            forward[curr] += (
                np.logaddexp(trans_01[curr], forward[prev] + trans_11[curr])
                - log_norms[curr]
            )
        for prev, curr in reversed(self._steps):
            suffix_scores = scores[curr] + backward[curr]
            backward[prev] = np.logaddexp(
                trans_10[curr], trans_11[curr] + suffix_scores
            )
            backward[prev] -= np.logaddexp(
                trans_00[curr], trans_01[curr] + suffix_scores
            )

        marginals = sigmoid(forward + backward)
        curr_idx = self._later
        prev_forward = forward[self._earlier]
        prob_10 = (1 - marginals[curr_idx]) * sigmoid(
            prev_forward + trans_10[curr_idx] - trans_00[curr_idx]
        )
        prob_11 = marginals[curr_idx] * sigmoid(
            prev_forward + trans_11[curr_idx] - trans_01[curr_idx]
        )
        pair_marginals = np.column_stack(
            [
                1 - marginals[curr_idx] - prob_10,
                marginals[curr_idx] - prob_11,
                prob_10,
                prob_11,
            ]
        )
        log_partition = (
            log_norms.sum() + np.logaddexp(0, np.delete(forward, self._earlier)).sum()
        )
        loss = (
            log_partition
            - parameters @ self._observed
            + self._penalty * parameters @ parameters / 2
        )
        return (
            loss,
            self._counts(marginals, pair_marginals)
            - self._observed
            + self._penalty * parameters,
        )

    def _counts(self, marginals: np.ndarray, pair_marginals: np.ndarray) -> np.ndarray:
        pattern_counts = np.bincount(self._pattern_of, marginals, self._patterns)
        feature_counts = np.bincount(
            self._feature, pattern_counts[self._holder], self.size
        )
        return feature_counts + np.bincount(
            self._cells, pair_marginals.ravel(), self.size
        )


def _minimise(objective: Callable, parameters: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with backtracking line search, until the loss plateaus over several steps."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=3)
    for _ in range(_MAX_STEPS):
        if losses[0] - loss <= _TOLERANCE * loss or np.abs(gradient).max() < 1e-8:
            return parameters
        direction = -_inverse_hessian_times(gradient, history)
        step_size = 1.0
        while (trial := objective(parameters + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * (gradient @ direction):
            step_size /= 2
        history.append((step_size * direction, trial[1] - gradient))
        losses.append(loss)
        parameters, (loss, gradient) = parameters + step_size * direction, trial
    warnings.warn(
        f"the random field has not converged after {_MAX_STEPS} steps", stacklevel=2
    )
    return parameters


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
