"""Fit a sparse proportional-odds model to a bounded sample."""

import logging
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

MAX_STEPS = 3_000
NEW_FEATURES_PER_ROUND = 100
TOLERANCE = 1e-4

# Features that occur in fewer examples than this would only overfit.
MIN_EXAMPLES = 3


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per example and one slot per feature."""

    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    def only(self, slots: np.ndarray) -> "Features":
        """Select the given slots, which must be in ascending order, and reindex them from zero."""
        mask = np.isin(self.slot, slots)
        return Features(
            self.row[mask], np.searchsorted(slots, self.slot[mask]), self.value[mask]
        )


def fit_cumulative_link(
    features: Features, labels: np.ndarray, num_classes: int, sparsity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximise the L1-penalised likelihood. Returns the slots with nonzero weights, their weights and the thresholds.

    Few weights end up nonzero, so this uses an active-set method: each round fits only the active features,
    then adds those whose gradient exceeds the penalty. One featureless pseudo-example per class keeps
    the thresholds finite when a class has no examples.
    """
    slots = np.empty(0, np.int64)
    if not len(labels):
        return slots, np.empty(0), np.arange(num_classes - 1) - 20.0 - num_classes
    labels = np.concatenate([labels, np.arange(num_classes)])
    is_candidate = np.bincount(features.slot) >= MIN_EXAMPLES
    weights = np.zeros(len(is_candidate))
    gaps = np.zeros(num_classes - 1)
    while True:
        active_features = features.only(slots)
        weights[slots], gaps = _minimize_fista(
            active_features, labels, weights[slots], gaps, sparsity
        )
        score_grad = _loss_and_gradients(active_features, labels, weights[slots], gaps)[
            1
        ]
        abs_grad = (
            np.abs(
                np.bincount(features.slot, score_grad[features.row] * features.value)
            )
            * is_candidate
        )
        new_slots = np.argsort(-abs_grad, kind="stable")[
            : max(NEW_FEATURES_PER_ROUND, np.count_nonzero(weights))
        ]
        new_slots = new_slots[abs_grad[new_slots] > 1.1 * sparsity]
        slots = np.flatnonzero(weights)
        if not len(new_slots):
            return slots, weights[slots], _gaps_to_thresholds(gaps)
        is_candidate[new_slots] = False
        slots = np.union1d(slots, new_slots)


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Return ordered thresholds: the first is unconstrained, and each later one adds a positive (softplus) gap."""
    return np.cumsum(np.append(gaps[0], np.logaddexp(0, gaps[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _loss_and_gradients(
    features: Features, labels: np.ndarray, weights: np.ndarray, gaps: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the example scores and the gaps."""
    scores = np.bincount(
        features.row, weights[features.slot] * features.value, len(labels)
    )
    thresholds = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
    p_at_least = _sigmoid(scores - thresholds[labels])
    p_above = _sigmoid(scores - thresholds[labels + 1])
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    threshold_grad = np.bincount(
        labels, p_at_least * (1 - p_at_least) / likelihood, len(thresholds)
    )
    threshold_grad -= np.bincount(
        labels + 1, p_above * (1 - p_above) / likelihood, len(thresholds)
    )
    gap_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1] * np.append(
        1, _sigmoid(gaps[1:])
    )
    return -np.log(likelihood).sum(), p_at_least + p_above - 1, gap_grad


def _minimize_fista(
    features: Features,
    labels: np.ndarray,
    weights: np.ndarray,
    gaps: np.ndarray,
    sparsity: float,
) -> list[np.ndarray]:
    """Run accelerated proximal gradient descent (FISTA) with backtracking and restarts until convergence."""
    num_weights = len(weights)
    scale = np.append(
        np.bincount(features.slot, features.value**2, num_weights) + 1,
        np.full(len(gaps), len(labels)),
    )
    penalty = np.append(np.full(num_weights, sparsity), np.zeros(len(gaps)))
    params = lookahead = np.append(weights, gaps)
    step_size = 1.0
    prev_objective = np.inf
    momentum = 0
    for _ in range(MAX_STEPS):
        loss, score_grad, gap_grad = _loss_and_gradients(
            features, labels, *np.split(lookahead, [num_weights])
        )
        gradient = np.append(
            np.bincount(
                features.slot, score_grad[features.row] * features.value, num_weights
            ),
            gap_grad,
        )
        while True:
            new_params = lookahead - step_size * gradient / scale
            new_params = np.sign(new_params) * np.maximum(
                np.abs(new_params) - step_size * penalty / scale, 0
            )
            new_loss = _loss_and_gradients(
                features, labels, *np.split(new_params, [num_weights])
            )[0]
            delta = new_params - lookahead
            if (
                new_loss
                <= loss + gradient @ delta + scale @ delta**2 / (2 * step_size) + 1e-9
            ):
                break
            step_size /= 2
        objective = new_loss + penalty @ np.abs(new_params)
        converged = abs(prev_objective - objective) < TOLERANCE * objective and (
            momentum > 10 or objective >= prev_objective
        )
        momentum = momentum + 1 if objective <= prev_objective else 0
        params, lookahead = new_params, new_params + momentum / (momentum + 3) * (
            new_params - params
        )
        prev_objective = objective
        step_size = step_size * 1.1
        if converged:
            break
    else:
        logger.warning(
            "The ordinal model was still improving after %d steps", MAX_STEPS
        )
    return np.split(params, [num_weights])
