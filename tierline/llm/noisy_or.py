"""Noisy-OR model fitting on a bounded sample of labelled bags (multiple-instance learning).

A bag is positive if any of its instances is, or with a small leak probability that absorbs label noise:
P(bag) = 1 - (1 - leak) * product of (1 - sigmoid(logit)) over its instances.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

MAX_STEPS = 5_000
TOLERANCE = 1e-6

# Initial values and weak prior means for the bias, the bag-size weight and the leak logit.
PRIOR_TERMS = np.array([-4.0, -1.0, -4.0])
PRIOR_STRENGTH = 0.05
INITIAL_PENALTY = 0.3

# Maps weights to a regularisation penalty and its gradient.
PenaltyFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Bags(NamedTuple):
    """Bags of instances with sparse binary features. Instances with no features only count towards `size`.

    `bag` has one entry per stored instance. `instance` and `feature` have one entry per active feature.
    """

    size: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


def softplus(logits: np.ndarray) -> np.ndarray:
    """Compute -log(1 - sigmoid), the hazard of an instance. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return -np.expm1(-softplus(logits))


def loss_and_gradient(
    bags: Bags, labels: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood plus the prior penalty, and its gradient.

    `params` holds the three terms described at `PRIOR_TERMS`, followed by the feature weights.
    """
    (bias, size_weight, leak), weights = params[:3], params[3:]
    log_size = np.log(np.maximum(bags.size, 1))
    base_logits = bias + size_weight * log_size
    n_featureless = bags.size - np.bincount(bags.bag, minlength=len(labels))
    logits = base_logits[bags.bag] + np.bincount(
        bags.instance, weights[bags.feature], len(bags.bag)
    )
    hazard = (
        softplus(leak)
        + n_featureless * softplus(base_logits)
        + np.bincount(bags.bag, softplus(logits), len(labels))
    )
    probability = np.maximum(-np.expm1(-hazard), 1e-300)
    grad_hazard = np.where(labels, -np.exp(-hazard) / probability, 1.0)

    grad_logits = grad_hazard[bags.bag] * sigmoid(logits)
    grad_base = grad_hazard * n_featureless * sigmoid(base_logits) + np.bincount(
        bags.bag, grad_logits, len(labels)
    )
    grad_terms = np.array(
        [grad_base.sum(), grad_base @ log_size, grad_hazard.sum() * sigmoid(leak)]
    )
    prior_diff = params[:3] - PRIOR_TERMS
    loss = (
        np.where(labels, -np.log(probability), hazard).sum()
        + PRIOR_STRENGTH * prior_diff @ prior_diff / 2
    )
    return loss, np.append(
        grad_terms + PRIOR_STRENGTH * prior_diff,
        np.bincount(bags.feature, grad_logits[bags.instance], len(weights)),
    )


def fit_noisy_or(
    bags: Bags, labels: np.ndarray, n_features: int, sparsity: float
) -> np.ndarray:
    """Minimise the loss plus `sparsity` * log(1 + weight). Weights are non-negative, so no word can offset another.

    The log penalty mostly penalises using a feature rather than its magnitude, so one strong word can flag a long
    document. It is non-convex, so the fit is warm-started from a weak L1 solution that retains every useful feature.
    """

    def l1_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
        return INITIAL_PENALTY * weights.sum(), np.full(n_features, INITIAL_PENALTY)

    def log_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
        return sparsity * np.log1p(weights).sum(), sparsity / (1 + weights)

    return _minimize_rprop(
        bags,
        labels,
        _minimize_rprop(
            bags, labels, np.append(PRIOR_TERMS, np.ones(n_features)), l1_penalty
        ),
        log_penalty,
    )


def _minimize_rprop(
    bags: Bags, labels: np.ndarray, params: np.ndarray, penalty_fn: PenaltyFn
) -> np.ndarray:
    """Minimise the penalised loss with sign-based Rprop steps, since feature gradients differ by orders of magnitude."""
    lower_bounds = np.append(np.full(3, -np.inf), np.zeros(len(params) - 3))
    step_sizes = np.full(len(params), 0.05)
    direction = np.zeros(len(params))
    loss_history = []
    for _ in range(MAX_STEPS):
        (loss, gradient), (penalty, penalty_gradient) = loss_and_gradient(
            bags, labels, params
        ), penalty_fn(params[3:])
        gradient[3:] += penalty_gradient
        loss_history.append(loss + penalty)
        if (
            len(loss_history) > 20
            and np.ptp(loss_history[-20:]) <= TOLERANCE * loss_history[-1] + TOLERANCE
        ):
            return params
        descent_direction = -np.sign(gradient) * (
            (params > lower_bounds) | (gradient < 0)
        )
        sign_agreement = descent_direction * direction
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1e-9,
            0.5,
        )
        direction = descent_direction * (sign_agreement >= 0)
        params = np.maximum(params + direction * step_sizes, lower_bounds)
    logger.warning("The noisy-or model was still improving after %d steps", MAX_STEPS)
    return params
