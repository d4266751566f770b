"""Multiple-instance learning: an instance-level logistic model trained on bag-level labels.

A bag is positive if any instance is positive, or through a small leak term for causes that no feature captures
(Viola, Platt and Zhang, 2005). Computations use hazards, ``-log P(negative)``, because they are additive under
noisy-OR.
"""

from dataclasses import dataclass

import numpy as np

BIAS = -2.0
PENALTY = 2.0
NUM_ITERATIONS = 400

_LEARNING_RATE = 0.3
_MIN_LEAK = 1e-4


@dataclass(frozen=True)
class Bags:
    """Sparse training data: ``features[i]`` occurs in ``instances[i]``, and instance ``j`` belongs to ``bags[j]``.

    ``labels`` and ``weights`` have one entry per bag. Instances without features can be omitted.
    """

    features: np.ndarray
    instances: np.ndarray
    bags: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def hazard(scores: np.ndarray) -> np.ndarray:
    """Compute instance hazards from ``scores``, the sum of each instance's feature weights.

    Subtracts the logistic model's baseline hazard (at a score of zero) so that a bag cannot become positive
    through its size alone.
    """
    return np.logaddexp(0, BIAS + scores) - np.logaddexp(0, BIAS)


def probability(total_hazard: np.ndarray | float) -> np.ndarray | float:
    """Return the probability that an instance or bag is positive."""
    return -np.expm1(-total_hazard)


def loss_gradient(
    data: Bags, weights: np.ndarray, leak: float
) -> tuple[np.ndarray, float]:
    """Return the gradients of the bags' negative log-likelihood with respect to the feature weights and leak."""
    scores = np.bincount(data.instances, weights[data.features], len(data.bags))
    bag_hazards = leak + np.bincount(data.bags, hazard(scores), len(data.labels))
    hazard_grad = data.weights * (1 - data.labels / probability(bag_hazards))
    score_grad = hazard_grad[data.bags] / (1 + np.exp(-BIAS - scores))
    return np.bincount(data.features, score_grad[data.instances], len(weights)), float(
        hazard_grad.sum()
    )


def fit(
    data: Bags, n_features: int, penalty: float = PENALTY, steps: int = NUM_ITERATIONS
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights with an L2 ``penalty``, and the leak term, using projected Adam.

    A positive bag often has several causes. A sparsity penalty would select one and zero out the others, then miss
    bags that contain only those others.
    """
    # The last parameter is the logarithm of the leak.
    lower_bounds = np.append(np.zeros(n_features), np.log(_MIN_LEAK))
    parameters = lower_bounds.copy()
    first_moment = np.zeros_like(lower_bounds)
    second_moment = np.zeros_like(lower_bounds)
    for step in range(1, steps + 1):
        leak = np.exp(parameters[-1])
        weight_grad, leak_grad = loss_gradient(data, parameters[:-1], leak)
        gradient = np.append(weight_grad + penalty * parameters[:-1], leak_grad * leak)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (np.square(gradient) - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - _LEARNING_RATE * (1 - step / (steps + 1)) * direction,
            lower_bounds,
        )
    return parameters[:-1], float(np.exp(parameters[-1]))
