"""Regularized quadratic discriminant analysis for binary classification (Friedman, 1989)."""

from dataclasses import dataclass
from itertools import product

import numpy as np

# Candidate weights for shrinking each class covariance towards the pooled covariance, then a spherical one.
POOLED_SHRINKAGE_GRID = (0.0, 0.1, 0.3, 0.6)
SPHERICAL_SHRINKAGE_GRID = (0.01, 0.05, 0.15, 0.3, 0.5)
NUM_FOLDS = 5

# Keeps the covariance invertible when a class has a single example or only identical examples.
_RIDGE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal with a pre-factored covariance, so scoring a row takes one small matrix product."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(cholesky), 2 * float(np.log(np.diag(cholesky)).sum())
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant that depends only on the number of features."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)
        return -(squared_mahalanobis + self.log_determinant) / 2


@dataclass(frozen=True)
class Discriminant:
    """The class-conditional densities of labels 0 and 1, and the prior log odds of label 1."""

    densities: tuple[Gaussian, Gaussian]
    prior_log_odds: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row."""
        negative, positive = self.densities
        log_odds = self.prior_log_odds + (
            positive.log_density(features) - negative.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    prior_log_odds: float,
    pooled_shrinkage: float,
    spherical_shrinkage: float,
) -> Discriminant:
    """Fit with the given shrinkage. If either class has no examples, the model always predicts the prior."""
    class_samples = [features[labels == label] for label in (0, 1)]
    num_features = features.shape[1]
    if not all(map(len, class_samples)):
        standard_normal = Gaussian.of(np.zeros(num_features), np.eye(num_features))
        return Discriminant((standard_normal, standard_normal), prior_log_odds)
    # Scale the spherical target by each feature's overall variance so that shrinkage is scale-invariant.
    variances = np.where(np.ptp(features, axis=0) > 0, features.var(axis=0), 1.0)
    covariances = [
        np.atleast_2d(np.cov(samples.T, bias=True)) for samples in class_samples
    ]
    pooled_cov = np.average(
        covariances, axis=0, weights=[len(samples) for samples in class_samples]
    )

    def fit_density(samples: np.ndarray, class_cov: np.ndarray) -> Gaussian:
        shrunk_cov = (1 - pooled_shrinkage) * class_cov + pooled_shrinkage * pooled_cov
        diagonal_weight = (
            spherical_shrinkage * np.mean(np.diag(shrunk_cov) / variances) + _RIDGE
        )
        return Gaussian.of(
            samples.mean(axis=0),
            (1 - spherical_shrinkage) * shrunk_cov
            + diagonal_weight * np.diag(variances),
        )

    return Discriminant(
        tuple(map(fit_density, class_samples, covariances)), prior_log_odds
    )


def fit_cross_validated(
    features: np.ndarray, labels: np.ndarray, prior_log_odds: float
) -> Discriminant:
    """Fit with the shrinkage that minimizes the weighted Brier score under k-fold cross-validation."""
    folds = np.arange(len(features)) % NUM_FOLDS
    weights = np.exp(prior_log_odds * labels) / np.bincount(labels, minlength=2)[labels]

    def compute_cv_error(shrinkage: tuple[float, float]) -> float:
        predictions = np.empty(len(features))
        for fold in range(NUM_FOLDS):
            held_out = folds == fold
            predictions[held_out] = fit(
                features[~held_out], labels[~held_out], prior_log_odds, *shrinkage
            ).probability(features[held_out])
        return float(weights @ np.square(predictions - labels))

    return fit(
        features,
        labels,
        prior_log_odds,
        *min(
            product(POOLED_SHRINKAGE_GRID, SPHERICAL_SHRINKAGE_GRID),
            key=compute_cv_error,
        )
    )
