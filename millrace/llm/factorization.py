"""A factorization machine over binary features, with logistic loss.

Based on Rendle, "Factorization Machines" (2010): a linear weight per feature, plus the inner
product of the latent factors for every pair of active features in an example.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.batches import segment_sums
from millrace.llm.logistic import sigmoid


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for minibatch Adam with a learning rate that decays linearly to zero.

    Both penalties induce sparsity: L1 on the weights and group lasso on each feature's factors.
    Like sampling noise, they scale with the square root of the feature's count, so uninformative
    features contribute nothing even when a long text has many. Masking a `dropout` fraction of the
    features at each step keeps the model from requiring several signals where one is enough.
    """

    rank: int = 4
    steps: int = 1500
    batch_rows: int = 128
    step_size: float = 0.1
    weight_penalty: float = 0.08
    factor_penalty: float = 0.3
    dropout: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model, with a weight and a row of latent factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict P(label = 1) for each example from its distinct features, delimited by `offsets`."""
        linear_terms = self.weights - (self.factors**2).sum(axis=1) / 2
        quadratic_terms = (segment_sums(self.factors[features], offsets) ** 2).sum(
            axis=1
        ) / 2
        return sigmoid(
            self.bias + segment_sums(linear_terms[features], offsets) + quadratic_terms
        )


def fit_machine(
    examples: pa.ListArray, labels: np.ndarray, n_features: int, settings: FitSettings
) -> FactorizationMachine:
    """Fit a model to lists of distinct feature indices. Training is deterministic."""
    rng = np.random.default_rng(settings.seed)
    # One row per feature: its weight followed by its factors. The last row's weight is the bias.
    params = rng.normal(0, 0.01, (n_features + 1, settings.rank + 1)).astype(np.float32)
    params[:, 0], params[-1] = 0, 0
    params[-1, 0] = np.log(labels.mean() / (1 - labels.mean()))
    weights, factors = params[:-1, 0], params[:-1, 1:]
    penalty_scale = np.sqrt(
        np.bincount(examples.flatten().to_numpy(), minlength=n_features)
    )
    gradient, first_moment, second_moment = (np.zeros_like(params) for _ in range(3))

    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(labels), size=settings.batch_rows)
        batch = examples.take(batch_indices)
        x = np.zeros((len(batch_indices), n_features), np.float32)
        keep_mask = rng.random(len(batch.values)) >= settings.dropout
        x[batch.value_parent_indices().to_numpy(), batch.values.to_numpy()] = keep_mask

        factor_sums = x @ factors
        factor_norms = np.linalg.norm(factors, axis=1)
        logits = (
            params[-1, 0]
            + x @ (weights - factor_norms**2 / 2)
            + (factor_sums**2).sum(axis=1) / 2
        )
        errors = (
            (sigmoid(logits) - labels[batch_indices]).astype(np.float32)
            * len(labels)
            / len(batch_indices)
        )
        weight_gradient = errors @ x
        shrinkage = (
            settings.factor_penalty * penalty_scale / (factor_norms + 1e-3)
            - weight_gradient
        )
        gradient[-1, 0] = errors.sum()
        gradient[:-1, 0] = (
            weight_gradient + settings.weight_penalty * penalty_scale * np.sign(weights)
        )
        gradient[:-1, 1:] = (
            x.T @ (errors[:, None] * factor_sums) + shrinkage[:, None] * factors
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.01, 1 / step) * (gradient**2 - second_moment)
        params -= (
            settings.step_size
            * (1 - step / settings.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        )
    return FactorizationMachine(
        float(params[-1, 0]), weights.astype(float), factors.astype(float)
    )
