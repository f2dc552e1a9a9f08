"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Chains are processed as a batch: their elements are concatenated, and ``lengths`` gives the number
of elements in each chain.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgermatch.llm.arrays import lengths_to_offsets, expand_ranges
from ledgermatch.llm.minimize import minimize

_MAX_TRANSITION = 30.0


class Posterior(NamedTuple):
    """The result of the forward-backward pass."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    The emission score for label 1 is ``features @ weights``, and the transition score between
    adjacent labels is ``transitions[from, to]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 0.01,
    ) -> LinearChainCRF:
        """Fit a model by maximizing the conditional log-likelihood with L2 regularization."""
        non_initial = np.flatnonzero(_chain_positions(lengths))
        transition_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def build_model(parameters: np.ndarray) -> LinearChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            if np.abs(parameters[-4:]).max() > _MAX_TRANSITION:
                return np.inf, parameters
            posterior = build_model(parameters).posterior(features, lengths)
            expected = np.concatenate(
                [posterior.marginals @ features, posterior.transition_counts.ravel()]
            )
            loss = posterior.log_partition + parameters @ (
                l2_penalty / 2 * parameters - observed
            )
            return loss, expected - observed + l2_penalty * parameters

        return build_model(minimize(loss_and_gradient, np.zeros(features.shape[1] + 4)))

    def posterior(self, features: np.ndarray, lengths: np.ndarray) -> Posterior:
        """Compute each element's marginal probability of label 1 using forward-backward.

        Also returns the expected transition counts and log partition function needed for fitting.
        """
        scores = features @ self.weights
        log_norms = np.logaddexp(0, scores)
        emission = np.exp(np.column_stack([-log_norms, scores - log_norms]))
        transition = np.exp(self.transitions)
        positions = _chain_positions(lengths)
        bounds = lengths_to_offsets(np.bincount(positions))[1:-1]
        _, *indices_by_position = np.split(np.argsort(positions, kind="stable"), bounds)

        forward = emission.copy()
        backward = np.ones_like(emission)
        scale = np.ones((len(emission), 1))
        for indices in indices_by_position:
            unnormalized = forward[indices - 1] @ transition * emission[indices]
            scale[indices] = unnormalized.sum(axis=1, keepdims=True)
            forward[indices] = unnormalized / scale[indices]
        emission /= scale
        for indices in reversed(indices_by_position):
            backward[indices - 1] = (
                emission[indices] * backward[indices]
            ) @ transition.T

        non_initial = np.flatnonzero(positions)
        counts = transition * (
            forward[non_initial - 1].T @ (emission[non_initial] * backward[non_initial])
        )
        marginals = (forward[:, 1] * backward[:, 1]).clip(0, 1)
        return Posterior(
            marginals, counts, float(log_norms.sum() + np.log(scale).sum())
        )


def _chain_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its chain."""
    return expand_ranges(np.zeros_like(lengths), lengths)
