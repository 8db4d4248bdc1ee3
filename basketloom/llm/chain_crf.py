"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

A label sequence's log-potential is the sum of the unary scores at positions labelled 1, plus
``coupling`` for each adjacent pair with the same label. With binary labels, all other transition
terms can be absorbed into the unary scores.
"""

from typing import NamedTuple

import numpy as np

from basketloom.llm.ragged import concat_ranges

_MAX_SCORE = 40.0
_STEP = 1e-5
_SMOOTHING = 1e-3


class Chains(NamedTuple):
    """A batch of non-empty chains, with a feature row and a positive weight per position."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def shares(self) -> np.ndarray:
        """Return the weights normalized to sum to 1 within each chain."""
        return self.weights / np.repeat(self.sum(self.weights), np.diff(self.offsets))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values within each chain."""
        return np.add.reduceat(values, self.offsets[:-1])


class ChainCrf(NamedTuple):
    """CRF parameters. The unary score at each position is ``features @ coefficients + bias``."""

    coefficients: np.ndarray
    bias: float
    coupling: float

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        scores = chains.features @ self.coefficients + self.bias
        return forward_backward(scores, np.diff(chains.offsets), self.coupling)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute exact marginals of label 1 for concatenated chains of the given lengths."""
    scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
    forward = _forward_odds(scores, concat_ranges(0, lengths), coupling)
    backward = _forward_odds(scores[::-1], concat_ranges(0, lengths[::-1]), coupling)[
        ::-1
    ]
    odds = forward * backward / np.exp(scores)
    return odds / (1 + odds)


def fit_chain_crf(
    chains: Chains,
    targets: np.ndarray,
    num_steps: int = 80,
    learning_rate: float = 0.15,
    l2_penalty: float = 2e-4,
) -> ChainCrf:
    """Fit a CRF to one target between 0 and 1 per chain, treating per-position labels as latent.

    Adam minimizes the cross-entropy between the target and the chain's weighted mean marginal. The
    Jacobian of the marginals with respect to the scores is a covariance matrix and thus symmetric.
    One extra finite-difference pass, perturbing the scores along the loss gradient with respect to
    the marginals, therefore gives the gradient for all scores.
    """
    feature_mean = chains.features.mean(axis=0)
    feature_scale = chains.features.std(axis=0) + 0.1
    design_matrix = np.column_stack(
        [(chains.features - feature_mean) / feature_scale, np.ones(len(chains.weights))]
    )
    lengths = np.diff(chains.offsets)
    normalized_weights = chains.shares()
    params = np.append(np.zeros(design_matrix.shape[1]), 1.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    for step in range(1, num_steps + 1):
        scores = design_matrix @ params[:-1]
        coupling = params[-1]
        marginals = forward_backward(scores, lengths, coupling)
        preds = chains.sum(normalized_weights * marginals)
        grad_preds = (1 - targets) / (1 - preds + _SMOOTHING) - targets / (
            preds + _SMOOTHING
        )
        grad_marginals = (
            normalized_weights * np.repeat(grad_preds, lengths) / len(targets)
        )
        score_diff = (
            forward_backward(scores + _STEP * grad_marginals, lengths, coupling)
            - marginals
        )
        coupling_diff = grad_marginals @ (
            forward_backward(scores, lengths, coupling + _STEP) - marginals
        )
        gradient = (
            np.append(score_diff @ design_matrix, coupling_diff) / _STEP
            + l2_penalty * params
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
        params -= (
            learning_rate
            * (1 - step / (num_steps + 1))
            * first_moment
            / (1 - 0.9**step)
            / grad_rms
        )

    coefficients = params[:-2] / feature_scale
    return ChainCrf(coefficients, params[-2] - feature_mean @ coefficients, params[-1])


def _forward_odds(
    scores: np.ndarray, positions: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute the odds of label 1 at each position, given the chain prefix ending there.

    The 2 x 2 transfer matrices are multiplied with a recursive-doubling prefix scan, so a chain of
    a million positions takes twenty vectorized steps.
    """
    pairwise = np.where(positions > 0, np.exp(coupling), 1.0)
    unary = np.exp(scores)
    products = np.array([pairwise, unary, np.ones_like(unary), pairwise * unary])
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        a, b, c, d = products.take(active - stride, axis=1)
        e, f, g, h = products.take(active, axis=1)
        combined = np.array(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        products[:, active] = combined / combined.sum(axis=0)
        stride *= 2
        active = active[positions[active] >= stride]
    return products[1] / products[0]
