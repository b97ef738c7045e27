"""A binary linear-chain conditional random field (CRF), vectorised over many sequences."""

from typing import NamedTuple

import numpy as np

from blotter.learning.optimise import minimise

# Scores are clipped to this magnitude, where probabilities already saturate in double precision.
_CERTAIN_SCORE = 100.0


class Marginals(NamedTuple):
    """Per-item marginal probabilities of label 1 and of each (previous, current) label pair."""

    ones: np.ndarray
    pairs: np.ndarray
    log_partition: float


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature weights for label 1 and transition scores between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> Marginals:
        """Run forward-backward on concatenated sequences. ``is_start`` marks their first items."""
        scores = np.clip(features @ self.weights, -_CERTAIN_SCORE, _CERTAIN_SCORE)
        # potentials[a, b, i] is the weight of label b on item i after label a. It ignores a at the
        # start of a sequence, so sequences are independent and can be processed as a single chain.
        potentials = np.exp(
            np.where(
                is_start,
                0.0,
                np.clip(self.transitions, -_CERTAIN_SCORE, _CERTAIN_SCORE)[:, :, None],
            )
        )
        potentials[:, 1] *= np.exp(scores)
        max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(
            initial=0
        )
        forward = _forward_messages(potentials, max_length)
        backward = _forward_messages(
            potentials.transpose(1, 0, 2)[:, :, ::-1], max_length
        )[:, ::-1]
        forward_pairs = forward[:, None] * potentials
        pairs = forward_pairs * backward
        pairs /= pairs.sum(axis=(0, 1))
        return Marginals(
            pairs[:, 1].sum(axis=0), pairs, np.log(forward_pairs.sum(axis=(0, 1))).sum()
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, is_start: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the labels."""
    transition_counts = np.bincount(
        (2 * np.roll(labels, 1) + labels)[~is_start], minlength=4
    )

    def unpack(theta: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(theta[:-4], theta[-4:].reshape(2, 2))

    def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
        probs, pair_probs, log_partition = unpack(theta).marginals(features, is_start)
        gold_score = (
            np.clip(features @ theta[:-4], -_CERTAIN_SCORE, _CERTAIN_SCORE) @ labels
            + theta[-4:] @ transition_counts
        )
        gradient = np.append(
            (probs - labels) @ features,
            (pair_probs @ ~is_start).ravel() - transition_counts,
        )
        return (
            log_partition - gold_score + penalty * theta @ theta / 2,
            gradient + penalty * theta,
        )

    return unpack(minimise(loss, np.zeros(features.shape[1] + 4)))


def _forward_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Compute each item's incoming message over the previous label, normalised to sum to 1.

    Uses a prefix scan over products of 1, 2, 4, ... potentials, so long sequences need few passes.
    """
    products = potentials / potentials.sum(axis=(0, 1))
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.hstack([np.full((2, 1), 0.5), products.sum(axis=0)])[:, :-1]
