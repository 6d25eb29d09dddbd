"""A linear-chain conditional random field with two tags (Lafferty et al., 2001).

Chains are concatenated and processed together, one position per vectorised step. With two tags,
each forward or backward message is a scalar: the odds of tag 1.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from salesmart.llm.fitting import AdaGrad, iterate_epochs

_MAX_LOG_ODDS = 40
# Pseudo-count for tag 0: with no training data, the odds of tag 1 are 1 to this value.
_PRIOR_UNTAGGED = 10_000


class ChainBatch(NamedTuple):
    """One column of feature indices per token in ``slots``; ``is_first`` marks chain starts."""

    slots: np.ndarray
    is_first: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A binary CRF: ``weights`` and ``bias`` score tag 1; ``transitions`` score adjacent tags."""

    weights: np.ndarray
    transitions: np.ndarray
    bias: float

    def _messages(
        self, chains: ChainBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward and return each token's forward, emission and backward odds."""
        scores = self.weights[chains.slots].sum(axis=0, dtype=np.float64) + self.bias
        emission = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        (trans_00, trans_01), (trans_10, trans_11) = np.exp(
            self.transitions.astype(np.float64)
        )
        has_prev = np.append(~chains.is_first, False)
        forward = np.ones(len(emission))
        backward = np.ones(len(emission))

        steps = []
        indices = np.flatnonzero(chains.is_first)
        while len(indices := indices[has_prev[indices + 1]] + 1):
            prev_odds = forward[indices - 1] * emission[indices - 1]
            forward[indices] = (trans_01 + trans_11 * prev_odds) / (
                trans_00 + trans_10 * prev_odds
            )
            steps.append(indices)
        for indices in reversed(steps):
            next_odds = backward[indices] * emission[indices]
            backward[indices - 1] = (trans_10 + trans_11 * next_odds) / (
                trans_00 + trans_01 * next_odds
            )
        return forward, emission, backward

    def odds(self, chains: ChainBatch) -> np.ndarray:
        """Return each token's marginal odds of tag 1, given its whole chain."""
        forward, emission, backward = self._messages(chains)
        return forward * emission * backward

    def expectations(self, chains: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's marginal probability of tag 1 and the expected transition counts."""
        forward, emission, backward = self._messages(chains)
        next_indices = np.flatnonzero(~chains.is_first)
        prev_odds = (forward * emission)[next_indices - 1]
        next_odds = (emission * backward)[next_indices]
        joint = np.stack(
            [np.ones(len(next_indices)), next_odds, prev_odds, prev_odds * next_odds]
        )
        joint *= np.exp(self.transitions).reshape(4, 1)
        odds = forward * emission * backward
        return odds / (1 + odds), (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)


def fit_crf(
    examples: Iterable[tuple[ChainBatch, np.ndarray]], n_features: int, epochs: int = 4
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of the tags with mini-batch AdaGrad.

    The bias is fixed at the overall log-odds of tag 1, the score of a token with unseen features.
    """
    batches, n_tagged, n_tokens = [], 0, 0
    for chains, tags in examples:
        active_slots, inverse = np.unique(chains.slots, return_inverse=True)
        reindexed = ChainBatch(
            inverse.reshape(chains.slots.shape).astype(np.int32), chains.is_first
        )
        batches.append((active_slots.astype(np.int32), reindexed, tags))
        n_tagged = n_tagged + tags.sum()
        n_tokens = n_tokens + len(tags)
    bias = float(np.log((n_tagged + 1) / (n_tokens - n_tagged + _PRIOR_UNTAGGED)))

    feature_opt = AdaGrad(n_features, rate=0.7, damping=1)
    transition_opt = AdaGrad(4, rate=0.1, damping=1)
    for active_slots, chains, tags in iterate_epochs(batches, epochs, least_steps=60):
        model = Crf(
            feature_opt.weights[active_slots],
            transition_opt.weights.reshape(2, 2),
            bias,
        )
        marginals, expected = model.expectations(chains)
        errors = np.tile(marginals - tags, len(chains.slots))
        feature_opt.step(
            active_slots, np.bincount(chains.slots.ravel(), errors, len(active_slots))
        )
        next_indices = np.flatnonzero(~chains.is_first)
        observed = np.bincount(
            2 * tags[next_indices - 1] + tags[next_indices], minlength=4
        )
        transition_opt.step(slice(None), expected.ravel() - observed)
    return Crf(feature_opt.weights, transition_opt.weights.reshape(2, 2), bias)
