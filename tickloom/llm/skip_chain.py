"""Skip-chain conditional random field (CRF) with loopy belief propagation.

In addition to the linear chain, skip edges connect distant mentions of the same word so that they
share evidence (Sutton and McCallum, 2004). This creates cycles, so inference passes messages until
convergence. Documents are batched into one graph with no edges between them, so each document's
result is independent of the others.

Skip messages propagate in both directions along a word's entire chain of mentions. For each label,
a mention receives the maximum evidence over the other mentions rather than the product: repeated
mentions are not independent, and enough without context cues would outweigh one with a strong cue.
With two mentions this is the standard message. Evidence is measured as odds relative to label 0,
the non-entity label.

Arrays of beliefs and messages have one row per label and one column per token or edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Clamp log scores so no label has zero probability and message products don't underflow float32.
_MIN_SCORE = -25

# A message has converged once none of its entries changes by more than this factor.
_CONVERGENCE_RATIO = 1.001


@dataclass(frozen=True)
class TokenGraph:
    """Token features and skip edges for a batch of documents.

    ``features`` holds feature IDs, with one row per template and one column per token. ``firsts``
    holds the index of each document's first token. Skip edge ``e`` connects ``earlier[e]`` to
    ``later[e]``; a token occurs at most once in each, and a mention chain's edges are contiguous.
    """

    features: np.ndarray
    firsts: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


class _InferenceResult(NamedTuple):
    """Messages after convergence.

    ``local`` is a token's unary potential times its incoming skip message. For each token with a
    skip edge, ``skip_ends`` holds the maximum evidence over the other mentions and the token's own
    evidence excluding them.
    """

    local: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    skip_ends: tuple[np.ndarray, np.ndarray]

    def beliefs(self) -> np.ndarray:
        return _normalize(self.local * self.from_left * self.from_right)


class SkipChainCrf:
    """CRF with emission, transition and skip-edge log potentials.

    A mention sends its odds raised to the power of ``sharpness``. Values above 1 let a strong
    context cue outweigh neutral contexts, and stop the highest-scoring of many uninformative
    mentions from spreading a false positive to the others.
    """

    def __init__(self, features: int, labels: int, sharpness: int = 1) -> None:
        self.emissions = np.zeros((features, labels), np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)
        self.skips = np.zeros((labels, labels), np.float32)
        self.sharpness = sharpness

    def beliefs(self, graph: TokenGraph) -> np.ndarray:
        """Return the approximate marginal probability of each label for each token."""
        return self._infer(graph).beliefs()

    def fit(
        self,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        epochs: int = 6,
        learning_rate: float = 0.5,
        l2_penalty: float = 0.002,
    ) -> None:
        """Maximize the L2-regularized log-likelihood of the labelled graphs with AdaGrad."""
        weights = (self.emissions, self.transitions, self.skips)
        sq_sums = [np.ones_like(param) for param in weights]
        for _ in range(epochs):
            for graph, labels in batches:
                # Scale the skip rate: one skip potential competes with a token's summed features.
                rates = (
                    learning_rate,
                    learning_rate,
                    learning_rate * len(graph.features),
                )
                grads = self._gradient(graph, labels)
                for param, sq_sum, grad, rate in zip(
                    weights, sq_sums, grads, rates, strict=True
                ):
                    grad = grad - l2_penalty * param
                    sq_sum += grad**2
                    param += rate * grad / np.sqrt(sq_sum)

    def _evidence(self, graph: TokenGraph) -> np.ndarray:
        scores = sum(
            self.emissions.take(feature_ids, 0) for feature_ids in graph.features
        ).T.copy()
        return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))

    def _sharpened(self, odds: np.ndarray) -> np.ndarray:
        return (odds / odds.max(axis=0)) ** self.sharpness

    def _across(self, potentials: np.ndarray, odds: np.ndarray) -> np.ndarray:
        return _odds(potentials @ self._sharpened(odds))

    def _infer(self, graph: TokenGraph) -> _InferenceResult:
        """Run belief propagation. Skip messages are non-decreasing and bounded, so they converge."""
        chain = np.exp(self.transitions)
        skip = np.exp(self.skips)
        local = self._evidence(graph)
        mentions, endpoints = np.unique(
            np.append(graph.earlier, graph.later), return_inverse=True
        )
        earlier, later = np.split(endpoints, 2)
        word_ids = np.cumsum(earlier != np.roll(later, 1))
        unary = local.take(mentions, 1)
        from_left = np.ones_like(local)
        from_right = np.ones_like(local)
        from_skips = np.zeros_like(unary)
        changed = np.arange(local.shape[1])
        is_first = np.isin(changed, graph.firsts)
        is_last = np.roll(is_first, -1)

        def max_incoming(
            from_earlier: np.ndarray, from_later: np.ndarray
        ) -> np.ndarray:
            maxima = np.zeros_like(unary)
            maxima[:, later] = from_earlier
            maxima[:, earlier] = np.maximum(maxima.take(earlier, 1), from_later)
            return maxima

        while len(changed):
            _propagate_messages(from_left, local, chain.T, changed, 1, is_last)
            _propagate_messages(from_right, local, chain, changed, -1, is_first)

            odds = _odds(
                unary * from_left.take(mentions, 1) * from_right.take(mentions, 1)
            )
            forward = _running_maximum(odds.take(earlier, 1), word_ids)
            backward = _running_maximum(odds.take(later[::-1], 1), -word_ids[::-1])[
                :, ::-1
            ]
            messages = max_incoming(
                self._across(skip.T, forward), self._across(skip, backward)
            )
            messages = np.maximum(messages, from_skips)
            increased = np.flatnonzero(
                (messages > from_skips * _CONVERGENCE_RATIO).any(axis=0)
            )
            from_skips[:, increased], changed = (
                messages[:, increased],
                mentions[increased],
            )
            local[:, changed] = _normalize(unary[:, increased] * messages[:, increased])
        return _InferenceResult(
            local, from_left, from_right, (max_incoming(forward, backward), odds)
        )

    def _gradient(self, graph: TokenGraph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the log-likelihood gradient: observed minus expected counts for each potential."""
        result = self._infer(graph)
        beliefs, (other_odds, own_odds) = result.beliefs(), result.skip_ends
        forward = result.local * result.from_left
        backward = result.local * result.from_right
        one_hot = np.eye(len(beliefs), dtype=np.float32)[:, labels]
        feature_ids = graph.features.ravel()
        num_templates = len(graph.features)
        emission_grad = [
            np.bincount(
                feature_ids, np.tile(residual, num_templates), len(self.emissions)
            )
            for residual in one_hot - beliefs
        ]
        next_idx = np.setdiff1d(np.arange(len(labels)), graph.firsts)
        expected = _expected_pair_counts(
            self.transitions, forward[:, next_idx - 1], backward[:, next_idx]
        )
        transition_grad = one_hot[:, next_idx - 1] @ one_hot[:, next_idx].T - expected
        incoming = self._sharpened(other_odds)
        targets = one_hot[:, np.union1d(graph.earlier, graph.later)]
        skip_grad = _expected_pair_counts(
            self.skips, incoming, targets
        ) - _expected_pair_counts(self.skips, incoming, own_odds)
        # A non-entity mention is not evidence against an entity at another mention.
        skip_grad[0] = skip_grad[:, 0] = 0
        return [np.transpose(emission_grad), transition_grad, skip_grad + skip_grad.T]


def _propagate_messages(
    messages: np.ndarray,
    local: np.ndarray,
    potentials: np.ndarray,
    senders: np.ndarray,
    direction: int,
    is_end: np.ndarray,
) -> None:
    """Propagate chain messages in one direction, updating them in place until they converge."""
    while len(senders := senders[~is_end[senders]]):
        outgoing = _normalize(
            potentials @ (local.take(senders, 1) * messages.take(senders, 1))
        )
        receivers = senders + direction
        changed = np.zeros(len(senders), bool)
        for row, new in zip(messages, outgoing, strict=True):
            old, row[receivers] = row[receivers], new
            changed |= (new > old * _CONVERGENCE_RATIO) | (
                old > new * _CONVERGENCE_RATIO
            )
        senders = receivers[changed]


def _running_maximum(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the cumulative maximum within each group; ``group_ids`` must be in ascending order.

    Relies on positive floats sorting in the same order as their bit patterns.
    """
    keys = group_ids << 32 | values.view(np.uint32)
    return np.maximum.accumulate(keys, axis=1).astype(np.uint32).view(np.float32)


def _odds(values: np.ndarray) -> np.ndarray:
    return values / values[0]


def _normalize(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values


def _expected_pair_counts(
    weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Sum the pairwise label marginals over all edges."""
    potentials = np.exp(weights, dtype=np.float64)
    normalizers = (left * (potentials @ right)).sum(axis=0)
    return potentials * ((left / normalizers) @ right.T)
