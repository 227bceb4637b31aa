"""A linear-chain conditional random field with batched training and decoding.

Tokens are encoded by type: ``features`` has one row of binary features per token type,
``type_ids`` holds the type of each token, and ``bounds`` holds the offsets of the sequences, which
must be non-empty. Emission scores use the features of a token and of its neighbours.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wordweir.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

# The context window, as positions relative to the current token.
OFFSETS = (-2, -1, 0, 1)

_LEARNING_RATE = 0.15
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class Crf:
    """CRF weights: ``emissions[offset, label, feature]`` and ``transitions[previous, current]``.

    Label 0 is the start state of every sequence.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        type_ids: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        allowed: np.ndarray,
        n_steps: int = 100,
    ) -> "Crf":
        """Maximise the L2-regularised log-likelihood, using only ``allowed`` transitions."""
        chains, n_labels = _Chains(bounds), len(allowed)
        neighbours = chains.neighbours(type_ids, len(features))
        labels = labels[chains.tokens]
        observed = np.eye(n_labels)[:, labels]
        observed_pairs = np.zeros((n_labels, n_labels))
        np.add.at(observed_pairs, (chains.previous(labels), labels), 1)

        emissions = np.zeros((len(OFFSETS), n_labels, features.shape[1]))
        crf = cls(emissions, np.where(allowed, 0.0, -np.inf))
        params = (crf.emissions, crf.transitions)
        # Adam's moment estimates: moving averages of each gradient and of its square.
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            expected, expected_pairs = crf._marginals(
                crf._scores(features, neighbours), chains
            )
            errors = observed - expected
            errors_by_type = [
                [
                    np.bincount(ids, label_errors, len(features) + 1)[:-1]
                    for label_errors in errors
                ]
                for ids in neighbours
            ]
            gradients = (
                np.float32(errors_by_type) @ features,
                observed_pairs - expected_pairs,
            )
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments
            ):
                gradient -= _L2_PENALTY * np.nan_to_num(param, neginf=0)
                m += 0.1 * (gradient - m)
                v += 0.1 * (gradient**2 - v)
                learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
                param += learning_rate * m / (np.sqrt(v * (1 - 0.9**step)) + 1e-2)
        return crf

    def decode(
        self, features: np.ndarray, type_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the most probable labels for each sequence using the Viterbi algorithm."""
        chains = _Chains(bounds)
        transitions = self.transitions.astype(np.float32)
        scores = self._scores(features, chains.neighbours(type_ids, len(features)))
        scores[:, : chains.n_sequences] += transitions[0, :, None]
        for prev, curr in chains.steps:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        for prev, curr in reversed(chains.steps):
            scores[:, prev] += transitions[:, scores[:, curr].argmax(axis=0)]
        labels = np.empty(len(type_ids), np.int8)
        labels[chains.tokens] = scores.argmax(axis=0)
        return labels

    def _scores(self, features: np.ndarray, neighbours: list[np.ndarray]) -> np.ndarray:
        scores = np.zeros((len(self.transitions), len(neighbours[0])), np.float32)
        for weights, type_ids in zip(self.emissions, neighbours):
            scores_by_type = np.pad(np.float32(weights) @ features.T, [(0, 0), (0, 1)])
            for label_scores, lookup_table in zip(scores, scores_by_type):
                label_scores += lookup_table[type_ids]
        return scores

    def _marginals(
        self, scores: np.ndarray, chains: "_Chains"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        potentials = np.exp(scores - scores.max(axis=0), dtype=np.float64)
        exp_transitions = np.exp(self.transitions)
        forward = potentials.copy()
        forward[:, : chains.n_sequences] *= exp_transitions[0, :, None]
        for prev, curr in chains.steps:
            forward[:, curr] *= exp_transitions.T @ forward[:, prev]
            forward[:, curr] /= forward[:, curr].sum(axis=0)

        backward = np.ones_like(forward)
        expected_pairs = np.zeros_like(exp_transitions)
        for prev, curr in reversed(chains.steps):
            message = potentials[:, curr] * backward[:, curr]
            message /= (forward[:, prev] * (exp_transitions @ message)).sum(axis=0)
            backward[:, prev] = exp_transitions @ message
            expected_pairs += exp_transitions * (forward[:, prev] @ message.T)
        marginals = forward * backward
        marginals /= marginals.sum(axis=0)
        expected_pairs[0] += marginals[:, : chains.n_sequences].sum(axis=1)
        return marginals, expected_pairs


class _Chains:
    """Sequences packed in time-major order without padding: all first tokens, then all second, etc.

    Sequences are sorted by descending length, so each entry of ``steps`` is a pair of equal-length
    slices for the previous and current time step.
    """

    def __init__(self, bounds: np.ndarray):
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = lengths_to_offsets(batch_sizes)
        self._places = offsets_to_row_indices(starts)
        sequence_ids = longest_first[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self._lengths = lengths[sequence_ids]
        self.n_sequences = len(lengths)
        self.tokens = bounds[sequence_ids] + self._places
        self.steps = [
            (slice(prev, prev + size), slice(curr, curr + size))
            for (prev, curr), size in zip(
                pairwise(starts.tolist()), batch_sizes[1:].tolist()
            )
        ]

    def neighbours(self, type_ids: np.ndarray, pad_id: int) -> list[np.ndarray]:
        """Return the token type at each context offset, or ``pad_id`` outside the sequence."""
        ids_by_offset = []
        for offset in OFFSETS:
            in_bounds = (self._places >= -offset) & (
                self._places + offset < self._lengths
            )
            neighbour_ids = type_ids.take(self.tokens + offset, mode="clip")
            ids_by_offset.append(
                np.where(in_bounds, neighbour_ids, pad_id).astype(np.intp)
            )
        return ids_by_offset

    def previous(self, labels: np.ndarray) -> np.ndarray:
        prev_labels = np.zeros_like(labels)
        for prev, curr in self.steps:
            prev_labels[curr] = labels[prev]
        return prev_labels
