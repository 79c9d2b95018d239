"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Sequences are concatenated into one flat array. Label 0 means "no label" and is also the implicit start and end state.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from recfunnel.llm.kernels.fitting import minimize
from recfunnel.llm.kernels.text import find_runs


@dataclass(frozen=True)
class Chains:
    """A batch of sequences with the given ``lengths``. Items with identical features share an ID in ``contexts``.

    ``features`` holds the concatenated feature IDs of all contexts, and ``widths`` the count per context (at least 1).
    """

    features: np.ndarray
    widths: np.ndarray
    contexts: np.ndarray
    lengths: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score (sum of feature weights) for each context and label."""
        return np.add.reduceat(
            weights.take(self.features, axis=0), np.cumsum(self.widths) - self.widths
        )

    def only(self, mask: np.ndarray) -> "Chains":
        """Filter items by ``mask``, turning each contiguous run into a separate sequence."""
        starts, ends = find_runs(mask)
        return replace(self, contexts=self.contexts[mask], lengths=ends - starts)

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the item indices at each time step, ordered by descending sequence length."""
        order = np.argsort(-self.lengths, kind="stable")
        start_offsets = (np.cumsum(self.lengths) - self.lengths)[order]
        active_counts = np.searchsorted(
            -self.lengths[order], -np.arange(self.lengths.max(initial=0))
        )
        return (
            start_offsets[:count] + step for step, count in enumerate(active_counts)
        )


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with ``weights`` indexed by [feature, label] and ``transitions`` by [from, to] label."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Chains,
        labels: np.ndarray,
        shape: tuple[int, int],
        penalty: float,
        steps: int = 60,
    ) -> "ChainCrf":
        """Maximize the conditional likelihood of ``labels``. ``shape`` is (total features, total labels)."""
        used_features, feature_indices = np.unique(chains.features, return_inverse=True)
        chains, num_labels = replace(chains, features=feature_indices), shape[1]
        time_steps = list(chains.steps())
        one_hot = np.eye(num_labels)[labels]
        observed_counts = np.zeros((num_labels, num_labels))
        padded_labels = np.insert(
            labels, np.cumsum([0, *chains.lengths[chains.lengths > 0]]), 0
        )
        np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            transitions, weights = np.split(
                params.reshape(-1, num_labels), [num_labels]
            )
            scores = chains.scores(weights)[chains.contexts]
            log_z, marginals, expected_counts = _forward_backward(
                scores, transitions, time_steps
            )
            nll = (
                log_z - np.sum(scores * one_hot) - np.sum(transitions * observed_counts)
            )
            errors = (
                np.bincount(chains.contexts, error, len(chains.widths))
                for error in (marginals - one_hot).T
            )
            grads = [
                np.bincount(
                    feature_indices, error.repeat(chains.widths), len(used_features)
                )
                for error in errors
            ]
            gradient = np.vstack(
                [expected_counts - observed_counts, np.column_stack(grads)]
            ).ravel()
            return nll + penalty / 2 * params @ params, gradient + penalty * params

        fitted = minimize(
            loss, (num_labels + len(used_features)) * num_labels, steps
        ).reshape(-1, num_labels)
        weights = np.zeros(shape, np.float32)
        weights[used_features] = fitted[num_labels:]
        return cls(weights, fitted[:num_labels])

    def decode(self, chains: Chains) -> np.ndarray:
        """Return the most probable label sequence using Viterbi decoding. Ties resolve to the lower label."""
        trellis = chains.scores(self.weights).astype(np.float64)[chains.contexts]
        time_steps = list(chains.steps())
        for step, items in enumerate(time_steps):
            incoming = (
                (trellis[items - 1, :, None] + self.transitions).max(axis=1)
                if step
                else self.transitions[0]
            )
            trellis[items] += incoming
        labels = np.zeros(len(trellis), np.int64)
        next_labels = np.zeros(len(chains.lengths), np.int64)
        for items in reversed(time_steps):
            outgoing = self.transitions.T[next_labels[: len(items)]]
            labels[items] = next_labels[: len(items)] = (
                trellis[items] + outgoing
            ).argmax(axis=1)
        return labels

    def undecided(self, chains: Chains) -> np.ndarray:
        """Return a mask of items that may have a nonzero Viterbi label. Decoding only these runs gives the same labels.

        A run of nonzero labels on the best path scores at least as high as zeros would in its place. Each item's margin
        over label 0 is bounded from above using the best incoming and outgoing transitions, so an item must have
        label 0 unless it lies in a run whose bounds sum to at least 0.
        """
        margins = self.transitions - self.transitions[0, 0]
        scores = chains.scores(self.weights)
        margins[1:, 1:] /= 2
        upper_bounds = (scores + margins.max(axis=0) + margins.max(axis=1))[:, 1:].max(
            axis=1
        ) - scores[:, 0]
        prefix_sums = np.concatenate([[0], np.cumsum(upper_bounds[chains.contexts])])
        return (
            np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
            - np.minimum.accumulate(prefix_sums)[:-1]
            >= -1e-3
        )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, time_steps: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition functions, per-item label marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(emissions)
    scales = np.empty_like(max_scores)
    for step, items in enumerate(time_steps):
        unscaled = emissions[items] * (
            forward[items - 1] @ exp_transitions if step else exp_transitions[0]
        )
        scales[items] = unscaled.sum(axis=1, keepdims=True)
        forward[items] = unscaled / scales[items]

    log_z = max_scores.sum() + np.log(scales).sum()
    backward = np.empty_like(emissions)
    expected_counts = np.zeros_like(exp_transitions)
    num_continuing = 0
    for items in reversed(time_steps):
        continuing = items[:num_continuing]
        terminal = items[num_continuing:]
        messages = (
            emissions[continuing + 1]
            * backward[continuing + 1]
            / scales[continuing + 1]
        )
        backward[continuing] = messages @ exp_transitions.T
        expected_counts += exp_transitions * (forward[continuing].T @ messages)
        end_scales = forward[terminal] @ exp_transitions[:, 0]
        backward[terminal] = exp_transitions[:, 0] / end_scales[:, None]
        expected_counts[:, 0] += (forward[terminal] * backward[terminal]).sum(axis=0)
        log_z = log_z + np.log(end_scales).sum()
        num_continuing = len(items)
    marginals = forward * backward
    for first_items in time_steps[:1]:
        expected_counts[0] += marginals[first_items].sum(axis=0)
    return log_z, marginals, expected_counts
