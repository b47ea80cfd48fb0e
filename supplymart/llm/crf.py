"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

The tokens of all sequences are stored in one flat array, delimited by ``bounds``. Each step of a recurrence handles
one position of every sequence that is long enough, so no padding is needed.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count, product

import numpy as np

from supplymart.llm import arrays

# A token's label depends on the features of the tokens at these offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
EDGE_FEATURES = ("edge",)
# Longer sequences are split into chunks of this many tokens, which are decoded as a batch.
PIECE_TOKENS = 512


@dataclass(frozen=True)
class TokenSequences:
    """Dictionary-encoded tokens: ``codes`` index the distinct token types in ``kinds``, each a list of feature names."""

    kinds: list[Sequence[str]]
    codes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def neighbours(self) -> np.ndarray:
        """The token type code at each context offset, with a sentinel code for positions outside the sequence."""
        neighbour_codes = np.empty((len(CONTEXT_OFFSETS), len(self.codes)), np.int64)
        positions = np.arange(len(self.codes))
        sequence_ids = arrays.bounds_to_parent_indices(self.bounds)
        n_before = positions - self.bounds[sequence_ids]
        n_after = self.bounds[sequence_ids + 1] - 1 - positions
        for row, offset in zip(neighbour_codes, CONTEXT_OFFSETS):
            row[:] = np.where(
                (n_before >= -offset) & (n_after >= offset),
                np.roll(self.codes, -offset),
                len(self.kinds),
            )
        return neighbour_codes

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """The token indices at each time step across all sequences, longest sequence first."""
        return _build_time_steps(self.bounds[:-1], self.bounds[1:])[1]


@dataclass(frozen=True)
class ChainField:
    """A CRF with ``weights[offset, feature, label]`` and ``transitions[label, next_label]`` (last row: start scores)."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        labels: np.ndarray,
        n_labels: int,
        max_iter: int = 90,
        l2_penalty: float = 0.1,
    ) -> "ChainField":
        """Maximise the log-likelihood of ``labels`` minus ``l2_penalty`` times half the sum of squared parameters."""
        feature_names = sorted(
            {
                name
                for token_type in (*sequences.kinds, EDGE_FEATURES)
                for name in token_type
            }
        )
        parameters = np.zeros(
            (len(CONTEXT_OFFSETS) * len(feature_names) + n_labels + 1, n_labels)
        )
        weights, transitions = np.split(
            parameters, [len(CONTEXT_OFFSETS) * len(feature_names)]
        )
        model = cls(
            dict(zip(feature_names, count())),
            weights.reshape(len(CONTEXT_OFFSETS), -1, n_labels),
            transitions,
        )

        def compute_loss(values: np.ndarray) -> tuple[float, np.ndarray]:
            parameters.flat = values
            log_likelihood, *gradients = model.log_likelihood(sequences, labels)
            return (
                l2_penalty * values @ values / 2 - log_likelihood,
                l2_penalty * values - np.concatenate(gradients, axis=None),
            )

        parameters.flat = _minimise_lbfgs(compute_loss, parameters.flatten(), max_iter)
        return model

    def log_likelihood(
        self, sequences: TokenSequences, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log-likelihood and its weight and transition gradients (observed minus expected counts)."""
        emissions = self.emissions(sequences).astype(float)
        steps = sequences.steps
        n_labels = self.transitions.shape[1]
        emissions -= emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions)
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(exp_emissions)
        backward = np.ones_like(exp_emissions)
        scales = np.ones((len(exp_emissions), 1))
        observed = np.zeros_like(exp_transitions)
        expected = np.zeros_like(exp_transitions)
        for position, tokens in enumerate(steps):
            unscaled = (
                forward[tokens - 1] @ exp_transitions[:-1]
                if position
                else exp_transitions[-1]
            ) * exp_emissions[tokens]
            scales[tokens] = unscaled.sum(axis=1, keepdims=True)
            forward[tokens] = unscaled / scales[tokens]
            np.add.at(
                observed, (labels[tokens - 1] if position else -1, labels[tokens]), 1
            )
        for tokens in reversed(steps[1:]):
            message = exp_emissions[tokens] * backward[tokens] / scales[tokens]
            backward[tokens - 1] = message @ exp_transitions[:-1].T
            expected[:-1] += forward[tokens - 1].T @ message * exp_transitions[:-1]
        one_hot = np.eye(n_labels)[labels]
        marginals = forward * backward
        expected[-1] = marginals[steps[0]].sum(axis=0) if steps else 0

        (type_codes, feature_ids), residuals = self._features_of(
            sequences
        ), np.ascontiguousarray((one_hot - marginals).T)
        weight_gradient = np.zeros_like(self.weights)
        for (offset, neighbour_codes), label in product(
            enumerate(sequences.neighbours), range(n_labels)
        ):
            type_residuals = np.bincount(
                neighbour_codes, residuals[label], len(sequences.kinds) + 1
            )
            weight_gradient[offset, :, label] = np.bincount(
                feature_ids, type_residuals[type_codes], len(self.features)
            )
        log_likelihood = (
            (emissions * one_hot).sum()
            + (observed * self.transitions).sum()
            - np.log(scales).sum()
        )
        return log_likelihood, weight_gradient, observed - expected

    def emissions(self, sequences: TokenSequences) -> np.ndarray:
        """Return the emission score for each token and label. Features not seen in training are ignored."""
        type_codes, feature_ids = self._features_of(sequences)
        scores = np.zeros((len(sequences.codes), self.transitions.shape[1]), np.float32)
        for weights, neighbour_codes in zip(self.weights, sequences.neighbours):
            type_scores = [
                np.bincount(
                    type_codes, label_weights[feature_ids], len(sequences.kinds) + 1
                )
                for label_weights in weights.T
            ]
            scores += (
                np.column_stack(type_scores)
                .astype(np.float32)
                .take(neighbour_codes, axis=0)
            )
        return scores

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        """Return the most likely labels using the Viterbi algorithm. Ties go to the lower label.

        A long sequence is split into chunks, each of which starts from speculative boundary scores. A chunk is
        recomputed until those match its neighbour's output, so chunking does not change the labels. Best paths converge
        within a few tokens, so two passes are nearly always enough (Maleki, Musuvathi and Mytkowicz, 2014).
        """
        emissions, transitions = self._whole_scores(sequences)
        bounds = np.unique(sequences.bounds)
        long_sequences = np.flatnonzero(np.diff(bounds) > PIECE_TOKENS)
        chunk_bounds = np.unique(
            np.concatenate(
                [
                    bounds,
                    *(
                        np.arange(*bounds[i : i + 2], PIECE_TOKENS)
                        for i in long_sequences
                    ),
                ]
            )
        )
        continuations = np.flatnonzero(~np.isin(chunk_bounds, bounds))
        return _viterbi_backtrack(
            _viterbi_scores(emissions, transitions, chunk_bounds, continuations),
            transitions,
            chunk_bounds,
            continuations,
        )

    def _whole_scores(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Quantise emissions and transitions to fixed point, so that sums are exact for any sequence length.

        A label that trails its token's best by more than two transitions can offset is never chosen. Clipping
        there bounds every score, and the scale is the largest at which a chunk's sum fits in 32 bits.
        """
        transitions = self.transitions - self.transitions.max()
        score_floor = 2 * float(transitions.min()) - 1
        scale = 2**30 // (PIECE_TOKENS + 1) / -score_floor
        emissions = self.emissions(sequences)
        emissions -= reduce(np.maximum, emissions.T)[:, None]
        np.maximum(emissions, score_floor, out=emissions)
        emissions *= scale
        return emissions.astype(np.int32), (transitions * scale).astype(np.int32)

    def _features_of(self, sequences: TokenSequences) -> np.ndarray:
        """Return two parallel rows: token type codes and the ids of their known features."""
        pairs = [
            (type_code, self.features[name])
            for type_code, feature_names in enumerate((*sequences.kinds, EDGE_FEATURES))
            for name in feature_names
            if name in self.features
        ]
        return np.array(pairs).T


def _build_time_steps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the order of the spans by descending length, and the token indices at each time step in that order."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    sorted_starts = starts[order]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return order, [
        sorted_starts[:batch_size] + position
        for position, batch_size in enumerate(batch_sizes.tolist())
    ]


def _viterbi_scores(
    emissions: np.ndarray,
    transitions: np.ndarray,
    chunk_bounds: np.ndarray,
    continuations: np.ndarray,
) -> np.ndarray:
    """Return the score of the best path ending at each token and label, up to an additive constant per chunk."""
    best = np.empty_like(emissions)
    pending = np.arange(len(chunk_bounds) - 1)
    entry_scores = np.tile(transitions[-1], (len(pending), 1))
    while len(pending):
        order, steps = _build_time_steps(
            chunk_bounds[pending], chunk_bounds[pending + 1]
        )
        incoming_scores = entry_scores[pending[order]].T
        for tokens in steps:
            scores = np.ascontiguousarray(
                emissions[tokens].T + incoming_scores[:, : len(tokens)]
            )
            best[tokens] = scores.T
            incoming_scores = (scores[:, None, :] + transitions[:-1, :, None]).max(
                axis=0
            )
        boundary_scores = (
            best[chunk_bounds[continuations] - 1, :, None] + transitions[:-1]
        ).max(axis=1)
        boundary_scores -= boundary_scores.max(axis=1, keepdims=True)
        pending = continuations[
            (entry_scores[continuations] != boundary_scores).any(axis=1)
        ]
        entry_scores[continuations] = boundary_scores
    return best


def _viterbi_backtrack(
    best: np.ndarray,
    transitions: np.ndarray,
    chunk_bounds: np.ndarray,
    continuations: np.ndarray,
) -> np.ndarray:
    labels = np.zeros(len(best), np.int64)
    pending = np.arange(len(chunk_bounds) - 1)
    exit_scores = np.zeros((len(pending), best.shape[1]), np.int32)
    transitions_into = transitions[:-1].T
    while len(pending):
        order, steps = _build_time_steps(
            chunk_bounds[pending], chunk_bounds[pending + 1]
        )
        outgoing_scores = exit_scores[pending[order]]
        for tokens in reversed(steps):
            labels[tokens] = best_labels = (
                best[tokens] + outgoing_scores[: len(tokens)]
            ).argmax(axis=1)
            outgoing_scores[: len(tokens)] = transitions_into[best_labels]
        boundary_scores = transitions_into[labels[chunk_bounds[continuations]]]
        pending = (
            continuations[
                (exit_scores[continuations - 1] != boundary_scores).any(axis=1)
            ]
            - 1
        )
        exit_scores[continuations - 1] = boundary_scores
    return labels


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn``, which returns (loss, gradient), by L-BFGS with backtracking line search."""
    (loss, gradient), history = loss_fn(parameters), deque(maxlen=30)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction -= alphas[-1] * gradient_delta
        if history:
            step, gradient_delta = history[-1]
            direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
        for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - gradient_delta @ direction / (step @ gradient_delta)
            ) * step
        step = direction / max(np.abs(direction).max(), 1)
        while (
            gradient @ step < -1e-4
            and (trial := loss_fn(parameters + step))[0] > loss + 1e-4 * gradient @ step
        ):
            step /= 2
        if gradient @ step >= -1e-4:
            break
        history.append((step, trial[1] - gradient))
        parameters, (loss, gradient) = parameters + step, trial
    return parameters
