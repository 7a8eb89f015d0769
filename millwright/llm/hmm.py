"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989), vectorized over many sequences.

Long sequences are split into segments that are processed in batches. Each segment is first reduced to a transfer
matrix, which propagates the forward and backward vectors across segment boundaries. Splitting does not change results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from millwright.llm.arrays import counts_to_offsets, expand_counts
from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Pseudocount added to every start and transition count to avoid zero probabilities.
TRANSITION_PRIOR = 0.01

SEGMENT_LENGTH = 512

# Batch size in symbols. The recursions hold one state vector in memory per symbol.
SYMBOLS_AT_ONCE = 2**18

# The priors keep each step's factor above 1e-35, so this many steps can run without rescaling and not underflow.
_UNSCALED_STEPS = 8


@dataclass(frozen=True)
class PackedSegments:
    """A batch of segments sorted by descending length, with their ``symbols`` packed in time-major order."""

    stretches: np.ndarray
    symbols: np.ndarray
    steps: np.ndarray
    lane: np.ndarray

    @classmethod
    def in_groups(
        cls, symbols: np.ndarray, cuts: np.ndarray, segment_ids: np.ndarray
    ) -> Iterator[PackedSegments]:
        """Yield the given segments, grouped by similar length, in batches of about ``SYMBOLS_AT_ONCE`` symbols."""
        lengths = np.diff(cuts)
        sorted_ids = segment_ids[np.argsort(-lengths[segment_ids], kind="stable")]
        batch_starts = np.flatnonzero(
            np.diff(
                counts_to_offsets(lengths[sorted_ids])[:-1] // SYMBOLS_AT_ONCE,
                prepend=-1,
            )
        )
        for batch in np.split(sorted_ids, batch_starts)[1:]:
            active_counts = len(batch) - np.cumsum(np.bincount(lengths[batch]))[:-1]
            step, lane = expand_counts(active_counts)
            yield cls(
                batch,
                symbols[cuts[batch][lane] + step].astype(np.intp),
                counts_to_offsets(active_counts),
                lane,
            )


def split_segments(
    bounds: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into segments of at most ``max_length``. Return the segment offsets and their sequence ids."""
    sequence_ids, positions = expand_counts(-(-np.diff(bounds) // max_length))
    return (
        np.append(bounds[sequence_ids] + positions * max_length, bounds[-1]),
        sequence_ids,
    )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM where ``transitions[i, j]`` is P(state j | state i) and ``emissions[w, i]`` is P(symbol w | state i).

    Counts are stored in one matrix with a column per state: a row of start counts, a row of transition counts per
    source state, and a row of emission counts per symbol. Counts are additive across sequences.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        state_totals: np.ndarray | None = None,
        num_symbols: int | None = None,
    ) -> HiddenMarkovModel:
        """Run the M-step. Each symbol gets a pseudocount of one, split across states in proportion to their usage.

        ``counts`` may cover a subset of symbols if ``num_symbols`` and ``state_totals`` are given for the full set.
        """
        transitions, emission_counts = np.split(counts, [counts.shape[1] + 1])
        transitions = (transitions + TRANSITION_PRIOR) / (
            transitions + TRANSITION_PRIOR
        ).sum(axis=1, keepdims=True)
        state_totals = (
            emission_counts.sum(axis=0) if state_totals is None else state_totals
        )
        prior = (state_totals + 1) / (state_totals + 1).sum()
        emissions = emission_counts + prior
        emissions /= state_totals + prior * (num_symbols or len(emission_counts))
        return cls(transitions[0], transitions[1:], emissions)

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
    ) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, summed over all state paths. Sequences must be non-empty."""
        cuts, sequence_ids = split_segments(bounds, segment_length)
        (start_probs, _), log_probs = self._across_cuts(
            symbols, cuts, sequence_ids
        ), np.empty(len(sequence_ids))
        for batch in PackedSegments.in_groups(
            symbols, cuts, np.arange(len(sequence_ids))
        ):
            scales = np.concatenate(
                [
                    scale
                    for _, _, scale in self._forward(
                        batch, start_probs[batch.stretches]
                    )
                ]
            )
            log_probs[batch.stretches] = np.bincount(batch.lane, np.log10(scales))
        return np.bincount(sequence_ids, log_probs, len(bounds) - 1)

    def expected_counts(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
    ) -> tuple[np.ndarray, float]:
        """Run the E-step. Return the expected start, transition and emission counts, and the log10 likelihood."""
        cuts, sequence_ids = split_segments(bounds, segment_length)
        start_probs, suffix_probs = self._across_cuts(symbols, cuts, sequence_ids)
        is_first = np.diff(sequence_ids, prepend=-1) > 0
        has_next = np.diff(sequence_ids, append=-1) == 0
        num_states, log_likelihood = len(self.start), 0.0
        counts = np.zeros((1 + num_states + len(self.emissions), num_states), order="F")
        for batch in PackedSegments.in_groups(
            symbols, cuts, np.arange(len(sequence_ids))
        ):
            segment_ids = batch.stretches
            posteriors, transition_counts, scales = self._posteriors(
                batch,
                start_probs[segment_ids],
                suffix_probs[segment_ids],
                has_next[segment_ids],
            )
            counts[0] += posteriors[:, : len(segment_ids)] @ is_first[segment_ids]
            counts[1 : 1 + num_states] += transition_counts
            for state, posterior in enumerate(posteriors):
                counts[1 + num_states :, state] += np.bincount(
                    batch.symbols, posterior, len(self.emissions)
                )
            log_likelihood += np.log10(scales).sum()
        return counts, float(log_likelihood)

    def _posteriors(
        self,
        batch: PackedSegments,
        start_probs: np.ndarray,
        suffix_probs: np.ndarray,
        has_next: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the state posteriors, expected transition counts (including across segments) and scaling factors."""
        num_states = len(self.start)
        forward_steps = list(self._forward(batch, start_probs))
        posteriors = np.empty((num_states, len(batch.symbols)))
        transition_counts = np.zeros((num_states, num_states))
        weighted_backward = np.zeros((0, num_states))
        for step, forward, scale in reversed(forward_steps):
            transition_counts += forward[: len(weighted_backward)].T @ weighted_backward
            if len(weighted_backward) < len(forward):
                ending = slice(len(weighted_backward), len(forward))
                normalizer = (
                    forward[ending] @ self.transitions * suffix_probs[ending]
                ).sum(axis=1, keepdims=True)
                transition_counts += forward[ending].T @ (
                    suffix_probs[ending] / normalizer * has_next[ending, None]
                )
                weighted_backward = np.vstack(
                    [weighted_backward, suffix_probs[ending] / normalizer]
                )
            backward = weighted_backward @ self.transitions.T
            posteriors[:, step] = (forward * backward).T
            weighted_backward = (
                self.emissions.take(batch.symbols[step], axis=0)
                * backward
                / scale[:, None]
            )
        return (
            posteriors,
            transition_counts * self.transitions,
            np.concatenate([scale for _, _, scale in forward_steps]),
        )

    def _forward(
        self, batch: PackedSegments, state_priors: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, normalized forward probabilities and scale, P(symbol | previous symbols)."""
        ones = np.ones(len(self.start))
        for start, end in pairwise(batch.steps.tolist()):
            forward = self.emissions.take(batch.symbols[start:end], axis=0)
            forward *= state_priors[: end - start]
            scale = forward.dot(ones)
            forward /= scale[:, None]
            yield slice(start, end), forward, scale
            state_priors = forward.dot(self.transitions)

    def _across_cuts(
        self, symbols: np.ndarray, cuts: np.ndarray, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(first state | previous symbols) and, up to scale, P(later symbols | next state) for each segment."""
        start_probs = np.tile(self.start, (len(sequence_ids), 1))
        suffix_probs = np.ones((len(sequence_ids), len(self.start)))
        non_final_ids = np.flatnonzero(np.diff(sequence_ids) == 0)
        transfers = {}
        for batch in PackedSegments.in_groups(
            symbols, cuts, np.union1d(non_final_ids, non_final_ids + 1)
        ):
            transfers.update(zip(batch.stretches.tolist(), self._transfers(batch)))
        for i in non_final_ids.tolist():
            propagated = start_probs[i] @ transfers[i]
            start_probs[i + 1] = propagated / propagated.sum()
        for i in reversed(non_final_ids.tolist()):
            propagated = transfers[i + 1] @ suffix_probs[i + 1]
            suffix_probs[i] = propagated / propagated.sum()
        return start_probs, suffix_probs

    def _transfers(self, batch: PackedSegments) -> np.ndarray:
        """Return each segment's transfer matrix: P(segment symbols, next state | first state), up to scale."""
        num_states = len(self.start)
        products = np.tile(np.eye(num_states), (len(batch.stretches), 1, 1))
        for step, (start, end) in enumerate(pairwise(batch.steps.tolist())):
            active = products[: end - start]
            weighted = (
                active
                * self.emissions.take(batch.symbols[start:end], axis=0)[:, None, :]
            )
            np.dot(
                weighted.reshape(-1, num_states),
                self.transitions,
                out=active.reshape(-1, num_states),
            )
            if step % _UNSCALED_STEPS == 0:
                active /= active.sum(axis=(1, 2), keepdims=True)
        return products
