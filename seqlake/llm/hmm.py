"""The scaled forward-backward algorithm for hidden Markov models, for use inside tasks.

This follows Rabiner, "A Tutorial on Hidden Markov Models" (1989). Sequences of similar length are
batched with one lane per sequence, so each step takes two array operations regardless of batch
size. Shorter sequences are padded with a symbol that every state emits with probability 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from seqlake.llm.arrays import lengths_to_offsets

_CHUNK_STEPS = 64
_LANES = 512
# This many consecutive symbols cannot underflow a double if each has a probability above 1e-36.
_STEPS_PER_SCALING = 8


@dataclass(frozen=True)
class Hmm:
    """A hidden Markov model with per-state `start`, `transition` and `emission` probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> "Hmm":
        """Initialize with strong self-transitions and randomly perturbed unigram emissions."""
        noise = np.random.default_rng(seed).gamma(
            1.0, size=(n_states, len(frequencies))
        )
        transition = np.ones((n_states, n_states)) + 8 * n_states * np.eye(n_states)
        return cls(
            *map(_normalize, (np.ones(n_states), transition, frequencies * noise))
        )

    @classmethod
    def estimate(cls, counts: np.ndarray, frequencies: np.ndarray) -> "Hmm":
        """Estimate a model from summed `expected_counts`, smoothed to avoid zero probabilities."""
        start, transition, emission = np.split(counts, [1, 1 + len(counts)], axis=1)
        prior = frequencies * len(frequencies) / 10
        return cls(
            *map(_normalize, (start[:, 0] + 0.1, transition + 0.1, emission + prior))
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        result = np.zeros(len(lengths))
        trellis = _Trellis(self, symbols, lengths)
        for lanes in _batch_by_length(lengths):
            for chunk, scales in trellis.stretches(lanes):
                result[chunk.lanes] += np.log10(scales).sum(axis=0)
        return result

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, concatenated per state.

        The counts are exact over whole sequences. To bound memory, the forward pass checkpoints
        only the last values of each chunk of `_CHUNK_STEPS` steps. The backward pass recomputes
        each chunk from its checkpoint and propagates the backward values to the previous chunk.
        """
        (n_states, n_symbols), trellis = self.emission.shape, _Trellis(
            self, symbols, lengths
        )
        start = np.zeros(n_states)
        transition_weights = np.zeros((n_states, n_states))
        emission = np.zeros((n_states, n_symbols + 1))
        for lanes in _batch_by_length(lengths):
            beta = np.ones((len(lanes), n_states))
            for chunk in reversed([chunk for chunk, _ in trellis.stretches(lanes)]):
                observations = trellis.tile(chunk)
                gamma, chunk_weights = trellis.smooth(
                    chunk, observations, beta[: len(chunk.lanes)]
                )
                transition_weights += chunk_weights
                for state in range(n_states):
                    np.add.at(emission[state], observations.ravel(), gamma[:, state])
            start += gamma[: len(chunk.lanes)].sum(axis=0)
        return np.hstack(
            [
                start[:, None],
                transition_weights * self.transition,
                emission[:, :n_symbols],
            ]
        )


class _TrellisChunk(NamedTuple):
    """The `lanes` with more than `done` symbols, and their forward values `before` this chunk."""

    lanes: np.ndarray
    done: int
    before: np.ndarray


class _Trellis:
    """Forward-backward recursions over a batch of sequences. Array axes are (step, lane, state)."""

    def __init__(self, model: Hmm, symbols: np.ndarray, lengths: np.ndarray):
        self.model = model
        self.symbols = symbols
        self.lengths = lengths
        self.starts = lengths_to_offsets(lengths)
        self.filler = model.emission.shape[1]
        self.by_symbol = np.ones((self.filler + 1, len(model.start)))
        self.by_symbol[: self.filler] = model.emission.T

    def stretches(
        self, lanes: np.ndarray
    ) -> Iterator[tuple[_TrellisChunk, np.ndarray]]:
        """Run the forward pass, yielding chunks and their scales. `lanes` must be longest first."""
        prev_alpha = np.zeros((len(lanes), len(self.model.start)))
        for offset in range(0, self.lengths[lanes[0]], _CHUNK_STEPS):
            lanes = lanes[self.lengths[lanes] > offset]
            chunk = _TrellisChunk(lanes, offset, prev_alpha[: len(lanes)].copy())
            alpha, _, scales = self._forward(chunk, self._likelihoods(self.tile(chunk)))
            prev_alpha = alpha[-1]
            yield chunk, scales

    def tile(self, chunk: _TrellisChunk) -> np.ndarray:
        """Return a chunk's symbols, padded so that the chunk ends on a scaling step."""
        n_remaining = self.lengths[chunk.lanes] - chunk.done
        steps = np.arange(
            min(_CHUNK_STEPS, n_remaining[0] + -n_remaining[0] % _STEPS_PER_SCALING)
        )[:, None]
        positions = self.starts[chunk.lanes] + chunk.done + steps
        return np.where(
            steps < n_remaining,
            self.symbols.take(positions, mode="clip"),
            np.intp(self.filler),
        )

    def smooth(
        self, chunk: _TrellisChunk, observations: np.ndarray, beta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state posteriors of the flattened `observations`, and the transition weights.

        A transition's weight is its expected count divided by its probability. `beta` is updated in
        place, from the backward values of the last step to those of the step before the chunk.
        """
        messages, transition_t = (
            self._likelihoods(observations),
            self.model.transition.T.copy(),
        )
        alpha, priors, scales = self._forward(chunk, messages)
        messages[_STEPS_PER_SCALING - 1 :: _STEPS_PER_SCALING] /= scales[:, :, None]
        for likelihood in messages[::-1]:
            np.dot(
                np.multiply(likelihood, beta, out=likelihood), transition_t, out=beta
            )
        alpha, priors, messages = (
            a.reshape(observations.size, -1)
            for a in (alpha[:-1], priors[:-1], messages)
        )
        messages[np.flatnonzero(observations == self.filler)] = 0
        return np.multiply(priors, messages, out=priors), alpha.T @ messages

    def _likelihoods(self, observations: np.ndarray) -> np.ndarray:
        return self.by_symbol.take(observations, axis=0)

    def _forward(
        self, chunk: _TrellisChunk, likelihoods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute forward values, next-step priors and scales, starting from `chunk.before`."""
        start = self.model.start
        transition = self.model.transition
        ones = self.by_symbol[-1]
        alpha, priors = np.empty((2, len(likelihoods) + 1, *chunk.before.shape))
        alpha[0], priors[0] = chunk.before, (
            chunk.before @ transition if chunk.done else start
        )
        scales, prior = [], priors[0]
        for step, likelihood in enumerate(likelihoods, 1):
            joint = np.multiply(prior, likelihood, out=alpha[step])
            if step % _STEPS_PER_SCALING == 0:
                scales.append(joint @ ones)
                joint /= scales[-1][:, None]
            prior = np.dot(joint, transition, out=priors[step])
        return alpha, priors, np.array(scales)


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    return (
        longest_first[start : start + _LANES]
        for start in range(0, len(longest_first), _LANES)
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
