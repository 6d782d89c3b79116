"""Forward-backward algorithm for a hidden Markov model, vectorized over many concatenated texts.

Only state 0 emits the end-of-text symbol 0, and it emits nothing else. The state after each text is therefore known,
its outgoing transitions are the initial probabilities, and concatenated texts can be treated as a single sequence.

The recursions are sequential, but NumPy is only fast on wide arrays, so the sequence is split into segments that
are processed in parallel. This is not an approximation: each segment's transfer matrix is computed first, and
chaining these matrices gives the exact initial forward and backward vectors for every segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

END_SYMBOL = 0

_SEGMENT_LENGTH = 256
_SEGMENT_BATCH_SIZE = 512
# Few enough steps between rescalings that a double cannot underflow, even at the smallest smoothed probabilities.
_RESCALE_INTERVAL = 8


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters ``transitions[from, to]`` and ``emissions[symbol, state]``, as probabilities or expected counts."""

    transitions: np.ndarray
    emissions: np.ndarray

    def normalized(self, smoothing: float) -> HiddenMarkovModel:
        """Convert counts to probabilities, adding ``smoothing`` to the count of every possible event."""
        transitions = self.transitions + smoothing
        emissions = self.emissions + smoothing
        (
            emissions[END_SYMBOL],
            emissions[:, END_SYMBOL],
            emissions[END_SYMBOL, END_SYMBOL],
        ) = (0, 0, 1)
        return HiddenMarkovModel(
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )

    def log10_chances(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability given the preceding symbols. These sum to a text's log-likelihood."""
        segments = _split_into_segments(symbols)
        initial_alphas = _propagate_vector(self._transfers(segments), self._at_end())
        probs = [
            self._forward(segments[batch].T, initial_alphas[batch])[1].T
            for batch in _iter_batch_slices(segments)
        ]
        return np.log10(np.concatenate(probs).ravel()[: len(symbols)])

    def add_expected_counts(
        self, symbols: np.ndarray, counts: HiddenMarkovModel
    ) -> float:
        """Run the Baum-Welch E-step on complete texts, updating ``counts`` in place. Return their log10 likelihood."""
        segments = _split_into_segments(symbols)
        log_likelihood = 0.0
        transfer_matrices = self._transfers(segments)
        initial_alphas = _propagate_vector(transfer_matrices, self._at_end())
        final_betas = _propagate_vector(
            transfer_matrices[::-1].transpose(0, 2, 1), self._at_end()
        )[::-1]
        for batch in _iter_batch_slices(segments):
            observations = np.ascontiguousarray(segments[batch].T)
            state_probs, scales = self._forward(observations, initial_alphas[batch])
            beta = (
                final_betas[batch]
                / np.einsum("ij,ij->i", final_betas[batch], state_probs[-1])[:, None]
            )
            transition_weights = np.zeros_like(self.transitions)
            for step in reversed(range(len(observations))):
                state_probs[step + 1] *= beta
                beta *= self.emissions.take(observations[step], axis=0)
                beta /= scales[step, :, None]
                transition_weights += state_probs[step].T @ beta
                beta = beta @ self.transitions.T
            counts.transitions[:] += transition_weights * self.transitions
            for state, posteriors in enumerate(
                state_probs[1:].reshape(observations.size, -1).T
            ):
                counts.emissions[:, state] += np.bincount(
                    observations.ravel(), posteriors, len(self.emissions)
                )
            log_likelihood += np.log10(scales).sum()
        # Remove the contribution of the empty texts that pad the last segment.
        n_padding = segments.size - len(symbols)
        counts.transitions[END_SYMBOL, END_SYMBOL] -= n_padding
        counts.emissions[END_SYMBOL, END_SYMBOL] -= n_padding
        return log_likelihood - n_padding * np.log10(
            self.transitions[END_SYMBOL, END_SYMBOL]
        )

    def _at_end(self) -> np.ndarray:
        return np.eye(len(self.transitions))[END_SYMBOL]

    def _forward(
        self, observations: np.ndarray, initial_alphas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass. Return the state distributions before and after each step, and the scale factors."""
        alphas = np.empty((len(observations) + 1, *initial_alphas.shape))
        scales = np.empty(observations.shape)
        alphas[0], ones = initial_alphas, np.ones(len(self.transitions))
        for step, symbols in enumerate(observations):
            alpha = np.matmul(alphas[step], self.transitions, out=alphas[step + 1])
            alpha *= self.emissions.take(symbols, axis=0)
            alpha /= np.matmul(alpha, ones, out=scales[step])[:, None]
        return alphas, scales

    def _transfers(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment's transfer matrix: P(symbols, final state | preceding state), up to a scale factor."""
        n_states = len(self.transitions)
        transfer_matrices = []
        for batch in _iter_batch_slices(segments):
            product = np.repeat(np.eye(n_states)[:, None], len(segments[batch]), axis=1)
            buffer = np.empty_like(product)
            for step, symbols in enumerate(segments[batch].T, start=1):
                np.matmul(
                    product.reshape(-1, n_states),
                    self.transitions,
                    out=buffer.reshape(-1, n_states),
                )
                product, buffer = buffer, product
                product *= self.emissions.take(symbols, axis=0)
                if step % _RESCALE_INTERVAL == 0:
                    product *= np.repeat(
                        1 / product.sum(axis=0).sum(axis=1, keepdims=True),
                        n_states,
                        axis=1,
                    )
            transfer_matrices.append(product.transpose(1, 0, 2))
        return np.concatenate(transfer_matrices)


def _split_into_segments(symbols: np.ndarray) -> np.ndarray:
    padded = np.pad(
        symbols.astype(np.intp),
        (0, -len(symbols) % _SEGMENT_LENGTH),
        constant_values=END_SYMBOL,
    )
    return padded.reshape(-1, _SEGMENT_LENGTH)


def _iter_batch_slices(segments: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _SEGMENT_BATCH_SIZE)
        for start in range(0, len(segments), _SEGMENT_BATCH_SIZE)
    )


def _propagate_vector(matrices: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply the vector by each matrix in turn and return its value before each step, normalized to sum to one."""
    input_vectors = np.empty(matrices.shape[:2])
    for i, matrix in enumerate(matrices):
        input_vectors[i] = vector
        vector = vector @ matrix
        vector /= vector.sum()
    return input_vectors
