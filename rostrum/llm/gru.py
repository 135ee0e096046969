"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Each column of the symbol matrix is one sequence, so each time step advances the whole batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Pads a sequence after its last byte. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class BidirectionalGRU:
    """Weights of a bidirectional GRU. Gates are ordered reset, update, candidate."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def random(cls, n_labels: int, n_units: int, rng: np.random.Generator) -> Self:
        """Create a network with randomly initialized weights."""
        shapes = [
            (2, 3, PAD + 1, n_units),
            (2, 3, n_units, n_units),
            (2, n_labels, n_units),
            (n_labels, 1),
        ]
        network = cls(
            *(
                rng.normal(0, 0.5 * n_units**-0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        network.inputs[:, 1, PAD] = 1000
        return network

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """The input, recurrent and output weights, and the bias."""
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by position, label and sequence. Padded positions are all zero."""
        states = [
            (state for _, _, state in self._steps(direction, symbols[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._read_out(symbols, states)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean per-byte cross-entropy, using each sequence's label for all its bytes."""
        activations = [
            [
                np.stack(part)
                for part in zip(*self._steps(direction, symbols[order]), strict=True)
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits = self._read_out(symbols, [states for _, _, states in activations])
        grad_logits[:, labels, np.arange(len(labels))] -= symbols != PAD
        grad_logits /= np.count_nonzero(symbols != PAD)
        grads = [
            self._unroll(
                direction, symbols[order], grad_logits[order], activations[direction]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return type(self)(
            *(np.stack(part) for part in zip(*grads, strict=True)),
            grad_logits.sum(axis=(0, 2))[:, None]
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step with gradient clipping per learning rate and batch of ``(symbols, labels)``."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(
            zip(learning_rates, batches, strict=False), 1
        ):
            gradients = self.gradients(*batch).weights
            norm = max(
                1.0, float(sum(np.sum(gradient**2) for gradient in gradients)) ** 0.5
            )
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient / norm - m)
                v += 0.01 * ((gradient / norm) ** 2 - v)
                weight -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _steps(
        self, direction: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the gate activations, the candidate's recurrent projection and the new hidden state at each step."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for row in symbols:
            gates = inputs.take(row, axis=1)
            hidden_proj = state @ recurrent
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            reset, update, candidate = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= update
            state += candidate
            yield gates, hidden_proj[2], state

    def _read_out(
        self, symbols: np.ndarray, states: list[Iterable[np.ndarray]]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            for score, state in zip(scores[order], states[direction], strict=True):
                score += self.outputs[direction] @ state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (symbols != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _unroll(
        self,
        direction: int,
        symbols: np.ndarray,
        grad_logits: np.ndarray,
        activations: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time and return one direction's input, recurrent and output weight gradients."""
        gates, hidden_proj, states = activations
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        reset, update, candidate = gates.swapaxes(0, 1)
        d_candidate = (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])

        grad_states = grad_logits.swapaxes(1, 2) @ self.outputs[direction]
        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2).copy()
        for t in range(len(symbols) - 1, 0, -1):
            grad_states[t - 1] += grad_states[t] * update[t] + (
                (grad_states[t] * d_hidden_proj[:, t]) @ recurrent_transposed
            ).sum(axis=0)

        n_units = states.shape[-1]
        one_hot = (np.arange(PAD + 1)[:, None] == symbols.ravel()).astype(states.dtype)
        return (
            one_hot
            @ (grad_states * np.stack([d_reset, d_update, d_candidate])).reshape(
                3, -1, n_units
            ),
            prev_states.reshape(-1, n_units).T
            @ (grad_states * d_hidden_proj).reshape(3, -1, n_units),
            (grad_logits @ states).sum(axis=0),
        )
