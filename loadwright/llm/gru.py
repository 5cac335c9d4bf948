"""A bidirectional GRU for per-byte classification.

Input is a matrix of symbols with shape (positions, sequences). A symbol is a byte or PADDING, which
leaves the hidden state unchanged. The cell follows Cho et al. (2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PADDING = 256

# Indices of the reset gate, update gate and candidate state in a cell's weights.
_RESET, _UPDATE, _CANDIDATE = range(3)


@dataclass
class GRUCell:
    """A unidirectional GRU cell.

    Attributes:
        inputs: Input weights with shape (3, symbols, hidden_size).
        recurrent: Recurrent weights with shape (3, hidden_size, hidden_size).
    """

    inputs: np.ndarray
    recurrent: np.ndarray

    @classmethod
    def random(cls, hidden_size: int, rng: np.random.Generator) -> GRUCell:
        inputs = rng.normal(0, 0.5, (3, PADDING + 1, hidden_size)).astype(np.float32)
        inputs[_UPDATE] += np.linspace(-3, 1, hidden_size, dtype=np.float32)
        inputs[_UPDATE, PADDING] = -100
        return cls(
            inputs,
            rng.normal(0, hidden_size**-0.5, (3, hidden_size, hidden_size)).astype(
                np.float32
            ),
        )

    def states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden state after each position.

        If `cache` is given, append the activations that `gradients` needs to it.
        """
        states = np.empty(
            (*symbols.shape, self.recurrent.shape[-1]), self.recurrent.dtype
        )
        state = np.zeros_like(states[0])
        for position, symbol in enumerate(symbols):
            input_proj = self.inputs.take(symbol, axis=1)
            hidden_proj = state @ self.recurrent
            reset, update = _sigmoid(input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE])
            candidate = np.tanh(
                input_proj[_CANDIDATE] + reset * hidden_proj[_CANDIDATE]
            )
            if cache is not None:
                cache.append((state, reset, update, candidate, hidden_proj[_CANDIDATE]))
            state = np.add(state, update * (candidate - state), out=states[position])
        return states

    def gradients(
        self, symbols: np.ndarray, cache: list, d_states: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of `inputs` and `recurrent` by backpropagation through time."""
        d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for position in reversed(range(len(symbols))):
            prev_state, reset, update, candidate, hidden_proj = cache[position]
            d_state = d_state + d_states[position]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[:, position] = d_hidden_proj = np.stack(
                [d_reset, d_update, d_candidate]
            )
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.T @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        flat_indices = (
            np.arange(self.inputs.size).reshape(self.inputs.shape).take(symbols, axis=1)
        )
        d_inputs = np.bincount(
            flat_indices.ravel(), d_input_proj.ravel(), self.inputs.size
        )
        return [
            d_inputs.reshape(self.inputs.shape).astype(self.inputs.dtype),
            d_recurrent,
        ]


@dataclass
class BidirectionalGRU:
    """Forward and backward GRU cells with a softmax output layer over both hidden states.

    `readout` holds the output weights, with shape (2, num_classes, hidden_size).
    """

    forward: GRUCell
    backward: GRUCell
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        readout = rng.normal(0, 0.1, (2, num_classes, hidden_size)).astype(np.float32)
        cells = GRUCell.random(hidden_size, rng), GRUCell.random(hidden_size, rng)
        return cls(*cells, readout, np.zeros((num_classes, 1), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        cells = self.forward, self.backward
        return [
            *(w for c in cells for w in (c.inputs, c.recurrent)),
            self.readout,
            self.bias,
        ]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (classes, positions, sequences), 0 at padding."""
        return self._classify(symbols, list(self._states(symbols, (None, None))))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean per-byte cross-entropy for each array in `weights`.

        Every byte is labelled with its sequence's label.
        """
        caches = [], []
        states = list(self._states(symbols, caches))
        is_byte = symbols != PADDING
        one_hot = (np.arange(len(self.bias))[:, None, None] == labels) & is_byte
        d_logits = (self._classify(symbols, states) - one_hot) / max(
            int(is_byte.sum()), 1
        )
        d_logits = d_logits.reshape(len(self.bias), -1)
        d_forward, d_backward = (d_logits.T @ self.readout).reshape(
            2, *symbols.shape, -1
        )
        return [
            *self.forward.gradients(symbols, caches[0], d_forward),
            *self.backward.gradients(symbols[::-1], caches[1], d_backward[::-1]),
            d_logits @ np.stack(states),
            d_logits.sum(axis=1, keepdims=True),
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Run one Adam step per batch and learning rate, clipping the global gradient norm to 1."""
        first_moments = [np.zeros_like(weight) for weight in self.weights]
        second_moments = [np.zeros_like(weight) for weight in self.weights]
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
            gradients = self.gradients(*batch)
            clip_divisor = max(
                1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
            )
            step_size = float(lr) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / clip_divisor - m)
                v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _states(self, symbols: np.ndarray, caches: tuple) -> Iterator[np.ndarray]:
        """Yield the forward and then the backward hidden states, with one row per symbol."""
        yield self.forward.states(symbols, caches[0]).reshape(symbols.size, -1)
        yield self.backward.states(symbols[::-1], caches[1])[::-1].reshape(
            symbols.size, -1
        )

    def _classify(self, symbols: np.ndarray, states: list[np.ndarray]) -> np.ndarray:
        logits = (
            self.readout[0] @ states[0].T + self.readout[1] @ states[1].T + self.bias
        )
        probs = np.exp(logits - logits.max(axis=0))
        probs *= (symbols != PADDING).ravel() / probs.sum(axis=0)
        return probs.reshape(-1, *symbols.shape)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
