"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

Both directions run as one batch. Hidden states have shape (direction, sequence, unit), and the
weights have a leading axis for the update gate, the reset gate and the candidate state.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

N_BYTES = 256

# This byte never occurs in UTF-8. It zeroes the update gate, leaving the hidden state unchanged.
PADDING = b"\xff"

# Adam decay rates (Kingma and Ba, 2015) and the gradient clipping threshold.
MOMENTUM_DECAY, VARIANCE_DECAY = 0.9, 0.99
MAX_GRADIENT_NORM = 1.0


class StepCache(NamedTuple):
    """Activations of one time step, cached for the backward pass."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """Weights of a GRU whose input is an array of equal-length byte sequences."""

    # Shape (gate, direction * byte, unit). The gate biases are folded into every byte's row.
    inputs: np.ndarray
    # Shape (gate, direction, unit, unit).
    recurrent: np.ndarray
    # Shape (direction, label, unit).
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_labels: int, n_units: int, rng: np.random.Generator) -> "ByteGru":
        """Create a randomly initialized network."""
        shapes = [
            (3, 2 * N_BYTES, n_units),
            (3, 2, n_units, n_units),
            (2, n_labels, n_units),
        ]
        weights = [rng.normal(0, 0.5 / n_units**0.5, shape) for shape in shapes]
        weights[0][0, ord(PADDING) :: N_BYTES] = -1e4
        return cls(
            *(array.astype(np.float32) for array in (*weights, np.zeros((n_labels, 1))))
        )

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, sequence)."""
        return self._label(
            np.stack([step.state for step in self._run(_input_indices(sequences))])
        )

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-position cross-entropy by backpropagation through time.

        Each sequence's label is the target at all of its positions.
        """
        input_ids = _input_indices(sequences)
        steps = list(self._run(input_ids))
        states = np.stack([step.state for step in steps])
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._label(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits /= sequences.size
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_directional_logits.mT @ self.output

        d_input_proj, d_hidden_proj = np.empty(
            (2, len(steps), 3, *states.shape[1:]), states.dtype
        )
        d_state = np.zeros_like(states[0])
        for t, ((update, reset), hidden_proj, candidate, _) in reversed(
            list(enumerate(steps))
        ):
            d_state += d_outputs[t]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_states[t]) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[t] = d_update, d_reset, d_candidate
            d_hidden_proj[t] = d_update, d_reset, d_candidate * reset
            d_state = d_state * (1 - update) + (
                d_hidden_proj[t] @ self.recurrent.mT
            ).sum(axis=0)

        row_indices = input_ids[:, None] + 2 * N_BYTES * np.arange(3)[:, None, None]
        flat_indices = row_indices[..., None] * states.shape[-1] + np.arange(
            states.shape[-1]
        )
        d_input_weights = np.bincount(
            flat_indices.ravel(), d_input_proj.ravel(), self.inputs.size
        )
        return ByteGru(
            d_input_weights.reshape(self.inputs.shape).astype(states.dtype),
            (prev_states[:, None].mT @ d_hidden_proj).sum(axis=0),
            (d_directional_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(self, input_ids: np.ndarray) -> Iterator[StepCache]:
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid via tanh, which is faster and cannot overflow.
            gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            state = state + gates[0] * (candidate - state)
            yield StepCache(gates, hidden_proj[2], candidate, state)

    def _label(self, states: np.ndarray) -> np.ndarray:
        directional_logits = self.output @ states.mT
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: ByteGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> ByteGru:
    """Train a copy of the network for ``n_steps`` of Adam with linear learning rate decay to zero."""
    trained = ByteGru(*map(np.copy, network))
    momenta, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (sequences, labels) in zip(range(1, n_steps + 1), batches):
        gradients = trained.gradients(sequences, labels)
        norm = sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        bias_correction = (1 - VARIANCE_DECAY**step) ** 0.5 / (1 - MOMENTUM_DECAY**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / n_steps)
        for weights, gradient, momentum, variance in zip(
            trained, gradients, momenta, variances
        ):
            gradient /= max(norm / MAX_GRADIENT_NORM, 1)
            momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - VARIANCE_DECAY) * (gradient**2 - variance)
            weights -= step_size * momentum / (np.sqrt(variance) + 1e-8)
    return trained


def _input_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs`` with shape (time, direction, sequence)."""
    time_major = sequences.T.astype(np.intp)
    return np.stack([time_major, time_major[::-1] + N_BYTES], axis=1).copy()
