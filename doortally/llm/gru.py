"""A bidirectional GRU that predicts class probabilities for every byte in a window."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Token used to right-pad windows. Its input weights stay zero, so the reverse direction
# reaches the last non-padding byte with its initial hidden state unchanged.
PAD = 256

_LEARNING_RATE = 0.03
_ADAM_DECAYS = (0.9, 0.99)


class StepState(NamedTuple):
    """Activations of both directions at one time step. Array axes are direction, (gate,) window and unit."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights, with the axes noted on each field. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class

    @classmethod
    def untrained(
        cls,
        classes: int,
        units: int,
        random: np.random.Generator,
        dtype: type = np.float32,
    ) -> "Network":
        input_weights = random.normal(0, 0.1, (2, 3, PAD + 1, units))
        # Bias the update gates so that the units start with a range of short to long memory timescales.
        input_weights[:, 0] += np.linspace(-1, 3, units)
        input_weights[:, :, PAD] = 0
        recurrent_weights = random.normal(0, units**-0.5, (2, 3, units, units))
        weights = (
            input_weights,
            recurrent_weights,
            random.normal(0, units**-0.5, (2, classes, units)),
            np.zeros(classes),
        )
        return cls(*(array.astype(dtype) for array in weights))

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return (class, time, window) probabilities for (time, window) tokens. Padding positions are zero."""
        return self._classify(
            np.stack([step.state for step in self._run(tokens)], axis=1)
        ) * (tokens != PAD)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy over non-padding bytes by backpropagation through time."""
        gates, recurrent_candidate, candidate, states = (
            np.stack(part, axis=1) for part in zip(*self._run(tokens), strict=True)
        )
        prev_states = np.concatenate(
            [np.zeros_like(states[:, :1]), states[:, :-1]], axis=1
        )
        update, reset = gates[:, :, 0], gates[:, :, 1]

        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= (tokens != PAD) / max(np.count_nonzero(tokens != PAD), 1)
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_states = (d_logits_by_direction.swapaxes(1, 2) @ self.output).reshape(
            states.shape
        )

        # Local derivatives of each new hidden state with respect to the three gate pre-activations and their recurrent terms.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_states - candidate) * update * (1 - update)
        d_input = np.stack(
            [
                d_update,
                d_candidate * recurrent_candidate * reset * (1 - reset),
                d_candidate,
            ],
            axis=1,
        )
        d_recurrent = d_input.copy()
        d_recurrent[:, 2] *= reset

        d_hidden = np.zeros_like(states[:, 0])
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for t in reversed(range(len(tokens))):
            d_hidden += d_states[:, t]
            d_input[:, :, t] *= d_hidden[:, None]
            d_recurrent[:, :, t] *= d_hidden[:, None]
            d_hidden = d_hidden * update[:, t] + (
                d_recurrent[:, :, t] @ recurrent_transposed
            ).sum(axis=1)

        units = states.shape[-1]
        return Network(
            self._by_symbol(tokens, d_input),
            prev_states.reshape(2, 1, -1, units).swapaxes(2, 3)
            @ d_recurrent.reshape(2, 3, -1, units),
            d_logits_by_direction @ states.reshape(2, -1, units),
            d_logits.sum(axis=(1, 2)),
        )

    def _run(self, tokens: np.ndarray) -> Iterator[StepState]:
        """Run the forward pass in both directions at once, yielding the activations at each time step."""
        state = np.zeros((2, tokens.shape[1], self.output.shape[-1]), self.output.dtype)
        embeddings = np.empty((2, 3, *state.shape[1:]), state.dtype)
        for forward_tokens, backward_tokens in zip(tokens, tokens[::-1], strict=True):
            self.inputs[0].take(forward_tokens, axis=1, out=embeddings[0], mode="clip")
            self.inputs[1].take(backward_tokens, axis=1, out=embeddings[1], mode="clip")
            recurrent = state[:, None] @ self.recurrent
            gates = _sigmoid(embeddings[:, :2] + recurrent[:, :2])
            candidate = np.tanh(embeddings[:, 2] + gates[:, 1] * recurrent[:, 2])
            state = candidate + gates[:, 0] * (state - candidate)
            yield StepState(gates, recurrent[:, 2], candidate, state)

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, batch_size, units = states.shape
        forward, backward = (
            self.output @ states.reshape(2, -1, units).swapaxes(1, 2)
        ).reshape(2, -1, seq_len, batch_size)
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def _by_symbol(self, tokens: np.ndarray, d_input: np.ndarray) -> np.ndarray:
        """Sum the input gradients over all occurrences of each token."""
        units = d_input.shape[-1]
        row_indices = (
            np.arange(6).reshape(2, 3, 1, 1) * (PAD + 1)
            + np.stack([tokens, tokens[::-1]])[:, None]
        )
        sums = np.bincount(
            (row_indices[..., None] * units + np.arange(units)).ravel(),
            d_input.ravel(),
            self.inputs.size,
        )
        sums = sums.reshape(self.inputs.shape).astype(d_input.dtype)
        sums[:, :, PAD] = 0
        return sums


def train(
    network: Network, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
) -> Network:
    """Train using Adam with gradient clipping and learning rate decay. Each batch holds tokens and one label per window."""
    network = Network(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (tokens, labels) in zip(range(1, steps + 1), batches, strict=False):
        gradients = network.gradients(tokens, labels)
        clip_scale = 1 / max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients)), 1
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
        learning_rate *= (1 - _ADAM_DECAYS[1] ** step) ** 0.5 / (
            1 - _ADAM_DECAYS[0] ** step
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _ADAM_DECAYS[0]) * (
                gradient * clip_scale - first_moment
            )
            second_moment += (1 - _ADAM_DECAYS[1]) * (
                (gradient * clip_scale) ** 2 - second_moment
            )
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
