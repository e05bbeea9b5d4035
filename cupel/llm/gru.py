"""A bidirectional gated recurrent network (GRU) that predicts class probabilities for each byte.

Both directions are computed together, stacked along an array axis; the second reads the bytes in
reverse. With hidden state ``h`` and byte ``x``, one step is (Cho et al., 2014)::

    reset     = sigmoid(2 * (inputs[0][x] + h @ recurrent[0]))
    update    = sigmoid(2 * (inputs[1][x] + h @ recurrent[1]))
    candidate = tanh(inputs[2][x] + reset * (h @ recurrent[2]))
    h         = h + update * (candidate - h)

The factor of 2 lets a single call to NumPy's vectorized ``tanh`` compute both gates.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NUM_GATES = 3


class ByteGRU(NamedTuple):
    """The network's weights, or their gradients."""

    inputs: np.ndarray  # (gate, direction * 256 + byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> ByteGRU:
    """Initialize a network with small random weights."""
    weights = (
        rng.normal(0, 0.1, (NUM_GATES, 2 * 256, hidden_size)),
        rng.normal(0, 0.5 / hidden_size**0.5, (NUM_GATES, 2, hidden_size, hidden_size)),
        rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size)),
        np.zeros((num_classes, 1)),
    )
    return ByteGRU(*(array.astype(np.float32) for array in weights))


def probabilities(network: ByteGRU, batch: np.ndarray) -> np.ndarray:
    """Return (position, class, sequence) probabilities for a (position, sequence) byte batch."""
    return _classify(network, _states(network, _make_bidirectional_inputs(batch)))


def compute_gradients(
    network: ByteGRU, batch: np.ndarray, labels: np.ndarray
) -> ByteGRU:
    """Backpropagate through time the mean per-byte cross-entropy against each sequence's label."""
    input_ids = _make_bidirectional_inputs(batch)
    cache = []
    states = _states(network, input_ids, cache)
    grad_logits = _classify(network, states)
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    grad_logits /= batch.size
    grad_directional_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
    grad_from_output = grad_directional_logits.swapaxes(2, 3) @ network.output

    grad_inputs = np.empty((len(batch), NUM_GATES, *states.shape[1:]), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    grad_state = np.zeros_like(states[0])
    for step in reversed(range(len(batch))):
        (reset, update, candidate), candidate_projection = cache[step]
        prev_state = states[step]
        grad_gates = grad_inputs[step]
        grad_state += grad_from_output[step]
        grad_gates[2] = grad_state * update * (1 - candidate * candidate)
        grad_gates[1] = (
            grad_state * (candidate - prev_state) * 2 * update * (1 - update)
        )
        grad_gates[0] = grad_gates[2] * candidate_projection * 2 * reset * (1 - reset)
        grad_projections = grad_gates.copy()
        grad_projections[2] *= reset
        grad_recurrent += prev_state.swapaxes(1, 2) @ grad_projections
        grad_state = grad_state * (1 - update) + (
            grad_projections @ recurrent_transposed
        ).sum(0)

    grad_embeddings = np.empty_like(network.inputs)
    for gate, unit in np.ndindex(NUM_GATES, states.shape[-1]):
        sums = np.bincount(
            input_ids.ravel(), grad_inputs[:, gate, ..., unit].ravel(), 2 * 256
        )
        grad_embeddings[gate, :, unit] = sums
    grad_output_weights = (grad_directional_logits @ states[1:]).sum(0)
    return ByteGRU(
        grad_embeddings,
        grad_recurrent,
        grad_output_weights,
        grad_logits.sum((0, 2))[:, None],
    )


def train(
    network: ByteGRU,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.06,
) -> ByteGRU:
    """Train the weights in place with Adam, decaying the learning rate linearly to zero."""
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(network, *next_batch())
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _make_bidirectional_inputs(batch: np.ndarray) -> np.ndarray:
    forward_ids = batch.astype(np.intp, order="C")
    return np.stack([forward_ids, forward_ids[::-1] + 256], axis=1)


def _states(
    network: ByteGRU, input_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial and per-step hidden states, shaped (step, direction, sequence, unit)."""
    shape = (len(input_ids) + 1, *input_ids.shape[1:], network.inputs.shape[-1])
    states = np.empty(shape, network.inputs.dtype)
    states[0] = 0
    for step_ids, prev_state, next_state in zip(input_ids, states, states[1:]):
        gates = network.inputs.take(step_ids, axis=1, mode="wrap")
        projections = prev_state @ network.recurrent
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        sigmoid_gates += projections[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += np.multiply(reset, projections[2], out=projections[0])
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, prev_state, out=next_state)
        next_state *= update
        next_state += prev_state
        if cache is not None:
            cache.append((gates, projections[2]))
    return states


def _classify(network: ByteGRU, states: np.ndarray) -> np.ndarray:
    directional_logits = network.output @ states[1:].swapaxes(2, 3)
    scores = directional_logits[:, 0] + directional_logits[::-1, 1]
    scores += network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
