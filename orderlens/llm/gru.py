"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling.

Sequences are the columns of an array of byte values, padded with ``PADDING``. The two directions
are stacked in one array, so each time step computes both. Gates are ordered update, reset,
candidate, and the reset gate is applied after the recurrent product (Cho et al., 2014).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = PADDING + 1


class Weights(NamedTuple):
    """The network's parameters or their gradients."""

    inputs: np.ndarray  # (gates, directions * vocab_size, hidden_size)
    recurrent: np.ndarray  # (gates, directions, hidden_size, hidden_size)
    outputs: np.ndarray  # (directions, n_labels, hidden_size)
    bias: np.ndarray  # (n_labels,)


def init_weights(hidden_size: int, n_labels: int, rng: np.random.Generator) -> Weights:
    """Initialise the network with small random weights and zero bias."""
    inputs = rng.normal(0, 0.3, (3, 2, _VOCAB_SIZE, hidden_size))
    # Saturate the update gate on padding, so it leaves the state unchanged and gets no gradient.
    inputs[0, :, PADDING] = 1000
    params = (
        inputs.reshape(3, -1, hidden_size),
        rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
        rng.normal(0, hidden_size**-0.5, (2, n_labels, hidden_size)),
        np.zeros(n_labels),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def label_probabilities(weights: Weights, sequences: np.ndarray) -> np.ndarray:
    """Return label probabilities with axes (label, position, sequence)."""
    return _softmax(weights, _forward_pass(weights, _bidirectional_indices(sequences)))


def loss_and_gradient(
    weights: Weights, sequences: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean per-byte cross-entropy against each sequence's label, and its gradient."""
    input_ids = _bidirectional_indices(sequences)
    cache = []
    states = _forward_pass(weights, input_ids, cache)
    probabilities = _softmax(weights, states)
    loss_weights = ((sequences != PADDING) / np.sum(sequences != PADDING)).astype(
        states.dtype
    )
    one_hot = np.arange(len(weights.bias))[:, None, None] == labels
    loss = -np.sum(
        loss_weights * np.log(np.sum(probabilities * one_hot, axis=0) + 1e-30)
    )

    d_logits = (probabilities - one_hot) * loss_weights
    d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
        2, len(weights.bias), -1
    )
    d_outputs = d_logits_by_direction @ states.reshape(2, -1, states.shape[-1])
    d_states = (d_logits_by_direction.mT @ weights.outputs).reshape(states.shape)
    d_inputs, d_recurrent = _backprop_through_time(weights, input_ids, cache, d_states)
    return float(loss), Weights(
        d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(1, 2))
    )


def fit(
    weights: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]
) -> None:
    """Update ``weights`` in place, one Adam step per (sequences, labels, learning rate) batch."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (sequences, labels, lr) in enumerate(batches, 1):
        _, gradients = loss_and_gradient(weights, sequences, labels)
        clip_divisor = max(
            1.0, sum(float(np.sum(grad**2)) for grad in gradients) ** 0.5
        )
        for param, grad, m, v in zip(weights, gradients, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _bidirectional_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with axes (step, direction, sequence)."""
    return np.stack([sequences, sequences[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _forward_pass(
    weights: Weights, input_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return hidden states (direction, step, sequence, unit), saving activations to ``cache``."""
    seq_len, _, batch_size = input_ids.shape
    states = np.empty(
        (2, seq_len, batch_size, weights.inputs.shape[-1]), weights.inputs.dtype
    )
    state = np.zeros_like(states[:, 0])
    for step in range(seq_len):
        input_proj = weights.inputs.take(input_ids[step], axis=1)
        hidden_proj = state @ weights.recurrent
        update, reset = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        if cache is not None:
            cache.append((state, update, reset, candidate, hidden_proj[2]))
        states[:, step] = state = candidate + update * (state - candidate)
    return states


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    _, seq_len, batch_size, hidden_size = states.shape
    forward, backward = (
        weights.outputs @ states.reshape(2, -1, hidden_size).mT
    ).reshape(2, -1, seq_len, batch_size)
    logits = forward + backward[:, ::-1] + weights.bias[:, None, None]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _backprop_through_time(
    weights: Weights, input_ids: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = np.zeros_like(d_states[:, 0])
    d_input_proj = np.empty((3, len(cache), *d_state.shape), d_state.dtype)
    for step in reversed(range(len(cache))):
        prev_state, update, reset, candidate, hidden_proj = cache[step]
        d_state = d_state + d_states[:, step]
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj[:, step] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * update + np.sum(
            d_hidden_proj @ weights.recurrent.mT, axis=0
        )

    _, n_rows, hidden_size = weights.inputs.shape
    flat_indices = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    d_inputs = [
        np.bincount(flat_indices, d_gate.ravel(), n_rows * hidden_size)
        for d_gate in d_input_proj
    ]
    return np.reshape(d_inputs, weights.inputs.shape).astype(d_state.dtype), d_recurrent
