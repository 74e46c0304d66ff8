"""A bidirectional GRU that classifies every byte in a window.

A batch of windows is an integer array of shape (time, batch).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Token ID used to right-pad a window.
PADDING = 256

_FORWARDS = slice(None)
_BACKWARDS = slice(None, None, -1)
_DIRECTIONS = (_FORWARDS, _BACKWARDS)
_RESET, _UPDATE, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights. All but `bias` are indexed by direction, the first two also by gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialize random weights, biasing the update gates toward retaining the hidden state."""
    w_input = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
    w_input[:, _UPDATE] -= np.linspace(0, 1.5, hidden_size)
    w_recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    w_output = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_classes, hidden_size))
    weights = (w_input, w_recurrent, w_output, np.zeros((num_classes, 1)))
    return Network(*(array.astype(np.float32) for array in weights))


def predict(
    network: Network, windows: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return per-position class probabilities with shape (time, classes, batch).

    If `tape` is given, each step's activations are appended to it for backpropagation.
    """
    scores = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        w_input, w_recurrent, w_output = (weights[direction] for weights in network[:3])
        state = np.zeros((windows.shape[1], w_input.shape[-1]), w_input.dtype)
        for tokens, step_scores in zip(windows[order], scores[order], strict=True):
            gates = w_input.take(tokens, axis=1)
            hidden_proj = state @ w_recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            hidden_proj[_CANDIDATE] *= gates[_RESET]
            candidate += hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= gates[_UPDATE]
            state += prev_state
            step_scores += w_output @ state.T
            if tape is not None:
                tape.append((gates, hidden_proj[_CANDIDATE], prev_state, state))
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    tape: list[tuple[np.ndarray, ...]] = []
    d_logits = predict(network, windows, tape)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    is_byte = windows != PADDING
    d_logits *= (is_byte / is_byte.sum())[:, None].astype(d_logits.dtype)

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        steps = tape[direction * len(windows) :][: len(windows)]
        _backpropagate_direction(
            network, direction, windows[order], d_logits[order], steps, grads
        )
    return grads


def _backpropagate_direction(
    network: Network,
    direction: int,
    windows: np.ndarray,
    d_logits: np.ndarray,
    steps: list[tuple[np.ndarray, ...]],
    grads: Network,
) -> None:
    """Backpropagate through one direction's time steps, accumulating gradients into `grads`."""
    _, _, vocab_size, hidden_size = network.inputs.shape
    w_recurrent_t = network.recurrent[direction].transpose(0, 2, 1).copy()
    d_inputs = np.empty((3, *windows.shape, hidden_size), d_logits.dtype)
    d_state = 0
    for t in reversed(range(len(windows))):
        (reset, update, candidate), gated_proj, prev_state, state = steps[t]
        grads.outputs[direction] += d_logits[t] @ state
        d_state = d_state + d_logits[t].T @ network.outputs[direction]
        d_candidate = d_state * update
        d_gates = d_inputs[:, t]
        d_gates[_CANDIDATE] = d_candidate * (1 - candidate * candidate)
        d_gates[_UPDATE] = d_candidate * (candidate - prev_state) * (2 - 2 * update)
        d_gates[_RESET] = d_gates[_CANDIDATE] * gated_proj * (2 - 2 * reset)
        d_hidden_proj = d_gates.copy()
        d_hidden_proj[_CANDIDATE] *= reset
        grads.recurrent[direction] += prev_state.T @ d_hidden_proj
        d_state = d_state - d_candidate + (d_hidden_proj @ w_recurrent_t).sum(axis=0)
    indices = (
        windows[..., None].astype(np.int64) * hidden_size + np.arange(hidden_size)
    ).ravel()
    for gate, d_gate in enumerate(d_inputs):
        sums = np.bincount(indices, d_gate.ravel(), vocab_size * hidden_size)
        grads.inputs[direction, gate] = sums.reshape(vocab_size, hidden_size)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> None:
    """Train in place with Adam, taking one step per (windows, labels) batch and learning rate."""
    first_moments, second_moments = (
        list(map(np.zeros_like, network)) for _ in range(2)
    )
    for step, (lr, batch) in enumerate(
        zip(lr_schedule, batches, strict=False), start=1
    ):
        grads = compute_gradients(network, *batch)
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad /= clip_divisor
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            denom = np.sqrt(v / (1 - 0.99**step)) + 1e-6
            weights -= lr / (1 - 0.9**step) * m / denom
