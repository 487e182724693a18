"""Forward and backward passes of a character-level bidirectional LSTM tagger.

Both directions are computed in the same loop. The batch is the last axis of the arrays, so each timestep operates
on a few contiguous rows that stay in the CPU cache.
"""

from typing import NamedTuple

import numpy as np


class BiLstmWeights(NamedTuple):
    """Model weights. The first axis of `gates` and `outputs` is the direction.

    `embedding` has one column per symbol. `gates` maps the hidden state, the symbol embedding and a constant 1 to the
    input, forget and output gates and the candidate cell state. `outputs` and `bias` map hidden states to tag scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    squashed: np.ndarray


def init_weights(
    embedding: np.ndarray, hidden_size: int, num_tags: int, rng: np.random.Generator
) -> BiLstmWeights:
    """Initialize the weights, setting the forget gate bias to 1."""
    gates = rng.normal(
        0,
        1 / np.sqrt(hidden_size + len(embedding)),
        (2, 4 * hidden_size, hidden_size + len(embedding) + 1),
    )
    gates[:, hidden_size : 2 * hidden_size, -1] = 1
    weights = (
        embedding,
        gates,
        rng.normal(0, 0.2, (2, num_tags, hidden_size)),
        np.zeros((num_tags, 1)),
    )
    return BiLstmWeights(*(np.asarray(weight, np.float32) for weight in weights))


def compute_tag_scores(
    weights: BiLstmWeights, symbols: np.ndarray, cache: list[_StepCache] | None = None
) -> np.ndarray:
    """Run the forward pass on `symbols` of shape (time, batch) and return scores of shape (time, tag, batch).

    If `cache` is given, the activations needed by `compute_gradients` are appended to it.
    """
    (seq_len, batch_size), (_, num_tags, hidden_size), dtype = (
        symbols.shape,
        weights.outputs.shape,
        weights.gates.dtype,
    )
    embedded = weights.embedding.take(symbols, axis=1, mode="clip")
    inputs = np.ones((2, weights.gates.shape[2], batch_size), dtype)
    hidden = inputs[:, :hidden_size]
    hidden[:] = 0
    cell, tanh_cell = np.zeros((2, 2, hidden_size, batch_size), dtype)
    gates = np.empty((2, 4 * hidden_size, batch_size), dtype)
    (input_gate, forget_gate, output_gate, candidate), sigmoid_gates = (
        np.split(gates, 4, axis=1),
        gates[:, : 3 * hidden_size],
    )
    direction_scores = np.empty((seq_len, 2, num_tags, batch_size), dtype)

    for t in range(seq_len):
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            embedded[:, t],
            embedded[:, -1 - t],
        )
        np.tanh(np.matmul(weights.gates, inputs, out=gates), out=gates)
        # (1 + tanh(x)) / 2 = sigmoid(2x), so a single tanh call activates all four gates.
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=tanh_cell)
        np.tanh(cell, out=tanh_cell)
        if cache is not None:
            cache.append(
                _StepCache(inputs.copy(), gates.copy(), cell.copy(), tanh_cell.copy())
            )
        np.matmul(
            weights.outputs,
            np.multiply(output_gate, tanh_cell, out=hidden),
            out=direction_scores[t],
        )

    scores = direction_scores[:, 0] + direction_scores[::-1, 1]
    scores += weights.bias
    return scores


def compute_gradients(
    weights: BiLstmWeights,
    symbols: np.ndarray,
    cache: list[_StepCache],
    grad_scores: np.ndarray,
) -> BiLstmWeights:
    """Compute weight gradients from the loss gradient with respect to the scores, by backpropagation through time."""
    hidden_size = weights.outputs.shape[2]
    grad_gate_weights = np.zeros_like(weights.gates)
    grad_output_weights = np.zeros_like(weights.outputs)
    grad_embedded = np.zeros(
        (len(weights.embedding), *symbols.shape), grad_scores.dtype
    )
    grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_hidden = grad_cell = 0

    for t in reversed(range(len(cache))):
        step = cache[t]
        input_gate, forget_gate, output_gate, candidate = (
            step.gates[:, start : start + hidden_size]
            for start in range(0, 4 * hidden_size, hidden_size)
        )
        grad_output_weights += grad_direction_scores[t] @ (
            output_gate * step.squashed
        ).swapaxes(1, 2)
        grad_hidden = (
            grad_hidden + weights.outputs.swapaxes(1, 2) @ grad_direction_scores[t]
        )
        grad_cell = grad_cell + grad_hidden * output_gate * (1 - step.squashed**2)

        prev_cell = cache[t - 1].cell if t else 0
        grad_activations = [
            grad_cell * candidate,
            grad_cell * prev_cell,
            grad_hidden * step.squashed,
            grad_cell * input_gate,
        ]
        grad_preactivations = np.concatenate(grad_activations, axis=1)
        sigmoid_gates = step.gates[:, : 3 * hidden_size]
        grad_preactivations[:, : 3 * hidden_size] *= (
            2 * sigmoid_gates * (1 - sigmoid_gates)
        )
        grad_preactivations[:, 3 * hidden_size :] *= 1 - candidate**2

        grad_gate_weights += grad_preactivations @ step.inputs.swapaxes(1, 2)
        grad_inputs = weights.gates.swapaxes(1, 2) @ grad_preactivations
        grad_embedded[:, t] += grad_inputs[0, hidden_size:-1]
        grad_embedded[:, -1 - t] += grad_inputs[1, hidden_size:-1]
        grad_hidden = grad_inputs[:, :hidden_size]
        grad_cell = grad_cell * forget_gate

    grad_embedding = [
        np.bincount(symbols.ravel(), row.ravel(), weights.embedding.shape[1])
        for row in grad_embedded
    ]
    return BiLstmWeights(
        np.array(grad_embedding),
        grad_gate_weights,
        grad_output_weights,
        grad_scores.sum(axis=(0, 2))[:, None],
    )
