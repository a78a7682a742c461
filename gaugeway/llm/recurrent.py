"""A bidirectional GRU with attention pooling, and an Adam optimiser, implemented in NumPy.

The network takes a batch of equal-length vector sequences and outputs one logit per sequence.
Hidden states have shape (direction, unit, batch), so one matrix product advances both directions.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            value = self._weights[name]
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient * gradient - mean_square)
            value -= learning_rate * (
                bias_correction * mean / (np.sqrt(mean_square) + 1e-6)
                + self._decay * value
            )


def init_gru_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. The gate axis is ordered reset gate, update gate, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(weights: Weights, sequences: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
    """Return the logits and a backward function for an array of shape (step, batch, input).

    The backward function takes the gradient of the loss with respect to the logits and returns
    the gradients with respect to the weights and the inputs.
    """
    (steps, batch_size, _), hidden_size = sequences.shape, weights["state"].shape[2]
    gate_slice = slice(0, 2 * hidden_size)
    candidate_slice = slice(2 * hidden_size, None)
    bidirectional_inputs = np.stack([sequences, sequences[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden_size, batch_size), sequences.dtype)
    cache = []
    for step in range(steps):
        input_proj = (
            weights["input"] @ bidirectional_inputs[step].swapaxes(1, 2)
            + weights["gate_bias"]
        )
        state_proj = weights["state"] @ states[step]
        reset, update = np.split(
            sigmoid(input_proj[:, gate_slice] + state_proj[:, gate_slice]), 2, axis=1
        )
        candidate = np.tanh(
            input_proj[:, candidate_slice] + reset * state_proj[:, candidate_slice]
        )
        states[step + 1] = candidate + update * (states[step] - candidate)
        cache.append((reset, update, candidate, state_proj[:, candidate_slice]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = weights["attention"] @ outputs
    step_logits = weights["output"] @ outputs
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = attention * grad_logits
        grad_attention_scores = grad_step_logits * (step_logits - pooled)
        grad_outputs = grad_step_logits[:, None] * weights["output"][:, None]
        grad_outputs += grad_attention_scores[:, None] * weights["attention"][:, None]
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = np.empty(
            (steps, 2, 3 * hidden_size, batch_size), sequences.dtype
        )
        grad_state_proj = np.empty_like(grad_input_proj)
        grad_state = 0
        for step, (reset, update, candidate, candidate_state_proj) in reversed(
            list(enumerate(cache))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * candidate_state_proj * reset * (1 - reset)
            grad_input_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_state_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_state = (
                grad_state * update
                + weights["state"].swapaxes(1, 2) @ grad_state_proj[step]
            )

        grad_inputs = grad_input_proj.swapaxes(2, 3) @ weights["input"]
        gradients = {
            "input": (grad_input_proj @ bidirectional_inputs).sum(axis=0),
            "state": (grad_state_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tub,tb->u", outputs, grad_attention_scores),
            "output": np.einsum("tub,tb->u", outputs, grad_step_logits),
            "bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    return pooled + weights["bias"], backward
