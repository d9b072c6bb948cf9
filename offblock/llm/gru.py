"""NumPy implementation of a bidirectional GRU with attention pooling, and the Adam optimiser.

The batch dimension is the last axis, so that each gate is one contiguous block.
Both directions are computed in the same step, stacked on a leading axis of length two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from offblock.llm.arrays import sigmoid

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForwardCache:
    """The ``logits`` of a forward pass and the activations needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    def uniform(*shape: int) -> np.ndarray:
        return (rng.uniform(-1, 1, shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": uniform(2, 3 * hidden_size, input_size),
        "recurrent": uniform(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": uniform(2 * hidden_size),
        "output": uniform(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    parameters: Parameters, sequences: np.ndarray, training: bool = False
) -> ForwardCache:
    """Compute one logit per sequence. ``sequences`` has shape (time, input, batch)."""
    inputs = np.stack([sequences, sequences[::-1]], axis=1)
    hidden_size = parameters["recurrent"].shape[-1]
    state = np.zeros((2, hidden_size, sequences.shape[-1]), sequences.dtype)
    states = np.empty(
        (len(sequences), 2 * hidden_size, sequences.shape[-1]), sequences.dtype
    )
    steps = []
    for t, step_input in enumerate(inputs):
        input_proj = parameters["input"] @ step_input + parameters["gate_bias"]
        hidden_proj = parameters["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        recurrent_term = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
        if training:
            steps.append((state, update, reset, recurrent_term, candidate))
        state = candidate + update * (state - candidate)
        states[t, :hidden_size], states[-1 - t, hidden_size:] = state

    attention_scores = parameters["attention"] @ states
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = parameters["output"] @ states + parameters["bias"]
    return ForwardCache(
        (attention * step_logits).sum(axis=0),
        inputs,
        steps,
        states,
        attention,
        step_logits,
    )


def backward(
    parameters: Parameters, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Compute the parameter and input gradients using backpropagation through time."""
    hidden_size = parameters["recurrent"].shape[-1]
    d_step_logits = cache.attention * d_logits
    d_attention_scores = d_step_logits * (cache.votes - cache.logits)
    gradients = {name: np.zeros_like(value) for name, value in parameters.items()}
    gradients["bias"] += d_logits.sum()
    gradients["output"] += np.einsum("tb,thb->h", d_step_logits, cache.states)
    gradients["attention"] += np.einsum("tb,thb->h", d_attention_scores, cache.states)

    d_states = np.einsum("tb,h->thb", d_step_logits, parameters["output"])
    d_states += np.einsum("tb,h->thb", d_attention_scores, parameters["attention"])
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )
    d_inputs, d_state = np.empty_like(cache.inputs), 0
    for t in reversed(range(len(cache.steps))):
        state, update, reset, recurrent_term, candidate = cache.steps[t]
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ cache.inputs[t].mT
        gradients["recurrent"] += d_hidden_proj @ state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=-1, keepdims=True)
        d_inputs[t] = parameters["input"].mT @ d_input_proj
        d_state = d_state * update + parameters["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Parameters):
        self._parameters = parameters
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.99**self._steps)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
