"""Bidirectional GRU with attention pooling: forward pass, backpropagation and optimizer.

Arrays are laid out as (step, direction, unit, window), so each time step is vectorized over a batch of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """The `logits` for a batch of windows and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    def sample_lecun_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_lecun_normal(2, 3 * n_units, n_inputs),
        "recurrent": sample_lecun_normal(2, 3 * n_units, n_units) / 2,
        "gate_bias": np.zeros((2, 3 * n_units, 1), np.float32),
        "key": sample_lecun_normal(n_units, 2 * n_units),
        "query": sample_lecun_normal(n_units),
        "output": sample_lecun_normal(2 * n_units),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, word_mask: np.ndarray, learning: bool = False
) -> ForwardPass:
    """Run the forward pass on (step, input, window) inputs. Each window needs at least one step set in `word_mask`."""
    n_steps = len(inputs)
    n_units = weights["recurrent"].shape[-1]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, n_units, inputs.shape[-1]), inputs.dtype)
    states = np.empty((n_steps, 2 * n_units, inputs.shape[-1]), inputs.dtype)
    steps = []
    for step in range(n_steps):
        input_proj = (
            weights["input"] @ bidirectional_inputs[step] + weights["gate_bias"]
        )
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-n_units] + hidden_proj[:, :-n_units])
        candidate = np.tanh(
            input_proj[:, -n_units:] + gates[:, :n_units] * hidden_proj[:, -n_units:]
        )
        if learning:
            steps.append((state, gates, hidden_proj[:, -n_units:], candidate))
        state = candidate + gates[:, n_units:] * (state - candidate)
        states[step, :n_units], states[-1 - step, n_units:] = state

    keys = np.tanh(weights["key"] @ states)
    scores = np.where(word_mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,suw->uw", attention, states)
    return ForwardPass(
        weights["output"] @ pooled + weights["output_bias"],
        bidirectional_inputs,
        steps,
        states,
        keys,
        attention,
        pooled,
    )


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` to weight and input gradients. `cache` must come from a pass with `learning=True`."""
    n_units = weights["recurrent"].shape[-1]
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = cache.attention * np.einsum(
        "suw,uw->sw", cache.states - cache.pooled, d_pooled
    )
    d_keys = d_scores[:, None] * weights["query"][:, None] * (1 - cache.keys**2)
    d_states = cache.attention[:, None] * d_pooled + weights["key"].T @ d_keys
    d_states = np.stack([d_states[:, :n_units], d_states[::-1, n_units:]], axis=1)

    d_state = np.zeros_like(d_states[0])
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_input_proj = []
    for d_output, (prev_state, gates, hidden_proj, candidate) in zip(
        d_states[::-1], cache.steps[::-1]
    ):
        d_state = d_state + d_output
        reset = gates[:, :n_units]
        update = gates[:, n_units:]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = (
            np.concatenate(
                [d_candidate * hidden_proj, d_state * (prev_state - candidate)], axis=1
            )
            * gates
            * (1 - gates)
        )
        d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
        d_input_proj.append(np.concatenate([d_gates, d_candidate], axis=1))
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj

    d_input_proj = np.stack(d_input_proj[::-1])
    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
        "key": (d_keys @ cache.states.mT).sum(axis=0),
        "query": np.einsum("suw,sw->u", cache.keys, d_scores),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer that updates weights in place; see Kingma and Ba, "Adam", 2015."""

    def __init__(self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)):
        self._weights = weights
        self._decays = betas
        self._n_updates = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def update(self, gradients: Weights, learning_rate: float) -> None:
        self._n_updates += 1
        beta1, beta2 = self._decays
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - beta2**self._n_updates)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - beta1**self._n_updates) / scale
            )
