"""A gated recurrent layer in numpy, with its gradient, and an optimizer."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def normal(random: np.random.Generator, *shape: int, scale: float) -> np.ndarray:
    return (random.standard_normal(shape) * scale).astype(np.float32)


def step(gates: np.ndarray, state: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state from the input's share of the gates (update, reset, candidate) and the last state."""
    size = state.shape[1]
    own = state @ inner
    both = sigmoid(gates[:, :2 * size] + own[:, :2 * size])
    update, reset = both[:, :size], both[:, size:]
    new = np.tanh(gates[:, 2 * size:] + reset * own[:, 2 * size:])
    return new + update * (state - new), update, reset, new, own[:, 2 * size:]


def forward(gates: np.ndarray, state: np.ndarray, inner: np.ndarray, at: np.ndarray, fresh: np.ndarray | None = None,
            keep: bool = True) -> tuple[np.ndarray, list]:
    """All states for the rows of ``gates`` that ``at`` (time, lane) names, and what ``backward`` needs.

    ``fresh`` marks where a state starts anew.
    """
    states, kept = np.empty((*at.shape, state.shape[1]), np.float32), []
    for t in range(len(at)):
        if fresh is not None:
            state = state * ~fresh[t][:, None]
        after, *parts = step(gates[at[t]], state, inner)
        if keep:
            kept.append((state, *parts))
        states[t] = state = after
    return states, kept


def backward(errors: np.ndarray, kept: list, inner: np.ndarray, fresh: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of ``inner`` from those of the states, back to the start of this stretch."""
    size = errors.shape[2]
    gates, grad, carry = np.empty((*errors.shape[:2], 3 * size), np.float32), np.zeros_like(inner), 0.0
    for t in range(len(errors) - 1, -1, -1):
        state, update, reset, new, own = kept[t]
        error = errors[t] + carry
        candidate = error * (1 - update) * (1 - new * new)
        gates[t, :, :size] = error * (state - new) * update * (1 - update)
        gates[t, :, size:2 * size] = candidate * own * reset * (1 - reset)
        gates[t, :, 2 * size:] = candidate
        through = gates[t].copy()
        through[:, 2 * size:] *= reset
        grad += state.T @ through
        carry = error * update + through @ inner.T
        if fresh is not None:
            carry = carry * ~fresh[t][:, None]
    return gates, grad


class Adam:
    """Steps down the gradients, each scaled by its own recent size."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, grads: dict[str, np.ndarray], share: float = 1.0) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        rate = self.rate * share * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in grads.items():
            g = g / max(1.0, norm)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)
