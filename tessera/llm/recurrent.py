"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Scores windows of vectors; ``inputs`` values for each step, ``hidden`` units for each direction.

    Two gated recurrent layers read a window forwards and backwards.  A softmax
    over a learned score of every step weighs their states, and a linear layer
    turns the weighted sum into one logit.
    """

    def __init__(self, inputs: int, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.full(1, -1, np.float32)}
        for way in "fb":
            self.weights |= {f"{way}_in": draw(inputs, 3 * hidden), f"{way}_state": draw(hidden, 3 * hidden),
                             f"{way}_bias": np.zeros(3 * hidden, np.float32)}

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each input vector adds to the gates of both directions; computed once for each word."""
        w = self.weights
        return np.concatenate([vectors @ w["f_in"] + w["f_bias"], vectors @ w["b_in"] + w["b_bias"]], axis=-1)

    def run(self, gates: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States of one direction for projected inputs of shape (steps, windows, 3 x hidden)."""
        state, h, recur = np.zeros((gates.shape[1], self.hidden), np.float32), self.hidden, self.weights[f"{way}_state"]
        states = np.empty((*gates.shape[:2], h), np.float32)
        for t in range(len(gates)) if way == "f" else reversed(range(len(gates))):
            past = state @ recur
            keep_reset = sigmoid(gates[t, :, :2 * h] + past[:, :2 * h])
            keep, reset = keep_reset[:, :h], keep_reset[:, h:]
            new = np.tanh(gates[t, :, 2 * h:] + reset * past[:, 2 * h:])
            if trace is not None:
                trace.append((t, state, keep, reset, new, past[:, 2 * h:]))
            state = states[t] = new + keep * (state - new)
        return states

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled states and logits; ``real`` marks the steps that hold a word."""
        score = np.where(real, states @ self.weights["attend"], -1e9)
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", weight, states)
        return weight, pooled, pooled @ self.weights["out"] + self.weights["bias"]

    def logits(self, gates: np.ndarray, real: np.ndarray) -> np.ndarray:
        """One logit for each window of projected inputs of shape (steps, windows, 6 x hidden)."""
        half = 3 * self.hidden
        states = np.concatenate([self.run(gates[..., :half], "f"), self.run(gates[..., half:], "b")], axis=-1)
        return self.pool(states, real)[2]

    def gradients(self, vectors: np.ndarray, real: np.ndarray, labels: np.ndarray,
                  importance: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weighted log loss for the weights and the input vectors."""
        w, h, grads, traces = self.weights, self.hidden, {}, {"f": [], "b": []}
        gates = self.project(vectors)
        states = np.concatenate([self.run(gates[..., :3 * h], "f", traces["f"]), self.run(gates[..., 3 * h:], "b", traces["b"])], axis=-1)
        weight, pooled, logit = self.pool(states, real)
        wrong = ((sigmoid(logit) - labels) * importance / importance.sum()).astype(np.float32)
        grads["bias"], grads["out"] = wrong.sum(keepdims=True), wrong @ pooled
        to_pooled = wrong[:, None] * w["out"]
        to_weight = np.einsum("twh,wh->tw", states, to_pooled)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grads["attend"] = np.einsum("tw,twh->h", to_score, states)
        to_states = weight[..., None] * to_pooled + to_score[..., None] * w["attend"]
        to_vectors = np.zeros_like(vectors)
        for way, part in (("f", to_states[..., :h]), ("b", to_states[..., h:])):
            to_gates = np.empty((*vectors.shape[:2], 3 * h), np.float32)
            to_recur, carried = np.zeros_like(w[f"{way}_state"]), np.zeros(part.shape[1:], np.float32)
            for t, before, keep, reset, new, past in reversed(traces[way]):
                to_state = part[t] + carried
                to_new = to_state * (1 - keep) * (1 - new * new)
                to_keep = to_state * (before - new) * keep * (1 - keep)
                to_reset = to_new * past * reset * (1 - reset)
                to_gates[t] = np.concatenate([to_keep, to_reset, to_new], axis=1)
                to_past = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                to_recur += before.T @ to_past
                carried = to_state * keep + to_past @ w[f"{way}_state"].T
            grads[f"{way}_state"], grads[f"{way}_bias"] = to_recur, to_gates.sum(axis=(0, 1))
            grads[f"{way}_in"] = np.einsum("twi,twg->ig", vectors, to_gates, optimize=True)
            to_vectors += to_gates @ w[f"{way}_in"].T
        return grads, to_vectors


class Adam:
    """Step sizes for each weight from running means of its gradient and squared gradient."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.means = rate, {}, {}

    def update(self, name: str, weight: np.ndarray, gradient: np.ndarray) -> None:
        first, second = self.means.setdefault(name, (np.zeros_like(weight), np.zeros_like(weight)))
        step = self.steps[name] = self.steps.get(name, 0) + 1
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient * gradient - second)
        weight -= self.rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
