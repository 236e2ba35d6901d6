"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentionGru:
    """Scores sequences of input vectors.

    Two gated recurrent layers read a sequence in either direction. Attention
    weighs their states at each position, and the weighted mean gives the score.
    """

    def __init__(self, inputs: int, hidden: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {f"{name}{way}": value for way in "><" for name, value in (
            ("input", draw(inputs, 3 * hidden)), ("state", draw(hidden, 3 * hidden)), ("shift", np.zeros(3 * hidden, np.float32)))}
        self.weights |= {"attention": draw(2 * hidden), "output": draw(2 * hidden), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        """States at each position; ``x`` is position first. ``steps`` gets what the gradient needs."""
        n, w = self.hidden, self.weights
        driven = x @ w["input" + way] + w["shift" + way]
        state = np.zeros((x.shape[1], n), x.dtype)
        states = np.empty((len(x), *state.shape), x.dtype)
        for t in range(len(x)) if way == ">" else range(len(x) - 1, -1, -1):
            pushed = state @ w["state" + way]
            gates = sigmoid(driven[t, :, : 2 * n] + pushed[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(driven[t, :, 2 * n :] + reset * pushed[:, 2 * n :])
            if steps is not None:
                steps.append((t, state, keep, reset, new, pushed[:, 2 * n :]))
            state = states[t] = new + keep * (state - new)
        return states

    def scores(self, x: np.ndarray, steps: dict | None = None) -> np.ndarray:
        """Log-odds of each sequence; ``x`` is (sequences, positions, inputs)."""
        x = np.ascontiguousarray(x.transpose(1, 0, 2))
        kept = {way: [] if steps is not None else None for way in "><"}
        states = np.concatenate([self._read(x, way, kept[way]) for way in "><"], axis=2)
        weight = np.exp(states @ self.weights["attention"])
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if steps is not None:
            steps.update(x=x, states=states, weight=weight, pooled=pooled, kept=kept)
        return pooled @ self.weights["output"] + self.weights["bias"]

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weights where the loss changes by ``slope`` with each score."""
        steps: dict = {}
        self.scores(x, steps)
        w, n, states, weight = self.weights, self.hidden, steps["states"], steps["weight"]
        grad = {"output": steps["pooled"].T @ slope, "bias": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * w["output"]
        to_weight = weight * ((states - steps["pooled"]) * to_pooled).sum(axis=2)
        grad["attention"] = np.einsum("tb,tbh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["attention"]
        for way, part in ((">", slice(0, n)), ("<", slice(n, 2 * n))):
            found = {name: np.zeros_like(w[name + way]) for name in ("input", "state", "shift")}
            carried = 0.0
            for t, before, keep, reset, new, pushed in reversed(steps["kept"][way]):
                at = to_states[t, :, part] + carried
                to_new = at * (1 - keep) * (1 - new**2)
                to_gates = np.hstack([at * (before - new) * keep * (1 - keep), to_new * pushed * reset * (1 - reset)])
                to_driven, to_pushed = np.hstack([to_gates, to_new]), np.hstack([to_gates, to_new * reset])
                found["input"] += steps["x"][t].T @ to_driven
                found["shift"] += to_driven.sum(axis=0)
                found["state"] += before.T @ to_pushed
                carried = at * keep + to_pushed @ w["state" + way].T
            grad |= {name + way: value for name, value in found.items()}
        return grad

    def fit(self, x: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.01, seed: int = 2) -> None:
        """Logistic loss, Adam, random batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            slope = (sigmoid(self.scores(x[rows])) - labels[rows]) / batch
            for k, g in self.gradient(x[rows], slope.astype(x.dtype)).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
