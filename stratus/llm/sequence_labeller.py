"""A small bidirectional LSTM in numpy that gives every item of a sequence a probability."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BiLstm:
    """Sequences are padded arrays (time, batch, features) with a mask (time, batch)."""

    def __init__(self, features: int, hidden: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": np.zeros(2 * hidden), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (features, 4 * hidden))
            self.weights[f"{way}_rec"] = rng.normal(0, 0.1, (hidden, 4 * hidden))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)

    def _forward(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], self.hidden))
        fed = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        out, steps = np.zeros((*x.shape[:2], self.hidden)), []
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            gates = fed[t] + h @ self.weights[f"{way}_rec"]
            i, f, o = (_sigmoid(gates[:, k * self.hidden : (k + 1) * self.hidden]) for k in range(3))
            g = np.tanh(gates[:, 3 * self.hidden :])
            m = mask[t][:, None]
            new = f * c + i * g
            steps.append((t, h, c, i, f, o, g, np.tanh(new), m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, steps

    def _backward(self, way: str, x: np.ndarray, steps: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
        rec = self.weights[f"{way}_rec"]
        d_rec, d_fed = np.zeros_like(rec), np.zeros((*x.shape[:2], 4 * self.hidden))
        dh = dc = np.zeros((x.shape[1], self.hidden))
        for t, h, c, i, f, o, g, squashed, m in reversed(steps):
            dh = dh + d_out[t]
            inner = m * dh * o * (1 - squashed**2) + m * dc
            d_fed[t] = np.concatenate(
                [inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * squashed * o * (1 - o), inner * i * (1 - g**2)], 1
            )
            d_rec += h.T @ d_fed[t]
            dh, dc = (1 - m) * dh + d_fed[t] @ rec.T, inner * f + (1 - m) * dc
        flat = d_fed.reshape(-1, d_fed.shape[2])
        return {f"{way}_in": x.reshape(-1, x.shape[2]).T @ flat, f"{way}_rec": d_rec, f"{way}_bias": flat.sum(0)}

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._forward(way, x, mask)[0] for way in ("ahead", "back")], 2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over the unmasked items."""
        (ahead, steps), (back, steps_back) = (self._forward(way, x, mask) for way in ("ahead", "back"))
        both = np.concatenate([ahead, back], 2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - y) * mask / mask.sum()
        d_out = error[:, :, None] * self.weights["out"]
        found = {"out": np.einsum("tb,tbh->h", error, both), "bias": error.sum(keepdims=True).reshape(1)}
        found |= self._backward("ahead", x, steps, d_out[:, :, : self.hidden])
        return found | self._backward("back", x, steps_back, d_out[:, :, self.hidden :])

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int, rate: float = 0.02) -> None:
        """Adam over all (x, mask, y) batches, ``rounds`` times."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, rounds * len(batches) + 1):
            for k, g in self.gradients(*batches[step % len(batches)]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
