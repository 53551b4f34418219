"""A bidirectional gated recurrent network over bytes, trained in numpy by backpropagation through time."""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class ByteGru:
    """Labels every byte of a sequence with log probabilities of the classes.

    Axis 0 of the weights is the direction: one network reads from the left, the
    other from the right, and both are stepped together.
    """

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        self.weights = {
            "bytes": normal(2, 256, 3 * HIDDEN, scale=0.3), "gates": normal(2, HIDDEN, 2 * HIDDEN, scale=HIDDEN ** -0.5),
            "state": normal(2, HIDDEN, HIDDEN, scale=HIDDEN ** -0.5), "out": normal(2, HIDDEN, classes, scale=HIDDEN ** -0.5),
            "bias": np.zeros(classes, np.float32),
        }
        self.moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        self.steps = 0

    def _run(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log probabilities (sequences, positions, classes) of equally long sequences of bytes."""
        w, (n, length) = self.weights, x.shape
        both = np.stack([x, x[:, ::-1]])
        h, hidden = np.zeros((2, n, HIDDEN), np.float32), np.empty((2, length, n, HIDDEN), np.float32)
        for t in range(length):
            given = np.stack([w["bytes"][d][both[d, :, t]] for d in (0, 1)])
            gates = _sigmoid(given[..., :2 * HIDDEN] + h @ w["gates"])
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            past = h @ w["state"]
            new = np.tanh(given[..., 2 * HIDDEN:] + reset * past)
            if keep is not None:
                keep.append((both[:, :, t], h, update, reset, past, new))
            h = new + update * (h - new)
            hidden[:, t] = h
        hidden[1] = hidden[1, ::-1].copy()
        logits = hidden[0] @ w["out"][0] + hidden[1] @ w["out"][1] + w["bias"]
        logits -= logits.max(-1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(-1, keepdims=True))
        if keep is not None:
            keep.append(hidden)
        return logits.transpose(1, 0, 2)

    def gradients(self, x: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all positions, and its gradients."""
        w, keep, (n, length) = self.weights, [], x.shape
        log_p = self._run(x, keep)
        hidden = keep.pop()
        error = np.exp(log_p)
        error[np.arange(n), :, label] -= 1
        error = (error / (n * length)).transpose(1, 0, 2)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["bias"] = error.sum((0, 1))
        for d in (0, 1):
            grad["out"][d] = np.einsum("tnh,tnc->hc", hidden[d], error)
        onto = np.stack([error @ w["out"][0].T, (error @ w["out"][1].T)[::-1]])
        back = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            seen, h, update, reset, past, new = keep[t]
            back = back + onto[:, t]
            d_new = back * (1 - update) * (1 - new ** 2)
            d_past = d_new * reset
            d_gates = np.concatenate([back * (h - new) * update * (1 - update), d_new * past * reset * (1 - reset)], -1)
            grad["gates"] += h.transpose(0, 2, 1) @ d_gates
            grad["state"] += h.transpose(0, 2, 1) @ d_past
            given = np.concatenate([d_gates, d_new], -1)
            for d in (0, 1):
                np.add.at(grad["bytes"][d], seen[d], given[d])
            back = back * update + d_past @ w["state"].transpose(0, 2, 1) + d_gates @ w["gates"].transpose(0, 2, 1)
        loss = -float(log_p[np.arange(n), :, label].mean())
        return loss, grad

    def learn(self, x: np.ndarray, label: np.ndarray, rate: float) -> float:
        """One step of Adam."""
        loss, grad = self.gradients(x, label)
        self.steps += 1
        for k, g in grad.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            self.weights[k] -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8)
        return loss

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        return self._run(x)
