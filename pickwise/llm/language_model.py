"""A small bidirectional gated recurrent network over bytes, in NumPy.

Every byte gets a probability for each language from what comes before and after
it. Training uses backpropagation through time and Adam.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


@dataclass
class Network:
    """Weights; the first axis of ``inputs``, ``states`` and ``outputs`` is the direction.

    ``inputs`` holds for each byte what it adds to the update gate, the reset gate
    and the candidate; ``states`` does the same for the state before.
    """

    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, languages: int, units: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        shapes = (2, 256, 3 * units), (2, units, 3 * units), (2, units, languages)
        return cls(*(rng.normal(0, 0.3, s).astype(np.float32) for s in shapes), np.zeros(languages, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]

    def step(self, way: int, data: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """One byte further: the new state, and what the way back needs."""
        units = h.shape[1]
        x, a = self.inputs[way][data], h @ self.states[way]
        gates = _sigmoid(x[:, : 2 * units] + a[:, : 2 * units])
        update, reset = gates[:, :units], gates[:, units:]
        candidate = np.tanh(x[:, 2 * units :] + reset * a[:, 2 * units :])
        return candidate + update * (h - candidate), update, reset, candidate, a[:, 2 * units :]

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions of ``data`` (texts x bytes), and its gradients."""
        n, length = data.shape
        units = self.states.shape[1]
        tracks = []
        logits = np.tile(self.bias, (length, n, 1))
        for way, order in enumerate((range(length), range(length - 1, -1, -1))):
            h, track = np.zeros((n, units), self.inputs.dtype), [None] * length
            for t in order:
                new, *rest = self.step(way, data[:, t], h)
                track[t] = (h, new, *rest)
                logits[t] += new @ self.outputs[way]
                h = new
            tracks.append(track)
        shares = _softmax(logits)
        picked = shares[:, np.arange(n), labels]
        loss = -float(np.log(picked + 1e-12).mean())
        shares[:, np.arange(n), labels] -= 1
        d_logits = shares / (n * length)
        grads = [np.zeros_like(w) for w in self.weights()]
        grads[3] += d_logits.sum((0, 1))
        for way, order in enumerate((range(length - 1, -1, -1), range(length))):
            d_h, d_inputs = np.zeros((n, units), self.inputs.dtype), np.zeros((length, n, 3 * units), self.inputs.dtype)
            for t in order:
                h, new, update, reset, candidate, a = tracks[way][t]
                grads[2][way] += new.T @ d_logits[t]
                d_new = d_h + d_logits[t] @ self.outputs[way].T
                d_candidate = d_new * (1 - update) * (1 - candidate**2)
                d_update = d_new * (h - candidate) * update * (1 - update)
                d_reset = d_candidate * a * reset * (1 - reset)
                d_a = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
                d_inputs[t] = np.concatenate([d_update, d_reset, d_candidate], 1)
                grads[1][way] += h.T @ d_a
                d_h = d_new * update + d_a @ self.states[way].T
            flat = data.T.reshape(-1)
            for column in range(3 * units):
                grads[0][way][:, column] = np.bincount(flat, d_inputs[:, :, column].reshape(-1), 256)
        return loss, grads

    def _run(self, way: int, data: np.ndarray, start: np.ndarray, active: np.ndarray, order: range) -> Iterator[tuple]:
        """States of all windows after each byte, one column per window.

        Gates are scaled so that ``tanh`` alone gives them; buffers are used again at every byte.
        """
        units = self.states.shape[1]
        scale = np.repeat([0.5, 0.5, 1.0], units).astype(np.float32)[:, None]
        inputs, states = np.ascontiguousarray(self.inputs[way].T * scale), np.ascontiguousarray(self.states[way].T * scale)
        state = np.zeros((units, len(start)), np.float32)
        for t in order:
            n = active[t]
            h = state[:, :n]
            x, a = inputs.take(data[start[:n] + t], axis=1), states @ h
            gates = x[: 2 * units]
            gates += a[: 2 * units]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate, recurrent = x[2 * units :], a[2 * units :]
            recurrent *= gates[units:]
            candidate += recurrent
            np.tanh(candidate, out=candidate)
            h -= candidate
            h *= gates[:units]
            h += candidate
            yield t, n, h

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """For each text the mean of its bytes' probabilities.

        Texts are read whole, in windows that the network takes side by side.
        """
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.repeat(np.cumsum(sizes) - sizes, counts) + within * WINDOW
        length = np.minimum(WINDOW, sizes[owner] - within * WINDOW)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        active = np.searchsorted(-length, -np.arange(WINDOW), side="left")
        logits = np.empty((WINDOW, len(self.bias), len(owner)), np.float32)
        total = np.zeros((len(self.bias), len(owner)), np.float32)
        for t, n, h in self._run(0, data, start, active, range(WINDOW)):
            logits[t, :, :n] = self.outputs[0].T @ h + self.bias[:, None]
        for t, n, h in self._run(1, data, start, active, range(WINDOW - 1, -1, -1)):
            shares = np.exp(np.minimum(logits[t, :, :n] + self.outputs[1].T @ h, 60))
            total[:, :n] += shares / shares.sum(0)
        result = np.stack([np.bincount(owner, total[k], len(texts)) for k in range(len(self.bias))], 1)
        return result / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], labels: np.ndarray, languages: int, units: int = 8, steps: int = 300, seed: int = 3) -> Network:
    """Fit a network to random windows of the texts, as many of each language."""
    network = Network.random(languages, units, seed)
    rng = np.random.default_rng(seed)
    by_language = [np.flatnonzero(labels == k) for k in range(languages)]
    means = [np.zeros_like(w) for w in network.weights()]
    squares = [np.zeros_like(w) for w in network.weights()]
    for step in range(1, steps + 1):
        wanted = rng.integers(0, languages, 256)
        rows = np.array([rng.choice(by_language[k]) for k in wanted])
        data = np.zeros((len(rows), WINDOW // 2), np.uint8)
        for i, row in enumerate(rows):
            start = rng.integers(0, max(1, len(texts[row]) - data.shape[1] + 1))
            piece = np.frombuffer(texts[row][start : start + data.shape[1]], np.uint8)
            data[i] = np.resize(piece, data.shape[1])
        _, grads = network.gradients(data, wanted)
        rate = 0.02 * (1 - 0.9 * step / steps)
        for w, g, m, s in zip(network.weights(), grads, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network
