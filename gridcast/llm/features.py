"""Hashed text features for the trained text models."""

from __future__ import annotations

import numpy as np

from gridcast.llm.text import hashes


def gram_buckets(text: str, size: int, bits: int) -> np.ndarray:
    """Bucket of each run of ``size`` UTF-8 bytes, in text order."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    n = max(0, len(data) - size + 1)
    out = np.full(n, size, np.uint32)
    for at in range(size):
        out = (out ^ data[at:at + n]) * np.uint32(0x01000193)
    return ((out * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int32)


def word_buckets(words: list[bytes], bits: int) -> np.ndarray:
    return (hashes(words, len(words)) >> np.uint64(64 - bits)).astype(np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


class Adam:
    """Step sizes of the Adam method for a list of arrays, changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.first = [np.zeros_like(a) for a in arrays]
        self.second = [np.zeros_like(a) for a in arrays]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for a, g, m, v in zip(self.arrays, gradients, self.first, self.second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            a -= (scale * m / (np.sqrt(v) + 1e-8)).astype(a.dtype)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities (Platt scaling)."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    # Softened targets keep the fit finite when the classes separate fully.
    positive, negative = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale = max(float(np.std(logits)), 1e-6)
    x = logits / scale
    both = np.zeros(2)
    steps = Adam([both], 0.05)
    for _ in range(600):
        error = sigmoid(both[0] * x + both[1]) - target
        steps.update([np.array([(error * x).mean(), error.mean()])])
    return float(both[0] / scale), float(both[1])
