"""A softmax classifier over the hashed words of a text, trained on a bounded sample."""

from __future__ import annotations

import string
from zlib import crc32

import numpy as np

#: Hash buckets for words.
FEATURES = 1 << 18
#: Words in fewer sample texts tell nothing about their class.
LEAST_TEXTS = 3

_MARKS = string.punctuation.encode()


def word_features(text: bytes) -> np.ndarray:
    """Sorted buckets of the distinct words of a UTF-8 text, without case and ASCII punctuation."""
    words = set(text.lower().translate(None, _MARKS).split())
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % FEATURES).astype(np.int32)


class TextClassifier:
    """``posteriors(features)`` gives each class's probability."""

    def __init__(self, weights: np.ndarray, bias: np.ndarray):
        self.weights, self.bias = weights, bias

    @classmethod
    def trained(cls, texts: list[np.ndarray], classes: np.ndarray, n_classes: int, steps: int = 200, ridge: float = 1e-4) -> TextClassifier:
        """Fit by gradient steps with momentum; the same sample gives the same model.  No texts: all classes are alike."""
        weights, bias = np.zeros((FEATURES, n_classes)), np.zeros(n_classes)
        if not len(texts):
            return cls(weights.astype(np.float32), bias)
        seen = np.bincount(np.concatenate(texts), minlength=FEATURES)
        # Rare words are dropped, frequent ones count less.
        scale = np.where(seen >= LEAST_TEXTS, np.log(1 + len(texts) / np.maximum(seen, 1)), 0.0)
        used = np.flatnonzero(scale)
        place = np.zeros(FEATURES, np.int64)
        place[used] = np.arange(len(used))
        kept = [place[t[scale[t] > 0]] for t in texts]
        lengths = np.array([len(k) for k in kept])
        at, row = np.concatenate(kept), np.repeat(np.arange(len(texts)), lengths)
        value = scale[used][at] / np.sqrt(np.array([max(len(t), 1) for t in texts]))[row]
        want = np.eye(n_classes)[classes]
        each = want / np.maximum(want.sum(0), 1) * len(texts) / n_classes  # classes weigh the same
        weight = each.sum(1, keepdims=True)
        w, mean, square = np.zeros((len(used) + 1, n_classes)), 0.0, 0.0
        for step in range(1, steps + 1):
            scores = np.stack([np.bincount(row, value * w[at, k], len(texts)) for k in range(n_classes)], 1) + w[-1]
            error = (_softmax(scores) - want) * weight / len(texts)
            slope = np.vstack([np.stack([np.bincount(at, value * error[row, k], len(used)) for k in range(n_classes)], 1), error.sum(0)]) + ridge * w
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            w = w - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights[used] = w[:-1] * scale[used, None]
        return cls(weights.astype(np.float32), w[-1])

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        return _softmax(self.weights[features].sum(0) / np.sqrt(max(len(features), 1)) + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)
