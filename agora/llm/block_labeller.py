"""A bidirectional LSTM that tells which blocks of a page are its main text.

Each block is a vector: its hashed tag path, its hashed words, its length and how
much of it is links.  One LSTM reads the page's blocks forwards, one backwards,
so a block is judged with all of the page in view.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np

from agora.llm.html_blocks import Block

PATH, WORDS, HIDDEN = 96, 24, 16
INPUT = PATH + WORDS + 3


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH, np.float32)
    for name in set(path):
        code = crc32(name.encode())
        vector[code % PATH] += 1 if code >> 16 & 1 else -1
    return vector


def block_vector(block: Block) -> np.ndarray:
    words = block.text.lower().encode().split()
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    vector = np.empty(INPUT, np.float32)
    vector[:PATH] = _path_vector(block.path)
    vector[PATH : PATH + WORDS] = np.bincount(codes % WORDS, minlength=WORDS) / max(len(words), 1)
    vector[-3:] = np.log1p(len(block.text)) / 5, min(1.0, block.linked / len(block.text)), 1
    return vector


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(page, block, feature)`` and the mask of real blocks."""
    x = np.zeros((len(pages), max(map(len, pages)), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[k, : len(page)] = page
        mask[k, : len(page)] = 1
    return x, mask


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """``scores(pages)`` gives per page one number for each block, positive for main text."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {"out": np.zeros(2 * HIDDEN + INPUT, np.float32)}
        for way in "fb":
            self.p["x" + way] = rng.normal(0, 0.1, (INPUT, 4 * HIDDEN)).astype(np.float32)
            self.p["h" + way] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``keep`` collects what the training needs."""
        n, steps, _ = x.shape
        fed, recurrent = x @ self.p["x" + way], self.p["h" + way]
        h = c = np.zeros((n, HIDDEN), np.float32)
        out = np.zeros((n, steps, HIDDEN), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            gates = fed[:, t] + h @ recurrent
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[:, t, None]
            before, h_before = c, h
            c = (f * c + i * g) * m
            h = o * np.tanh(c) * m
            out[:, t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, before, c, h_before, m))
        return out

    def _scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.concatenate([self._run(x, mask, "f"), self._run(x, mask, "b"), x], 2) @ self.p["out"]

    def scores(self, pages: list[np.ndarray], together: int = 25_000) -> list[np.ndarray]:
        """Pages of like length run together, about ``together`` padded blocks at once."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]), reverse=True)
        while order:
            n = max(1, together // len(pages[order[0]]))
            some, order = order[:n], order[n:]
            for k, row in zip(some, self._scores(*padded([pages[k] for k in some]))):
                out[k] = row[: len(pages[k])]
        return out

    def _slopes(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict[str, list] = {"f": [], "b": []}
        hidden = [self._run(x, mask, way, kept[way]) for way in "fb"]
        joined = np.concatenate([*hidden, x], 2)
        error = (_sigmoid(joined @ self.p["out"]) - wanted) * mask / mask.sum()
        slopes = {"out": np.einsum("ntk,nt->k", joined, error)}
        for place, way in enumerate("fb"):
            own = self.p["out"][place * HIDDEN : (place + 1) * HIDDEN]
            dx, dh_weights = np.zeros_like(self.p["x" + way]), np.zeros_like(self.p["h" + way])
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t, i, f, o, g, before, c, h_before, m in reversed(kept[way]):
                dh = (dh + error[:, t, None] * own) * m
                squashed = np.tanh(c)
                dc = (dc + dh * o * (1 - squashed**2)) * m
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
                dx += x[:, t].T @ gates
                dh_weights += h_before.T @ gates
                dh, dc = gates @ self.p["h" + way].T, dc * f
            slopes["x" + way], slopes["h" + way] = dx, dh_weights
        return slopes

    def train(self, pages: list[np.ndarray], wanted: list[np.ndarray], steps: int = 900, batch: int = 24, seed: int = 0) -> None:
        """Fit to pages with a 0 or 1 for each block; the same input gives the same weights."""
        rng, mean, square = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1):
            some = rng.choice(len(pages), batch)
            x, mask = padded([pages[k] for k in some])
            target = np.zeros(mask.shape, np.float32)
            for row, k in enumerate(some):
                target[row, : len(wanted[k])] = wanted[k]
            for name, slope in self._slopes(x, mask, target).items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * slope
                square[name] = 0.99 * square.get(name, 0) + 0.01 * slope**2
                rate = 0.02 * (1 - step / (steps + 1))
                self.p[name] = (self.p[name] - rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
