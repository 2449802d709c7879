"""A small convolutional network over characters, in numpy."""

from __future__ import annotations

import numpy as np

WIDTH = 5  # characters that a filter sees
FILTERS = 24
EMBEDDING = 8
STEPS, BATCH, RATE = 400, 128, 0.01
RECALL = 0.99


class CharacterNetwork:
    """Scores windows of characters, given as rows of byte codes.

    Embedded characters go through filters, each filter's greatest response over
    the window through one output.  ``fit`` holds every fifth window back.  On
    those it fits the scale that turns outputs into probabilities, and sets the
    highest threshold that still finds ``RECALL`` of the positive ones.
    """

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.rng = rng
        self.weights = [rng.normal(0, 0.3, (256, EMBEDDING)), rng.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)),
                        np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        table, filters, bias, out, base = self.weights
        embedded = table[codes]
        seen = np.concatenate([embedded[:, i:codes.shape[1] - WIDTH + 1 + i] for i in range(WIDTH)], axis=2)
        response = seen @ filters + bias
        best = response.argmax(axis=1)
        peak = np.maximum(np.take_along_axis(response, best[:, None], axis=1)[:, 0], 0)
        return seen, best, peak, peak @ out + base[0]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i:i + 512])[3] for i in range(0, len(codes), 512)]
        return _sigmoid(self.scale * np.concatenate([np.zeros(0), *parts]) + self.shift)

    def fit(self, codes: np.ndarray, positive: np.ndarray) -> CharacterNetwork:
        order = self.rng.permutation(len(codes))
        held, used = order[::5], np.delete(order, np.s_[::5])
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        share = np.clip(positive[used].mean(), 0.01, 0.99)
        for step in range(1, STEPS + 1):
            at = self.rng.choice(used, min(BATCH, len(used)), replace=False)
            weight = np.where(positive[at], 0.5 / share, 0.5 / (1 - share)) / len(at)
            for w, (mean, square), slope in zip(self.weights, moments, self._slopes(codes[at], positive[at], weight), strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                w -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        self._calibrate(codes[held], positive[held])
        return self

    def _slopes(self, codes: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        table, filters, _, out, _ = self.weights
        seen, best, peak, score = self._forward(codes)
        error = (_sigmoid(score) - positive) * weight
        back = error[:, None] * out * (peak > 0)  # to each filter's best place
        rows = np.arange(len(codes))[:, None]
        inputs = seen[rows, best]
        embedded = np.zeros_like(table)
        spread = (back[:, :, None] * filters.T).reshape(len(codes), FILTERS, WIDTH, EMBEDDING)
        np.add.at(embedded, codes[rows[..., None], best[..., None] + np.arange(WIDTH)], spread)
        return [embedded, np.einsum("nfi,nf->if", inputs, back), back.sum(axis=0), error @ peak, error.sum(keepdims=True)]

    def _calibrate(self, codes: np.ndarray, positive: np.ndarray) -> None:
        score = np.concatenate([np.zeros(0), *(self._forward(codes[i:i + 512])[3] for i in range(0, len(codes), 512))])
        for _ in range(200):
            error = _sigmoid(self.scale * score + self.shift) - positive
            self.scale -= 0.1 * (error * score).mean()
            self.shift -= 0.1 * error.mean()
        if positive.any():
            found = _sigmoid(self.scale * score + self.shift)[positive]
            self.threshold = float(np.quantile(found, 1 - RECALL, method="lower"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
