"""A small character convolutional network, written and trained in numpy."""

from __future__ import annotations

import numpy as np

BEFORE, VALUE, AFTER, WIDTH, FILTERS = 20, 40, 12, 5, 16
LENGTH = BEFORE + VALUE + AFTER
#: Where the convolution's outputs belong to the context before, the value and the context after.
PARTS = ((0, BEFORE), (BEFORE, BEFORE + VALUE - WIDTH + 1), (BEFORE + VALUE - WIDTH + 1, LENGTH - WIDTH + 1))
NOTHING = 127


def view(text: str, start: int, end: int, at: int | None = None) -> np.ndarray:
    """Characters of a candidate and its surroundings as small numbers (long values: a part, from ``at``)."""
    at = start if at is None else at
    pad = chr(NOTHING)
    shown = (text[max(0, start - BEFORE):start].rjust(BEFORE, pad) + text[at:min(end, at + VALUE)].ljust(VALUE, pad)
             + text[end:end + AFTER].ljust(AFTER, pad))
    return np.minimum(np.frombuffer(shown.encode("utf-32-le"), np.uint32), NOTHING).astype(np.int64)


def windows(start: int, end: int) -> list[int]:
    """Where the views of a candidate begin; those of a long one overlap by half."""
    return [*range(start, end - VALUE, VALUE // 2), max(start, end - VALUE)]


class Network:
    """Convolution, ReLU, the maximum over each part, and a logistic output."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        self.weights = [r.normal(0, 0.3, (WIDTH, NOTHING + 1, FILTERS)), np.zeros(FILTERS),
                        r.normal(0, 0.3, len(PARTS) * FILTERS), np.zeros(1)]

    def _forward(self, x: np.ndarray):
        kernel, bias, out, constant = self.weights
        steps = x.shape[1] - WIDTH + 1
        maps = bias + sum(kernel[k][x[:, k:k + steps]] for k in range(WIDTH))
        at = np.stack([a + maps[:, a:b].argmax(1) for a, b in PARTS], 1)
        top = np.maximum(np.take_along_axis(maps, at.reshape(len(x), -1, FILTERS), 1), 0)
        return at, top, 1 / (1 + np.exp(-np.clip(top.reshape(len(x), -1) @ out + constant, -30, 30)))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of a secret for each row of :func:`view`."""
        return np.concatenate([self._forward(x[i:i + 512])[2] for i in range(0, len(x), 512)]) if len(x) else np.zeros(0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        """The logarithm of the odds of a secret for each row."""
        p = self.predict(x)
        return np.log(p) - np.log1p(-p)

    def calibrate(self, logit: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Scale and shift the output so that it is the share of secrets among unseen rows (Platt's method).

        ``n`` of these have the label ``y`` and the output ``logit``.  Returns the scale and the shift.
        """
        ones = n @ y
        target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (n.sum() - ones + 2))
        terms, line = np.stack([logit, np.ones(len(y))], 1), np.array([1.0, 0.0])
        loss = lambda line: n @ (np.logaddexp(0, terms @ line) - target * (terms @ line))
        for _ in range(50):
            q = 1 / (1 + np.exp(-np.clip(terms @ line, -30, 30)))
            step = np.linalg.solve((terms.T * (n * q * (1 - q))) @ terms + 1e-6 * np.eye(2), terms.T @ (n * (q - target)))
            while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
                step /= 2
            line = line - step
        self.weights[2], self.weights[3] = self.weights[2] * line[0], self.weights[3] * line[0] + line[1]
        return line

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 12, rate: float = 0.01, seed: int = 0) -> "Network":
        """Minimise the log loss with Adam."""
        r = np.random.default_rng(seed)
        mean, square, t = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(rounds):
            order = r.permutation(len(x))
            for rows in np.array_split(order, max(1, len(x) // 64)):
                at, top, p = self._forward(x[rows])
                off = (p - y[rows]) / len(rows)
                back = (off[:, None] * self.weights[2]).reshape(top.shape) * (top > 0)
                kernel = np.zeros_like(self.weights[0])
                place = at.reshape(len(rows), -1, FILTERS)
                for k in range(WIDTH):
                    seen = np.take_along_axis(x[rows], place.reshape(len(rows), -1) + k, 1).reshape(place.shape)
                    np.add.at(kernel[k], (seen, np.arange(FILTERS)), back)
                slopes = [kernel, back.sum((0, 1)), top.reshape(len(rows), -1).T @ off, off.sum(keepdims=True)]
                t += 1
                for w, g, m, v in zip(self.weights, slopes, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        return self
