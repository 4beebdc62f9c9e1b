"""Letter n-gram models over a 32-symbol alphabet.

Texts are folded to 32 symbols (letters without case, digits, dashes, other
punctuation, blanks; the bytes of other scripts and of accented letters share the
letters' symbols), so a run of five symbols is a 25-bit number.  Counts of a corpus of any size therefore fit
a table of at most 2**25 entries, and models are plain arrays that index by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.llm.words import batches, text_bytes

BLANK, DIGIT, DASH, POINT = 0, 27, 28, 29


def _alphabet() -> np.ndarray:
    codes = np.full(256, POINT, np.int32)
    codes[:33] = BLANK
    codes[48:58] = DIGIT
    codes[65:91] = codes[97:123] = np.arange(1, 27)
    codes[[45, 95]] = DASH
    codes[128:192] = np.arange(64) % 26 + 1
    return codes


def letter_grams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``order`` symbols ending at each place as one number, the places where they span two texts, and offsets."""
    raw, offsets = text_bytes(column)
    lead = raw >= 192
    if lead.any():
        offsets = offsets - np.concatenate(([0], np.cumsum(lead)))[offsets]
        raw = raw[~lead]
    codes = _alphabet()[raw]
    grams = codes.copy()
    for back in range(1, order):
        grams[back:] |= codes[:-back] << (5 * back)
    starts = offsets[:-1]
    early = np.unique((starts[:, None] + np.arange(order - 1)).ravel())
    return grams, early[early < len(raw)], offsets


def count_grams(texts: DataFrame, classes: int, order: int = 5, once: bool = False) -> DataFrame:
    """How often each gram occurs in each class: ``gram, n0, n1, ...``.

    ``texts`` has columns ``text`` and ``class`` (0 to ``classes - 1``).  All rows
    count; with ``once`` a gram counts once per text however often that repeats
    it.  Each task merges its own counts before they are shuffled.
    """
    names = [f"n{c}" for c in range(classes)]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            grams, early, offsets = letter_grams(batch.column("text"), order)
            kind = np.repeat(batch.column("class").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(offsets))
            both = grams * np.int64(classes) + kind
            if once:
                span = np.int64(classes) << (5 * order)
                row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
                both = np.unique(np.delete(row * span + both, early)) % span
            else:
                both = np.delete(both, early)
            found, n = np.unique(both, return_counts=True)
            counts = [np.where(found % classes == c, n, 0) for c in range(classes)]
            yield pa.RecordBatch.from_arrays([pa.array(found // classes), *map(pa.array, counts)],
                                             names=["gram", *names])

    schema = ", ".join(f"{c} bigint" for c in ["gram", *names])
    return (texts.select("text", "class").mapInArrow(run, schema)
                 .groupBy("gram").agg(*(F.sum(n).alias(n) for n in names)))


def kneser_ney(counts: np.ndarray, below: np.ndarray, discount: float = 0.75) -> np.ndarray:
    """Next-symbol probabilities: discounted counts plus the freed mass spread as the shorter context says.

    Counts up to ``discount`` have no say of their own, only through shorter contexts.
    """
    table = counts.reshape(-1, 32)
    kept, total = np.maximum(table - discount, 0), table.sum(1, keepdims=True)
    rest = np.resize(below, counts.shape).reshape(-1, 32)
    with np.errstate(divide="ignore", invalid="ignore"):
        p = (kept + (total - kept.sum(1, keepdims=True)) * rest) / total
    return np.where(total > 0, p, rest).astype(np.float32).ravel()


def witten_bell(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Next-symbol probabilities that trust a context more the more often, and the less variedly, it was seen."""
    table = counts.reshape(-1, 32)
    total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
    rest = np.resize(below, counts.shape).reshape(-1, 32)
    p = (table + kinds * rest) / np.maximum(total + kinds, 1)
    return np.where(total > 0, p, rest).astype(np.float32).ravel()


def log_ratio(grams: np.ndarray, counts: list[np.ndarray], order: int, smooth: Callable, distinct: bool,
              shared: int = 2) -> np.ndarray:
    """Log-probability ratio of class 1 to class 0 for every gram, in steps of 1/20 as bytes.

    Shorter contexts count in how many longer ones they occur (``distinct``, as
    Kneser-Ney smoothing asks) or how often (otherwise).  Up to ``shared``
    symbols the two classes share one model, so that rare strings, about which
    they know little, weigh little.
    """
    levels = {}
    for c in (0, 1):
        at, n = grams[counts[c] > 0], counts[c][counts[c] > 0]
        for k in range(order - 1, 0, -1):
            size = 1 << (5 * k)
            level = np.bincount(at & (size - 1), weights=None if distinct else n, minlength=size).astype(np.float32)
            levels[c, k] = level
            at, n = np.flatnonzero(level), level[level > 0]
    models = []
    for c in (0, 1):
        p = np.full(1, 1 / 32, np.float32)
        for k in range(1, order):
            p = smooth(levels[0, k] + levels[1, k] if k <= shared else levels[c, k], p)
        models.append(p)
    size = 1 << (5 * order - 5)
    out = np.empty(32 * size, np.int8)
    first = grams >> (5 * order - 5)
    for symbol in range(32):
        here = first == symbol
        logs = []
        for c in (0, 1):
            table = np.zeros(size, np.float32)
            table[grams[here] & (size - 1)] = counts[c][here]
            logs.append(np.log(np.maximum(smooth(table, models[c]), 1e-9)))
        out[symbol * size:(symbol + 1) * size] = np.clip(np.rint((logs[1] - logs[0]) * 20), -127, 127)
    return out


def ratio_scores(column: pa.Array, table: np.ndarray, order: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's mean log ratio per symbol, and its highest mean over any ``window`` symbols (shorter: over it all)."""
    grams, early, offsets = letter_grams(column, order)
    steps = table[grams].astype(np.float32) / 20
    steps[early] = 0
    sums = np.concatenate(([0.0], np.cumsum(steps, dtype=np.float64)))
    sizes = np.diff(offsets)
    mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1)
    most = mean * np.minimum(sizes, window) / window
    long = np.flatnonzero(sizes > window)
    if len(long):
        spans = (sums[window:] - sums[:-window]) / window
        bounds = np.stack((offsets[long], offsets[long + 1] - window + 1), 1).ravel()
        most[long] = np.maximum.reduceat(np.append(spans, -np.inf), bounds)[::2]
    return mean, most


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression, by Newton's method."""
    x = np.column_stack((features, np.ones(len(features))))
    w, keep = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + keep * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep + 1e-9), slope)
    return w
