"""Vectorised word and shingle hashing over Arrow text buffers.

Words are maximal runs of bytes other than space and the control characters
09 to 0D; A-Z count as a-z.  Everything here works on the UTF-8 bytes of a
whole Arrow batch at once, so a task touches each byte a few times in numpy
and never loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PIECE = 1 << 19
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_CODES = (_LOWER + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and ends (NULL: empty)."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]] if len(offsets) else raw[:0], offsets.astype(np.int64) - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end (bytes) and hash of every word, in pieces of about half a megabyte.

    Pieces end between words, so memory does not grow with a text's length
    (only with its longest word).
    """
    at, n = 0, len(raw)
    up, down = _powers(_PRIME, min(n, 2 * _PIECE) + 1), _powers(_INVERSE, min(n, 2 * _PIECE) + 1)
    while at < n:
        end = min(n, at + _PIECE)
        while end < n and not _SPACE[raw[end - 1]]:
            found = np.flatnonzero(_SPACE[raw[end:end + _PIECE]])
            end = end + int(found[0]) + 1 if len(found) else min(n, end + _PIECE)
        part = raw[at:end]
        inside = ~_SPACE[part]
        lo, hi = np.searchsorted(offsets, [at, end])
        first = np.zeros(len(part) + 1, dtype=bool)
        first[offsets[lo:hi] - at] = True
        first[0] = True
        before = np.concatenate(([False], inside, [False]))
        starts = np.flatnonzero(inside & (first[:-1] | ~before[:-2]))
        first[-1] = True
        ends = np.flatnonzero(inside & (first[1:] | ~before[2:])) + 1
        if len(part) > len(up):
            up, down = _powers(_PRIME, len(part)), _powers(_INVERSE, len(part))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[part] * up[:len(part)], dtype=np.uint64)))
        yield starts + at, ends + at, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        at = end


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (bytes from the first text) of every word, and each text's range of words."""
    raw, offsets = text_bytes(column)
    parts = list(word_spans(raw, offsets))
    if not parts:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, by its first word (``len(hashes) - n + 1`` values)."""
    m = max(0, len(hashes) - n + 1)
    total = np.zeros(m, np.uint64)
    for k in range(n):
        total = total * _PRIME + hashes[k:k + m]
    return mix(total)


def shingle_sets(column: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted 64-bit hashes.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes, _, _, ranges = words(column)
    every = grams(hashes, n)
    for a, b in zip(ranges[:-1], ranges[1:]):
        if b - a >= n:
            yield np.unique(every[a:b - n + 1])
        else:
            yield grams(hashes[a:b], int(b - a)) ^ np.uint64(b - a) if b > a else hashes[:0]


def batches(rows: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_bytes`` of text at most (one row at least)."""
    for batch in rows:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
