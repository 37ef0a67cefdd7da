"""Vectorised hashes of words and word runs over the text buffers of Arrow columns.

A whole slice of documents is hashed at once: prefix sums of ``value(byte) * BASE ** position`` give every
word's polynomial hash by one subtraction, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer document is hashed alone.
SLICE_BYTES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE), np.full(size, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo 2**64 for i below n."""
    if n <= SLICE_BYTES:
        up, down = _powers(SLICE_BYTES)
    else:
        up, down = _powers.__wrapped__(n)
    return up[:n], down[:n]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into ``(first row, end row, bytes, row starts)`` of about ``most_bytes``; null is empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words never cross rows."""
    wordy = np.zeros(len(data) + 1, bool)
    wordy[:-1] = ~IS_SPACE[data]
    first = wordy.copy()
    first[1:] &= ~wordy[:-1]
    first[starts[:-1]] = wordy[starts[:-1]]
    last = np.zeros(len(data) + 1, bool)
    last[1:] = wordy[:-1] & ~wordy[1:]
    inner = starts[1:]
    last[inner[inner > 0]] = wordy[inner[inner > 0] - 1]
    return np.flatnonzero(first[:-1]), np.flatnonzero(last)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and how many words come before each row (one more entry than rows)."""
    begin, end = word_spans(data, starts)
    up, down = powers(max(len(data), 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
    return hashes, np.searchsorted(begin, starts)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and where each row's begin.

    A row with fewer words has one run, of all its words; a row without words has none.
    """
    counts = np.diff(rows)
    if not len(words):
        return words, np.zeros(len(rows), np.int64)
    end = np.repeat(rows[1:], counts)
    place = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    for i in range(length):
        total += np.where(place + i < end, padded[i:i + len(words)], np.uint64(i + 1)) * np.uint64(pow(int(BASE), i, 2**64))
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.repeat(rows[:-1], counts)
    keep = place - first < np.repeat(runs, counts)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(runs)])
