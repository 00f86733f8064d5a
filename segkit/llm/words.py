"""Word boundaries and word hashes of whole Arrow text columns, computed with numpy.

A word is a longest run of bytes other than space and the control characters
0x09 to 0x0D.  Hashes are 64-bit and depend on the word's bytes alone, so they
agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BYTE_CODES[~_IS_WORD] = 0


class Words(NamedTuple):
    """Words of some consecutive texts; ``first[i]:first[i + 1]`` are the words of text i."""

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 19) -> Iterator[Words]:
    """Cut a string array into runs of rows of about ``chunk_bytes`` and find their words.

    A text longer than that makes a run of its own.  Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    null = np.asarray(texts.is_null())
    power, inverse = _powers(_BASE, 1), _powers(_BASE_INVERSE, 1)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        at = offsets[row:stop + 1] - offsets[row]
        piece = data[offsets[row]:offsets[stop]]
        if len(piece) > len(power):
            power, inverse = _powers(_BASE, len(piece)), _powers(_BASE_INVERSE, len(piece))
        word = np.concatenate([[False], _IS_WORD[piece], [False]])
        edge = word[1:] != word[:-1]
        edge[at] |= word[at] & word[at + 1]  # two texts that touch: one word ends and the next starts
        cut = np.flatnonzero(edge)
        inside = word[cut + 1]
        start = cut[inside]
        end = np.append(cut[1:], len(piece))[inside]
        if len(start):
            sums = np.add.reduceat(_BYTE_CODES[piece] * power[:len(piece)], start)
            hashes = mix(sums * inverse[start] + (end - start).astype(np.uint64))
        else:
            hashes = np.zeros(0, np.uint64)
        first = np.searchsorted(start, at)
        first[-1] = len(start)
        if null[row:stop].any():  # nulls normally hold no bytes; make sure of it
            keep = ~np.repeat(null[row:stop], np.diff(first))
            counts = np.where(null[row:stop], 0, np.diff(first))
            start, end, hashes = start[keep], end[keep], hashes[keep]
            first = np.concatenate([[0], np.cumsum(counts)])
        yield Words(slice(row, stop), piece, start, end, first, hashes)
        row = stop


def windows(words: Words, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n - size + 1, np.uint64)
    step = np.uint64((_BASE * 2 * (salt + 1) + 1) % (1 << 64))
    for j in range(size):
        total *= step
        total += words.hashes[j:n - size + 1 + j]
    left = np.repeat(words.first[1:], np.diff(words.first))[:n - size + 1] - np.arange(n - size + 1)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at
