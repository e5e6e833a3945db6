"""Vectorised work on the bytes of many texts at once, for code that runs on Arrow batches.

A column of texts is one byte array with offsets.  Batches are worked off in
blocks of a few megabytes, so that memory doesn't depend on the batch size;
only a single longer text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_inverse = pow(_BASE, -1, 1 << 64)


def _powers_of(base: int) -> np.ndarray:
    factors = np.full(BLOCK, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_powers, _inverses = _powers_of(_BASE), _powers_of(_inverse)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets from 0) for runs of rows of about ``size`` bytes."""
    data, offsets = utf8(column)
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``; starts and ends must not decrease.

    All come from one running polynomial sum, so the cost doesn't depend on
    how long the spans are or whether they overlap.
    """
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    carry, scale, unscale = 0, 1, 1
    back = np.ones(len(starts), np.uint64)
    for a in range(0, len(data) + 1, BLOCK):
        part = data[a:a + BLOCK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _powers[:len(part)], out=sums[1:])
        sums = sums * np.uint64(scale) + np.uint64(carry)
        for positions, values in ((starts, at_start), (ends, at_end)):
            i, j = np.searchsorted(positions, [a, a + BLOCK])
            values[i:j] = sums[positions[i:j] - a]
        i, j = np.searchsorted(starts, [a, a + BLOCK])
        back[i:j] = _inverses[starts[i:j] - a] * np.uint64(unscale)
        carry = int(sums[-1])
        scale, unscale = scale * pow(_BASE, BLOCK, 1 << 64) & _MASK, unscale * pow(_inverse, BLOCK, 1 << 64) & _MASK
    return mix((at_end - at_start) * back + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space); none crosses a text's end."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
