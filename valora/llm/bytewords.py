"""Words of UTF-8 texts as 64-bit hashes, computed with NumPy over whole Arrow batches.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; only the letters A-Z are
lower-cased. Working on the bytes of a batch avoids one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Bytes of text handled in one NumPy step; a longer document is a step of its own.
STEP_BYTES = 1 << 20

_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)


def lower_table(blank: bytes = WHITESPACE) -> np.ndarray:
    """Byte translation: A-Z to lower case, the ``blank`` bytes to 0x20."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(blank)] = 32
    return table


LOWER = lower_table()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (xor-shift-multiply steps)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * STEP_BYTES)
            with np.errstate(over="ignore"):
                for name, base in (("up", _P), ("down", _P_INVERSE)):
                    factors = np.full(size, base, dtype=np.uint64)
                    factors[0] = 1
                    setattr(self, name, np.multiply.accumulate(factors))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string array and the offsets of its rows; a null is empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    values = texts.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data, offsets


def steps(offsets: np.ndarray, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows into ranges of about ``step_bytes`` bytes, one row at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + step_bytes, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


class WordHasher:
    """Hash the words of texts; one instance per task keeps the power tables."""

    def __init__(self, table: np.ndarray = LOWER):
        self.table = table
        self.powers = _Powers()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of the rows in order, and the number of words of each row."""
        first = int(offsets[0])
        size = int(offsets[-1]) - first
        if size == 0:
            return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
        self.powers.reach(size + 1)
        low = self.table[data[first:first + size]]
        inside = low != 32
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1] - first
        edges = edges[(edges > 0) & (edges < size)]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
        with np.errstate(over="ignore"):
            sums = np.cumsum((low.astype(np.uint64) + np.uint64(1)) * self.powers.up[:size], dtype=np.uint64)
            hashes = sums[end]
            hashes[begin > 0] -= sums[begin[begin > 0] - 1]
            hashes = mix(hashes * self.powers.down[begin] + (end - begin).astype(np.uint64))
        counts = np.diff(np.searchsorted(begin, offsets - first))
        return hashes, counts
