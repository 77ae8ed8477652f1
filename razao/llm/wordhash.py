"""Word boundaries and hashes of whole texts, computed on their UTF-8 bytes with numpy.

A polynomial prefix sum gives the hash of any byte range in constant time, so
words, their prefixes and fixed-length windows are hashed without a Python
loop. Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result; different inputs stay different."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, RUN_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of consecutive whole texts; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


class RangeHash:
    """Hashes of byte ranges of one run."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.scale = powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.scale[starts])


class Words:
    """The words of a run of texts: runs of bytes other than ASCII white space, with A-Z in lower case."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        letters = np.zeros(len(data) + 1, bool)
        letters[:-1] = ~_IS_SPACE[data]
        first = letters[:-1].copy()
        first[1:] &= ~letters[:-2]
        edges = offsets[1:-1][offsets[1:-1] < len(data)]
        first[edges] = letters[edges]
        self.starts = np.flatnonzero(first)
        last = letters[:-1] & ~letters[1:]
        edges = edges[edges > 0] - 1
        last[edges] = letters[edges]
        self.stops = np.flatnonzero(last) + 1
        self.range_hash = RangeHash(_LOWER[data])
        self.hashes = self.range_hash(self.starts, self.stops)
        #: Words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each ``length`` consecutive words, by the position of the first."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(_BASE, length + 1)[1:]):
        total += hashes[i:i + n] * factor
    return mix(total + np.uint64(length))
