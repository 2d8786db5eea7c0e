"""Helpers for Arrow batches inside tasks: bounded slices and word hashes without Python loops over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_HASH_BLOCK = 1 << 20
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[9, 10, 11, 12, 13, 32]] = True


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the n + 1 row offsets of a string array; null rows are empty."""
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of a slice stays near ``max_bytes`` (one longer text is a slice)."""
    for batch in batches:
        offsets = string_buffers(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random odd code per byte; upper- and lower-case ASCII letters share theirs.
_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: np.ndarray | None = None


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if _POWERS is None or len(_POWERS) < n:
        _POWERS = np.cumprod(np.full(max(n, _HASH_BLOCK), _BASE, np.uint64))
    return _POWERS[:n]


class Words:
    """Words of a slice of texts: hashes, byte ranges and the row each belongs to.

    Words are separated by ASCII white space and compared without regard to
    the case of ASCII letters. ``first[i]:first[i + 1]`` are the words of row
    ``i``; ``begin`` and ``end`` are byte positions within the whole slice.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = string_buffers(texts)
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(_SEPARATORS[self.data], out=inside[:-1])
        starts, stops = inside[:-1].copy(), inside[:-1].copy()
        starts[1:] &= ~inside[:-2]
        stops &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.begin = np.flatnonzero(starts)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.begin, self.offsets)
        self.hashes = np.empty(len(self.begin), np.uint64)
        at = 0
        while at < len(self.begin):
            to = max(at + 1, int(np.searchsorted(self.end, self.begin[at] + _HASH_BLOCK, "right")))
            self.hashes[at:to] = self._hash(at, to)
            at = to

    def _hash(self, at: int, to: int) -> np.ndarray:
        """Polynomial hashes: differences of running sums, with the position's power taken out."""
        low, high = self.begin[at], self.end[to - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        powers = _powers(high - low + 1)
        np.cumsum(_CODES[self.data[low:high]] * powers[:-1], out=sums[1:])
        total = sums[self.end[at:to] - low] - sums[self.begin[at:to] - low]
        # Multiplying by base ** (length - position) keeps all words comparable.
        return mix(total * powers[-1 - (self.begin[at:to] - low)] * _inverse_power(int(high - low)))


def _inverse_power(n: int) -> np.uint64:
    return np.uint64(pow(pow(_BASE, -1, 1 << 64), n, 1 << 64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word hashes, by its first word (runs may cross rows)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, width = hashes.copy(), 1
    result, covered = None, 0
    # Doubling: a run of any size is put together from runs of power-of-two sizes.
    while True:
        if size & width:
            result = out[:n].copy() if result is None else mix(
                result * np.uint64(_BASE) + out[covered:covered + n])
            covered += width
        if covered == size:
            return result
        out = mix(out[:-width] * np.uint64(_BASE) + out[width:])
        width *= 2
