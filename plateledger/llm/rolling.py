"""Rabin-Karp hashes over many texts at once, as whole-array operations.

An Arrow column of texts is one run of UTF-8 bytes with offsets. A prefix sum of
``value * base**position`` (modulo 2**64) gives the hash of any span with one
subtraction and one multiplication, so neither words nor windows need a loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Roller:
    """One family of rolling hashes; rollers with different seeds are independent."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.table = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.base = int(rng.integers(1 << 61, 1 << 62)) * 8 + 3 & _MASK
        self.inverse = pow(self.base, -1, 1 << 64)
        self._up = np.ones(1, dtype=np.uint64)
        self._down = np.ones(1, dtype=np.uint64)

    def _powers(self, size: int) -> None:
        while len(self._up) < size:
            n = len(self._up)
            self._up = np.concatenate([self._up, self._up * np.uint64(pow(self.base, n, 1 << 64))])
            self._down = np.concatenate([self._down, self._down * np.uint64(pow(self.inverse, n, 1 << 64))])

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums from which ``spans`` takes the hash of any span of ``values``."""
        self._powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._up[: len(values)], out=sums[1:])
        return sums

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self._down[starts])

    def windows(self, prefix: np.ndarray, length: int) -> np.ndarray:
        """Hash of the window of ``length`` values at every position."""
        n = max(len(prefix) - length, 0)
        return mix((prefix[length : length + n] - prefix[:n]) * self._down[:n])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset of each row; a null text is empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word.

    Words are runs without ASCII white space; no word crosses two rows.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SEPARATORS[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        if len(out) <= step:
            return out[:0]
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out
