"""Hashes of all words of many texts at once, computed on the raw bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from staylens.llm.text import BLANKS, encoded

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS)] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


class RangeHasher:
    """Hash of any range of a sequence of 64-bit values, from prefix sums of a polynomial."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        powers = np.full(n, BASE, np.uint64)
        powers[0] = 1
        self.inverse = np.full(n, INVERSE, np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def hashed_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    parts = [encoded(t) for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    blank = _BLANK[data]
    change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(data) and not blank[0]:
        change = np.concatenate(([0], change))
    starts, ends = change[::2], change[1::2]
    hashes = RangeHasher(_BYTE[data])(starts, ends)
    limits = np.cumsum([len(p) + 1 for p in parts])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def slices(sizes: Sequence[int], most: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``most``; an item larger than that is alone."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > most:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield slice(begin, len(sizes))
