"""A compressed full-text index over word sequences, searched for many patterns at once.

The Burrows-Wheeler transform of the indexed words is stored in a wavelet
matrix of packed bits.  Backward search extends a match by one word to the left
with two rank queries; here every array step extends thousands of matches.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, from one packed bit vector per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(symbols) // 64 + 1) * 64, bool)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((bit, words, np.cumsum(counts) - counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        every = np.arange(n_symbols)
        self.first = self._descend(every, np.zeros(n_symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._descend(symbol, at) - self.first[symbol]


class PassageIndex:
    """Index of passages that answers, for windows of ``width`` words, the smallest owner that holds them.

    ``words`` are the passages' word hashes end to end, ``sizes`` their lengths
    and ``owners`` one number per passage.  ``width`` must be 33 to 64.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, owners: np.ndarray, width: int):
        self.sizes, self.width = sizes, width
        passage = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(words)) + passage + 1   # one separator, symbol 0, before every passage
        known, dense = np.unique(words, return_inverse=True)
        text = np.zeros(len(words) + len(sizes) + 1, np.int64)
        text[at] = dense + 1
        self.text, self.ends = text, np.cumsum(sizes + 1)
        order, same = self._sorted(text)
        owner = np.full(len(text), np.iinfo(np.int64).max)
        owner[at] = owners[passage]
        # Suffixes with equal first words are neighbours: bounds of those equal in width - 1
        # words, and the smallest owner of those equal in width words.
        shorter = np.flatnonzero(~same(width - 1))
        sizes_of = np.diff(np.append(shorter, len(text)))
        self.low, self.high = np.repeat(shorter, sizes_of), np.repeat(shorter + sizes_of, sizes_of)
        full = np.flatnonzero(~same(width))
        self.owner = np.repeat(np.minimum.reduceat(owner[order], full), np.diff(np.append(full, len(text))))
        self.count = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(known) + 1))))
        self.wavelet = WaveletMatrix(text[order - 1], len(known) + 1)

    @staticmethod
    def _sorted(text: np.ndarray):
        """Order of all suffixes by their first 64 words, and a test for equality with the previous one."""
        n, rank, half = len(text), text, text
        order = np.argsort(text, kind="stable")
        for step in (1, 2, 4, 8, 16, 32):
            half = rank
            key = rank * (n + 1) + np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))[:n]
            order = np.argsort(key)
            sorted_key = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, sorted_key[1:] != sorted_key[:-1]))

        def same(words: int) -> np.ndarray:
            """Whether a suffix shares its first ``words`` (32 to 64) words with the one before it in order."""
            tail = np.append(half[words - 32:], np.full(words - 32, -1))[order]
            head = half[order]
            return np.append(False, (head[1:] == head[:-1]) & (tail[1:] == tail[:-1]))

        return order, same

    def first_owners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stream all passages through the index: (passage, offset, smallest owner) of every window.

        Each passage is read from its last word to its first.  Once a match is
        ``width`` words long it is reported and gives up its last word, so
        every further word costs one backward step.
        """
        lanes = np.argsort(-self.sizes, kind="stable")
        low, high = np.zeros(len(lanes), np.int64), np.full(len(lanes), len(self.text))
        found = []
        for step in range(int(self.sizes.max(initial=0))):
            lanes = lanes[:np.searchsorted(-self.sizes[lanes], -step)]
            word = self.text[self.ends[lanes] - 1 - step]
            reached = self.wavelet.rank(np.tile(word, 2), np.concatenate((low[:len(lanes)], high[:len(lanes)])))
            low, high = self.count[word] + reached[:len(lanes)], self.count[word] + reached[len(lanes):]
            if step + 1 >= self.width:
                found.append((lanes, self.sizes[lanes] - 1 - step, self.owner[low]))
                low, high = self.low[low], self.high[low]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*found))
