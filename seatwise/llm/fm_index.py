"""A compressed full-text index over a sequence of word hashes.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix of
packed bits.  Backward search extends many patterns by one word each at a
time.  The number of the least document in any range of suffixes comes from a
sparse table, so a search can stop as soon as no earlier document is left.
"""

from __future__ import annotations

import numpy as np


class RankBits:
    """Packed bits with the number of ones before every 64th."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words)
        self.before = np.cumsum(ones, dtype=np.int32) - ones
        self.zeros = len(bits) - int(ones.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


def suffix_order(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``depth`` codes or more, and their ranks, by prefix doubling."""
    rank, size = codes.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:len(rank) - size] = rank[size:] + 1
        key = rank * np.int64(len(rank) + int(codes.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty_like(rank)
        rank[order] = fresh
        size *= 2
        if size >= depth or fresh[-1] == len(rank) - 1:
            return order, rank


class FmIndex:
    """Index over texts of word hashes, each with a document number."""

    def __init__(self, texts: list[np.ndarray], numbers: np.ndarray, depth: int):
        sizes = np.array([len(t) for t in texts])
        words = np.concatenate(texts)
        self.words, codes = np.unique(words, return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        sequence = np.zeros(len(words) + len(texts), np.int64)
        inside = np.ones(len(sequence), bool)
        inside[ends] = False
        sequence[inside] = codes + 1
        order, _ = suffix_order(sequence, depth)
        last = sequence[order - 1]
        counts = np.bincount(sequence, minlength=len(self.words) + 2)
        self.first = np.cumsum(counts) - counts
        self.size = len(sequence)
        self.levels = []
        for bit in reversed(range(int(len(self.words) + 1).bit_length())):
            bits = (last >> bit & 1).astype(np.uint8)
            self.levels.append((bit, RankBits(bits)))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        least = np.repeat(numbers, sizes + 1)[order]
        self.least = [least]
        while len(least) > 1 << len(self.least):
            half = 1 << len(self.least) - 1
            least = np.minimum(self.least[-1][:-half], self.least[-1][half:])
            self.least.append(least)

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Codes of word hashes; 0 for words that the index lacks."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, 0)

    def extend(self, low: np.ndarray, high: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after putting a word before each pattern; empty if low == high."""
        base = np.zeros_like(low)
        for bit, ranks in self.levels:
            one = (codes >> bit & 1).astype(bool)
            ends = [ranks.rank(x) for x in (base, low, high)]
            base, low, high = (np.where(one, ranks.zeros + r, x - r) for x, r in zip((base, low, high), ends))
        return self.first[codes] + low - base, self.first[codes] + high - base

    def least_number(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Least document number in each non-empty range of suffixes."""
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), self.least[0].dtype)
        for depth in np.unique(level):
            at = np.flatnonzero(level == depth)
            out[at] = np.minimum(self.least[depth][low[at]], self.least[depth][high[at] - (1 << int(depth))])
        return out

    def covered(self, texts: list[np.ndarray], numbers: np.ndarray, length: int) -> list[np.ndarray]:
        """For each text, which words lie in ``length`` words that an earlier document has.

        A window is matched from its last word backwards.  Where that breaks
        off, no window holding the matched part can occur, so the next one
        starts behind the break.  Behind a window that was found, the farthest
        one that still touches it is tried first.
        """
        sizes = np.array([len(t) for t in texts])
        offset = np.cumsum(sizes) - sizes
        codes = self.encode(np.concatenate(texts))
        change = np.zeros(len(codes) + 1, np.int64)
        last = sizes - length
        text = np.flatnonzero(last >= 0)
        start = np.zeros(len(text), np.int64)
        floor = np.full(len(text), -1)  # start of the last window found, while going back towards it
        while len(text):
            stop = self._break_off(codes, offset[text] + start, numbers[text], length) - offset[text]
            found = stop < start
            hit = text[found]
            np.add.at(change, offset[hit] + start[found], 1)
            np.add.at(change, offset[hit] + start[found] + length, -1)
            back = ~found & (floor >= 0)
            # Going back has come to the window found before: go on behind the break of the farthest try.
            done = back & (start - 1 <= floor)
            jump = np.where(found, np.minimum(start + length, last[text]), np.where(back & ~done, start - 1, stop + 1))
            floor_next = np.where(found, start, np.where(back & ~done, floor, -1))
            jump = np.where(done, np.minimum(floor + length, last[text]) + 1, jump)
            ended = found & (start >= last[text]) | (jump > last[text])
            text, start, floor = text[~ended], jump[~ended], floor_next[~ended]
        inside = np.cumsum(change[:-1]) > 0
        return [inside[a:a + n] for a, n in zip(offset, sizes)]

    def _break_off(self, codes: np.ndarray, start: np.ndarray, numbers: np.ndarray, length: int) -> np.ndarray:
        """Where matching each window backwards breaks off; one before its start if it does not."""
        out = start - 1
        active = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size)
        for step in range(length - 1, -1, -1):
            code = codes[start[active] + step]
            low, high = self.extend(low, high, code)
            alive = (code > 0) & (high > low)
            alive[alive] = self.least_number(low[alive], high[alive]) < numbers[active[alive]]
            out[active[~alive]] = start[active[~alive]] + step
            active, low, high = active[alive], low[alive], high[alive]
            if not len(active):
                break
        return out
