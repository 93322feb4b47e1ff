"""A full-text index over sequences of word numbers."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class FMIndex:
    """Finds patterns in ``text``, an array of numbers in which 0 separates passages.

    The Burrows-Wheeler transform is kept as a wavelet matrix, whose ranks narrow the range of matching
    suffixes for one more symbol at a time, from a pattern's end. Positions are kept for every eighth symbol and for
    the first of each passage; other rows walk back to one of those. Numbers take 32 bits where they can, as the
    arrays are as long as the text.
    """

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int32)
        suffixes = self._sorted_suffixes(text)
        self._levels = max(1, int(text.max()).bit_length())
        self._before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << self._levels))))
        previous = text[suffixes - 1]  # of the first suffix: the closing separator
        self._ones, self._zeros, column = [], [], previous
        for level in range(self._levels - 1, -1, -1):
            bit = (column >> level & 1).astype(bool)
            self._ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))))
            self._zeros.append(int(len(bit) - bit.sum()))
            column = np.concatenate((column[~bit], column[bit]))
        self._previous = previous
        self._sampled = (suffixes % SAMPLE_EVERY == 0) | (previous == 0)
        self._sample_rank = np.cumsum(self._sampled, dtype=np.int32) - 1
        self._samples = suffixes[self._sampled]

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Prefix doubling. Each separator counts as a symbol of its own, so no comparison passes it.

        The first sort compares as many symbols at once as one number holds. Later ones take only suffixes that are still
        equal to others, each ranked by the place where its group of equals starts.
        """
        n = len(text)
        gaps = np.flatnonzero(text == 0)
        symbols = text + len(gaps)
        symbols[gaps] = np.arange(len(gaps))
        bits = int(symbols.max() + 1).bit_length()
        width = max(1, 63 // bits)
        key = np.zeros(n + width, np.int64)
        for ahead in range(width):
            key[: max(0, n - ahead)] |= (symbols[ahead:].astype(np.int64) + 1) << (width - 1 - ahead) * bits
        del symbols
        key = key[:n]
        order = np.argsort(key, kind="stable").astype(np.int32)
        rank = np.empty(n, np.int32)
        at, sorted_keys = np.arange(n, dtype=np.int32), key[order]
        del key
        while True:
            # ``at`` are the open places of ``order``; a group starts where the sorted key changes.
            fresh = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
            rank[order[at]] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at), dtype=np.int32), 0))]
            alone = fresh & np.append(fresh[1:], True)
            at = at[~alone]
            if not len(at):
                return order
            open_suffixes = order[at]
            later = open_suffixes.astype(np.int64) + width
            key = rank[open_suffixes].astype(np.int64) * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            order[at], sorted_keys = open_suffixes[by_key], key[by_key]
            del later, key, by_key
            width *= 2

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        first = np.zeros(len(rows), np.int64)
        for k in range(self._levels):
            one = (symbols >> (self._levels - 1 - k) & 1).astype(bool)
            ones = self._ones[k]
            rows = np.where(one, self._zeros[k] + ones[rows], rows - ones[rows])
            first = np.where(one, self._zeros[k] + ones[first], first - ones[first])
        return rows - first

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one row of the suffixes that begin with each pattern (a row of ``patterns``)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self._previous), np.int64)
        for back in range(1, patterns.shape[1] + 1):
            on = np.flatnonzero((back <= lengths) & (low < high))
            symbols = patterns[on, lengths[on] - back]
            known = symbols < 1 << self._levels
            high[on[~known]] = low[on[~known]]
            on, symbols = on[known], symbols[known]
            low[on] = self._before[symbols] + self._rank(symbols, low[on])
            high[on] = self._before[symbols] + self._rank(symbols, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        at, steps = rows.astype(np.int64), np.zeros(len(rows), np.int64)
        on = np.flatnonzero(~self._sampled[at])
        while len(on):
            symbols = self._previous[at[on]]
            at[on] = self._before[symbols] + self._rank(symbols, at[on])
            steps[on] += 1
            on = on[~self._sampled[at[on]]]
        return self._samples[self._sample_rank[at]] + steps
