"""Longest common extensions in a text of numbers, answered by a grammar built by recompression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Spreads the two roles in pairs over the symbols of a level.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: A text of so few symbols is compared one by one.
SMALLEST = 8


@dataclass
class Level:
    """One stage of the grammar: its symbols, which parent holds each, and where each parent's symbols begin and end.

    With ``repeats``, a parent's symbols are all the same; without, there are two of them at most.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    end: np.ndarray
    repeats: bool


def _level(symbols: np.ndarray, starts: np.ndarray, repeats: bool) -> Level:
    """A stage whose parents begin where ``starts`` is true."""
    first = np.flatnonzero(starts)
    return Level(symbols, np.cumsum(starts) - 1, first, np.append(first[1:], len(symbols)), repeats)


def _names(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs."""
    return pd.factorize(high * (int(low.max()) + 1) + low)[0]


def _blocks(symbols: np.ndarray) -> tuple[Level, np.ndarray]:
    """Every stretch of one repeated symbol becomes one symbol."""
    starts = np.concatenate(([True], symbols[1:] != symbols[:-1]))
    level = _level(symbols, starts, True)
    return level, _names(symbols[level.first], level.end - level.first)


def _pairs(symbols: np.ndarray, turn: int) -> tuple[Level, np.ndarray]:
    """Two neighbours become one symbol if the first is a left and the second a right symbol.

    Every symbol is one or the other wherever it stands, so equal passages are cut alike. Of the two ways to name the
    sides, the one that makes more pairs is taken.
    """
    mixed = (symbols.astype(np.uint64) + np.uint64(turn + 1)) * MIX
    right = (mixed >> np.uint64(40) & np.uint64(1)).astype(bool)
    joined = ~right[:-1] & right[1:]
    other = right[:-1] & ~right[1:]
    if other.sum() > joined.sum():
        joined = other
    level = _level(symbols, np.concatenate(([True], ~joined)), False)
    second = np.zeros(len(level.first), np.int64)
    paired = level.end - level.first == 2
    second[paired] = symbols[level.first[paired] + 1] + 1
    return level, _names(symbols[level.first], second)


class Grammar:
    """A text in which every separator (a number of its own) ends all extensions.

    Blocks and pairs are replaced in turn. On each stage equal symbols stand for equal passages, and equal passages are
    cut alike but for their ends. So two places are compared by one symbol a stage, first up to larger symbols
    and, from the first difference, down again to single words.
    """

    def __init__(self, text: np.ndarray):
        """``text`` begins and ends with a separator."""
        self._levels: list[Level] = []
        symbols, turn = pd.factorize(text)[0], 0
        while len(symbols) > SMALLEST:
            level, symbols = _blocks(symbols)
            self._levels.append(level)
            level, symbols = _pairs(symbols, turn)
            self._levels.append(level)
            turn += 1
        self._top = symbols
        self._mirrored = [self._mirror(level) for level in self._levels]

    @staticmethod
    def _mirror(level: Level) -> Level:
        size, parents = len(level.symbols), len(level.first)
        return Level(
            level.symbols[::-1], parents - 1 - level.parent[::-1], size - level.end[::-1], size - level.first[::-1], level.repeats
        )

    def forward(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many numbers are equal from each place ``x`` and its ``y`` on."""
        return self._extend(self._levels, self._top, x, y)

    def backward(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many numbers are equal just before each place ``x`` and its ``y``."""
        last = len(self._levels[0].symbols if self._levels else self._top) - 1
        return self._extend(self._mirrored, self._top[::-1], last - (x - 1), last - (y - 1))

    @staticmethod
    def _step(level: Level, x: np.ndarray, y: np.ndarray) -> np.ndarray | int:
        """How far two places with the same symbol agree for sure: to the nearer end of a block, or that symbol alone."""
        if not level.repeats:
            return 1
        return np.minimum(level.end[level.parent[x]] - x, level.end[level.parent[y]] - y)

    def _extend(self, levels: list[Level], top: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        start, x, y = x, x.copy(), y.copy()
        stopped = np.full(len(x), len(levels))
        on = np.arange(len(x))
        for k, level in enumerate(levels):
            if not len(on):
                break
            a, b = x[on], y[on]
            equal = level.symbols[a] == level.symbols[b]
            inside = (level.first[level.parent[a]] != a) | (level.first[level.parent[b]] != b)
            move = np.flatnonzero(inside & equal)
            step = self._step(level, a[move], b[move])
            a[move] += step
            b[move] += step
            above_a, above_b = level.parent[a], level.parent[b]
            rises = equal & (level.first[above_a] == a) & (level.first[above_b] == b)
            stopped[on[~rises]] = k
            x[on] = np.where(rises, above_a, a)
            y[on] = np.where(rises, above_b, b)
            on = on[rises]
        while len(on):
            on = on[top[x[on]] == top[y[on]]]
            x[on] += 1
            y[on] += 1
        for k in range(len(levels) - 1, -1, -1):
            level = levels[k]
            on = np.flatnonzero(stopped > k)
            a, b = level.first[x[on]], level.first[y[on]]
            same = np.flatnonzero(level.symbols[a] == level.symbols[b])
            step = self._step(level, a[same], b[same])
            a[same] += step
            b[same] += step
            x[on], y[on] = a, b
        return x - start
