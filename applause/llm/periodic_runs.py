"""Periodic runs: stretches of words that repeat with a fixed period, such as looping output or pasted boilerplate.

Documents are taken in shards. A shard's words become one text of numbers with a grammar that answers how far
two places agree. A run that is long enough for its period q holds two places q words apart of a grid over the text, so
one comparison for each period and grid place finds every run, and two extensions give its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applause.llm.grammar import Grammar

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words of a shard; only a longer document makes a larger one.
SHARD_WORDS = 300_000
#: Candidates that are extended at a time.
CANDIDATES = 1_000_000

FOUND = "n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def candidates(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where the text agrees with itself one period on, for periods that fit in ``longest`` words.

    A run of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods agrees so at as many places in a row as
    the grid is wide.
    """
    places, periods, size = [], [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        step = max(LEAST_WORDS, LEAST_PERIODS * period) - period
        found = np.flatnonzero(text[:-period:step] == text[period::step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            size += len(found)
        if size >= CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def runs_of(text: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of every run in a text of numbers, sorted; separators must differ from all others."""
    grammar = None
    found = [np.zeros((0, 3), np.int64)]
    for at, period in candidates(text, longest):
        grammar = grammar or Grammar(text)
        before = grammar.backward(at, at + period)
        length = before + period + grammar.forward(at, at + period)
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack((at - before, length, period), axis=1)[long], axis=0))
    # A multiple of a run's period extends to the same ends; the smallest comes first.
    runs = np.unique(np.concatenate(found), axis=0)
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[fresh]


def search_shard(documents: list[list[bytes]]) -> list[tuple[int, list, str]]:
    """(n_words, runs, collapsed text) for the words of each document."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in documents], np.int64)
    # One separator before each document and one after the last.
    first = np.cumsum(np.concatenate(([1], sizes + 1)))
    text = np.empty(first[-1], np.int64)
    text[first - 1] = -1 - np.arange(len(first))
    for at, words in zip(first, documents):
        text[at : at + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
    runs = runs_of(text, int(sizes.max(initial=0)))
    of = np.searchsorted(first, runs[:, 0], side="right") - 1
    ends = np.searchsorted(of, np.arange(len(documents) + 1))
    result = []
    for k, words in enumerate(documents):
        own = runs[ends[k] : ends[k + 1]] - (first[k], 0, 0)
        if len(own):
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, own[:, 0] + own[:, 2], 1)
            np.add.at(repeated, own[:, 0] + own[:, 1], -1)
            kept = np.cumsum(repeated[:-1]) == 0
            words = [w for w, keep in zip(words, kept.tolist()) if keep]
        result.append((int(sizes[k]), own.tolist(), b" ".join(words).decode()))
    return result


def _shards(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if shard and size + len(words) > SHARD_WORDS:
            yield shard
            shard, size = [], 0
        shard.append(words)
        size += len(words)
    if shard:
        yield shard


def _find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = [row for shard in _shards(texts.tolist()) for row in search_shard(shard)]
        frame = pd.DataFrame(found, columns=["n_words", "runs", "collapsed"])
        frame["runs"] = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in frame["runs"]]
        yield frame


def with_periodic_runs(docs: DataFrame, name: str = "repeats") -> DataFrame:
    """Add a column: the words of ``text``, its periodic ``runs`` and the text ``collapsed`` to their first periods.

    Words are separated by white space of ASCII. A run has at least 24 words and three periods, its period is the
    smallest, and no neighbouring word continues it; runs are sorted by start and may overlap. In the collapsed text
    one space separates the words. A null or blank text has no words, no runs and an empty collapsed text.
    """
    return docs.withColumn(name, F.pandas_udf(_find, FOUND)("text"))


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equals, null if there is none."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)
