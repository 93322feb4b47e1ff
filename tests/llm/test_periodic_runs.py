"""Periodic runs and common extensions against plain loops."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from applause.llm.grammar import Grammar
from applause.llm.periodic_runs import search_shard, strongest, with_periodic_runs

pieces = st.lists(st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 14)), max_size=6)
documents = pieces.map(lambda parts: [c.encode() for c in "".join(part * times for part, times in parts)])


def plain_runs(words: list) -> list[list[int]]:
    runs, known = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period) and (start, length) not in known:
                known.add((start, length))
                runs.append([start, length, period])
            start = end + 1
    return sorted(runs)


@settings(max_examples=150, deadline=None)
@given(st.lists(documents, min_size=1, max_size=4))
def test_all_runs_are_found(shard):
    for words, (n_words, runs, collapsed) in zip(shard, search_shard(shard)):
        expected = plain_runs(words)
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (n_words, runs) == (len(words), expected)
        assert collapsed == " ".join(w.decode() for i, w in enumerate(words) if i not in repeated)


@settings(max_examples=100, deadline=None)
@given(st.text("ab", min_size=2, max_size=200), st.data())
def test_extensions(text, data):
    numbers = np.array([-1, *map(ord, text), -2])
    x, y = sorted(data.draw(st.lists(st.integers(1, len(text)), min_size=2, max_size=2, unique=True)))
    after = next(k for k in range(len(text) + 2) if numbers[x + k] != numbers[y + k])
    before = next(k for k in range(len(text) + 2) if numbers[x - 1 - k] != numbers[y - 1 - k])
    grammar = Grammar(numbers)
    assert grammar.forward(np.array([x]), np.array([y]))[0] == after
    assert grammar.backward(np.array([x]), np.array([y]))[0] == before


def test_odd_documents(spark):
    loop = "so it goes " * 5000
    rows = [(1, None), (2, ""), (3, " \n "), (4, loop), (4, loop), (5, "no break " * 30), (6, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "runs")
    found = with_periodic_runs(docs).select("runs", "repeats", strongest(F.col("repeats.runs")).alias("best")).collect()
    assert [(r.repeats.n_words, r.repeats.collapsed) for r in found] == [
        (0, ""), (0, ""), (0, ""), (15000, "so it goes"), (15000, "so it goes"), (30, "no break"), (2, "one two"),
    ]
    assert [r.best and tuple(r.best) for r in found][3:] == [(0, 15000, 3), (0, 15000, 3), (0, 30, 1), None]
    assert with_periodic_runs(docs.limit(0)).count() == 0
