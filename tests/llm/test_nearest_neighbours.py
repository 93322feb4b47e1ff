"""Nearest neighbours against all products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from applause.llm import nearest_neighbours
from applause.llm.nearest_neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def expected(rows, k):
    good = {}
    for vec_id, vector, _ in sorted((r for r in rows if r[0] is not None), key=repr):
        if vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            good[vec_id] = np.pad(np.array(vector, np.float32).astype(float), (0, 8 - len(vector)))
    result = []
    for query in good:
        if query % 3 == 0:
            ranked = sorted((-float(np.einsum("i,i->", good[query], v)), i) for i, v in good.items() if i != query)[:k]
            result += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("numbers", [200, 500_000])
def test_equals_all_products(spark, monkeypatch, numbers):
    monkeypatch.setattr(nearest_neighbours, "QUERY_NUMBERS", numbers)
    monkeypatch.setattr(nearest_neighbours, "CANDIDATE_NUMBERS", numbers)
    random.seed(3)
    # Whole numbers give many ties; one vector in four has one great number, which makes rounding coarse.
    rows = [(i, [float(random.randint(-3, 3)) * (40 if i % 4 == 0 and j == 0 else 1) for j in range(8)], 0) for i in range(120)]
    rows += [(1, rows[1][1], 0), (200, None, 0), (201, [0.0] * 8, 0), (202, [1.0, None], 0), (204, [math.nan] * 8, 0)]
    rows += [(207, [math.inf] * 8, 0), (210, [2.0, 1.0], 0), (None, [1.0] * 8, 0), (213, [], 0)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == expected(rows, 7)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], 0), (3, [2.0], 0)], SCHEMA)
    every = F.col("vec_id") % 3 == 0
    assert sorted(map(tuple, nearest(few, every).collect())) == [(0, 1, 3, 2.0), (3, 1, 0, 2.0)]
    assert nearest(few.limit(0), every).collect() == []
