"""The stored table that batches are merged into, and the jobs that keep one."""

import random

import pytest

from applause.plans import results, window_counts
from applause.session import fresh_dir
from applause.sources.keyed_table import KeyedTable

TOTALS = "name string, total bigint"


def add(stored, batch):
    return stored.unionByName(batch).groupBy("name").agg({"total": "sum"}).withColumnRenamed("sum(total)", "total")


def rows(table):
    return {r["name"]: r["total"] for r in table.read().collect()}


def test_batches_add_up_once(spark):
    table = KeyedTable(spark, fresh_dir(spark, "totals"), TOTALS, keys=("name",), buckets=3)
    assert rows(table) == {}
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], TOTALS)
    second = spark.createDataFrame([("b", 5), ("c", 7)], TOTALS)
    before = None
    for batch, name in ((first, "1"), (second, "2"), (first, "1"), (second, "2")):
        table.merge(batch, add, name)
        before = before or table.read()
    assert rows(table) == {"a": 1, "b": 7, None: 3, "c": 7}
    assert before.count() == 3, "a reader keeps the version it began with"


def test_a_failed_merge_changes_nothing(spark):
    table = KeyedTable(spark, fresh_dir(spark, "totals"), TOTALS, keys=("name",))
    batch = spark.createDataFrame([("a", 1)], TOTALS)
    table.merge(batch, add)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|raise"):
        table.merge(batch, lambda stored, new: add(stored, new).selectExpr("name", "if(total > 1, raise_error('raise'), total) total"))
    assert rows(table) == {"a": 1}


def test_results_come_again_in_any_order(spark, data_root):
    decoded = results.decode_results(spark, f"{data_root}/sf0.001").where("count is not null and window_start is not null")
    parts = decoded.randomSplit([1.0, 1.0, 1.0], seed=4)
    expected = sorted(map(tuple, results.current_counts(decoded).collect()), key=repr)
    table = KeyedTable(spark, fresh_dir(spark, "log"), results.RESULT_LOG, keys=("window_start", "emoji_type"))
    order = [0, 1, 2, 1, 0]
    random.Random(1).shuffle(order)
    for part in order + [2]:
        table.merge(parts[part], results.merge_results)
    assert sorted(map(tuple, results.current_counts(table.read()).collect()), key=repr) == expected


def test_recounted_windows_replace_stored_ones(spark):
    table = KeyedTable(spark, fresh_dir(spark, "results"), window_counts.RESULT, keys=("window_start",))

    def recount(*rows):
        table.merge(spark.createDataFrame([(w, w + "e", t, n) for w, t, n in rows], window_counts.RESULT), window_counts.replace_windows)
        return sorted((r.window_start, r.emoji_type, r["count"]) for r in table.read().collect())

    assert recount(("1", "a", 2), ("1", "b", 5), ("2", "a", 3), ("2", "b", 1)) == [("1", "a", 2), ("1", "b", 5), ("2", "a", 3)]
    assert recount(("1", "a", 1), ("1", "b", 6)) == [("1", "b", 6), ("2", "a", 3)]
