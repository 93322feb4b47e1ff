"""Per-user jobs, sketches and delivery fan-out."""

import collections
import datetime as dt

import bruteforce as B
import duckdb
import pyarrow.parquet as pq
import pytest
from applause.plans import window_counts


@pytest.fixture(scope="module")
def odd_events(data_root):
    return B.unpack_rows(pq.read_table(f"{data_root}/odd/emoji_messages.parquet").to_pylist())


def test_distinct_reactor_estimates_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.001"
    exact = {(r.window_start, r.emoji_type): r.n_users for r in window_counts.distinct_reactors_per_window(spark, base).collect()}
    for r in window_counts.approx_distinct_reactors_per_window(spark, base).collect():
        x = exact[(r.window_start, r.emoji_type)]
        assert abs(r.n_users_est - x) <= (2 if x < 20 else 0.1 * x)
