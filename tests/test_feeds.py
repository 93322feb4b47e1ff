"""Feeds that streams publish: rising totals, lost reactions and envelopes without resent ones."""

import datetime as dt
import json

import pyarrow.parquet as pq

from applause.operators.windows import combine_panes, pane_counts, window_counts
from applause.plans import common


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_panes_give_any_window(spark, data_root):
    ev = common.timed_events(spark, f"{data_root}/odd")
    panes = pane_counts(ev, pane=5).cache()
    for size, slide in ((10, 5), (60, 60), (3600, 1800), (25, 10)):
        assert same(combine_panes(panes, 5, size, slide), window_counts(ev, f"{size} seconds", f"{slide} seconds"))
