"""Event-time window counting.

Windows are epoch-aligned ``[start, start + size)`` intervals starting every
``slide``; with a 10 s window sliding 5 s each timed event falls in exactly two.
Counting is a plain ``groupBy(window, key)``: Spark expands each event into its
windows, counts partially on the map side and shuffles only one row per
(window, key) per task, so hot reaction types do not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applause.functions.eventtime import bound_text, slot

WINDOW = "10 seconds"
SLIDE = "5 seconds"
THRESHOLD = 1


def window_counts(
    events: DataFrame,
    size: str = WINDOW,
    slide: str = SLIDE,
    by: str | list[str] = "emoji_type",
    time_col: str = "event_time",
) -> DataFrame:
    """Count events per (window, ``by``); a null key is its own group, empty windows give nothing."""
    keys = [by] if isinstance(by, str) else list(by)
    return events.groupBy(F.window(time_col, size, slide).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("count")
    )


def pane_counts(events: DataFrame, pane: int, by: str = "emoji_type", time_col: str = "event_time") -> DataFrame:
    """Count events per ``pane`` (a number of seconds) and ``by``: every event once, however many windows hold it."""
    return events.groupBy(slot(F.col(time_col), pane * 1_000_000).alias("pane"), by).agg(F.count(F.lit(1)).alias("count"))


def combine_panes(panes: DataFrame, pane: int, size: int, slide: int, by: str = "emoji_type") -> DataFrame:
    """Counts per window of ``size`` seconds every ``slide`` seconds, from panes that divide both.

    The result is that of ``window_counts``, and the same panes serve windows of any such size.
    """
    if size % pane or slide % pane:
        raise ValueError("a window must begin and end with a pane")
    # Windows start on multiples of the slide, the last of them at or before the pane.
    last = F.floor(F.col("pane") * pane / slide)
    first = F.floor((F.col("pane") * pane - size) / slide) + 1
    start = F.explode(F.sequence(first, last)).alias("start")
    whole = panes.select(start, by, "count").groupBy("start", by).agg(F.sum("count").alias("count"))
    bounds = F.struct(
        F.timestamp_seconds(F.col("start") * slide).alias("start"), F.timestamp_seconds(F.col("start") * slide + size).alias("end")
    )
    return whole.select(bounds.alias("window"), by, "count")


def keep_popular(counts: DataFrame, above: int = THRESHOLD, col: str = "count") -> DataFrame:
    """Keep groups whose count is strictly greater than ``above``."""
    return counts.where(F.col(col) > F.lit(above))


def result_rows(counts: DataFrame, key: str = "emoji_type", value: str = "count") -> DataFrame:
    """Flatten the window into ``window_start``/``window_end`` UTC text."""
    return counts.select(
        bound_text(F.col("window.start")).alias("window_start"),
        bound_text(F.col("window.end")).alias("window_end"),
        F.col(key),
        F.col(value),
    )


def minute_start(ts: str = "event_time"):
    return F.date_trunc("minute", F.col(ts))
