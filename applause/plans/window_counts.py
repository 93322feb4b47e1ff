"""Windowed reaction counts over the raw topic.

The counting service's query is ``popular_reactions_batch``: reactions per
type in 10 s windows sliding 5 s, keeping counts above 1. The other jobs here
vary the window, the threshold, the key or the input filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.eventtime import bound_text, slot, slot_start, wire_time
from applause.functions.jsontext import decoded_text, is_truthy
from applause.operators.envelopes import events_of, timed
from applause.operators.windows import combine_panes, keep_popular, pane_counts, result_rows, window_counts
from applause.plans.common import events, timed_events
from applause.schemas import RAW_FIELDS
from applause.session import fresh_dir, use_utc
from applause.sources.keyed_table import KeyedTable
from applause.sources.topics import raw_rows

BURST_US = 5_000_000
TYPE_AND_TIME = ("emoji_type", "event_time")
RESULT = "window_start string, window_end string, emoji_type string, count bigint"


def sliding_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All (window, type) counts, 10 s windows sliding 5 s, no threshold."""
    panes = pane_counts(timed_events(spark, base_dir, fields=TYPE_AND_TIME), pane=5)
    return result_rows(combine_panes(panes, pane=5, size=10, slide=5))


def popular_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counting service's result computed in batch: counts above 1."""
    return keep_popular(sliding_window_counts(spark, base_dir))


def replace_windows(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Stored results with every recounted window as it is now: groups that fell to the threshold go."""
    return stored.join(recount.select("window_start").distinct(), "window_start", "left_anti").unionByName(keep_popular(recount))


def popular_reactions_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recount of the counting service's result, merged into a stored table of results by window."""
    results = KeyedTable(spark, fresh_dir(spark, "results"), RESULT, keys=("window_start",))
    results.merge(sliding_window_counts(spark, base_dir), replace_windows)
    return results.read()


def hourly_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts above 1 in 1 h windows sliding 30 min, for match-level trends."""
    panes = pane_counts(timed_events(spark, base_dir, fields=TYPE_AND_TIME), pane=1800)
    return result_rows(keep_popular(combine_panes(panes, pane=1800, size=3600, slide=1800)))


def snapshot_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten rows of the full snapshot, ordered by window start then type (null first)."""
    rows = popular_counts(spark, base_dir)
    return rows.orderBy(F.col("window_start").asc(), F.col("emoji_type").asc_nulls_first()).limit(10)


def tumbling_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions per type per calendar minute (UTC)."""
    ev = timed_events(spark, base_dir, fields=TYPE_AND_TIME)
    return ev.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"), "emoji_type").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def minute_type_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each type's share of the minute's reactions, for the live mood chart."""
    per_type = tumbling_minute_counts(spark, base_dir)
    minute = Window.partitionBy("minute_start")
    return per_type.withColumn(
        "share", F.col("n_events").cast("double") / F.sum("n_events").over(minute)
    )


def running_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative reactions per type, minute by minute.

    The window runs over per-minute counts, so each type's partition holds at
    most one row per minute of the match, however many events there are.
    """
    per_type = tumbling_minute_counts(spark, base_dir)
    upto = (
        Window.partitionBy("emoji_type")
        .orderBy("minute_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_type.select(
        "emoji_type", "minute_start", "n_events", F.sum("n_events").over(upto).alias("running_total")
    )


def distinct_reactors_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per (window, type)."""
    ev = timed_events(spark, base_dir, fields=("user_id", *TYPE_AND_TIME))
    agg = ev.groupBy(F.window("event_time", "10 seconds", "5 seconds").alias("window"), "emoji_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )
    return agg.select(
        bound_text(F.col("window.start")).alias("window_start"),
        bound_text(F.col("window.end")).alias("window_end"),
        "emoji_type",
        "n_events",
        "n_users",
    )


def approx_distinct_reactors_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact events and an HLL estimate of distinct users per (window, type).

    A log2(K) = 12 HLL sketch has about 1.6% relative error and stays in exact
    list mode for small counts; sketches merge map-side, so no per-group user
    set is ever shuffled.
    """
    ev = timed_events(spark, base_dir, fields=("user_id", *TYPE_AND_TIME))
    agg = ev.groupBy(F.window("event_time", "10 seconds", "5 seconds").alias("window"), "emoji_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12)).alias("n_users_est"),
    )
    return agg.select(
        bound_text(F.col("window.start")).alias("window_start"),
        bound_text(F.col("window.end")).alias("window_end"),
        "emoji_type",
        "n_events",
        F.col("n_users_est").cast("bigint").alias("n_users_est"),
    )


def top3_emoji_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most used non-null types in each window (ties by type, code point order)."""
    counts = sliding_window_counts(spark, base_dir).where(
        F.col("emoji_type").isNotNull()
    )
    rank = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("emoji_type").asc())
    ranked = counts.withColumn("rank", F.row_number().over(rank))
    return ranked.where(F.col("rank") <= 3).select(
        "window_start", F.col("rank").cast("int"), "window_end", "emoji_type", "count"
    )


def deduplicated_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts above 1 where an event repeated by resent envelopes counts once.

    Two events are the same when user, type and time text match (nulls equal).
    """
    ev = timed_events(spark, base_dir).select("user_id", "emoji_type", "ts_text", "event_time")
    return result_rows(keep_popular(window_counts(ev.distinct())))


def validated_popular_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts above 1 over events that pass the ingest rule: all three fields present and truthy.

    The value is parsed twice in the same projection: once with the typed event
    schema (which decides the events, as everywhere else) and once with variant
    fields, which keep JSON types so that ``0`` and ``"0"`` can be told apart.
    """
    use_utc(spark)
    rows = raw_rows(spark, base_dir, "msg_value")
    text = decoded_text("msg_value")
    pairs = F.arrays_zip(
        events_of(text).alias("event"), F.from_json(text, RAW_FIELDS).alias("raw")
    )
    exploded = rows.select("partition_no", "msg_offset", F.posexplode(pairs).alias("position", "p"))
    ok = (
        is_truthy(F.to_json(F.col("p.raw.user_id")))
        & is_truthy(F.to_json(F.col("p.raw.emoji_type")))
        & is_truthy(F.to_json(F.col("p.raw.timestamp")))
    )
    ev = exploded.where(ok).select(
        "partition_no",
        "msg_offset",
        "position",
        F.col("p.event.emoji_type").alias("emoji_type"),
        wire_time(F.col("p.event.timestamp")).alias("event_time"),
    ).distinct()
    return result_rows(keep_popular(window_counts(timed(ev))))


def flood_user_windows(ev: DataFrame, above: int = 20) -> DataFrame:
    """(user, 10 s window) pairs with more than ``above`` events of any type."""
    users = ev.where(F.col("user_id").isNotNull())
    counts = users.groupBy(
        "user_id", F.window("event_time", "10 seconds", "5 seconds").alias("window")
    ).agg(F.count(F.lit(1)).alias("n_events"))
    return counts.where(F.col("n_events") > above)


def flood_users_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users sending more than 20 reactions within one 10 s window."""
    flood = flood_user_windows(timed_events(spark, base_dir, fields=("user_id", *TYPE_AND_TIME)))
    return flood.select("user_id", bound_text(F.col("window.start")).alias("window_start"), "n_events")


def bot_filtered_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts above 1 with every flooding user's events removed (null users stay).

    The anti join is planned by AQE from runtime sizes: broadcast when the
    flood list is small, a skew-split shuffle join otherwise.
    """
    ev = timed_events(spark, base_dir, fields=("user_id", *TYPE_AND_TIME)).select("user_id", "emoji_type", "event_time")
    flooders = flood_user_windows(ev).select("user_id").distinct()
    kept = ev.join(flooders, on="user_id", how="left_anti")
    return result_rows(keep_popular(window_counts(kept)))


def bursts(per_slot: DataFrame, min_events: int = 50, factor: float = 3.0, lookback: int = 60) -> DataFrame:
    """Slots with at least ``min_events`` events and ``factor`` times the mean of the ``lookback`` slots before.

    Every slot's count is sent forward to the next ``lookback`` slots and summed there: a distributed
    aggregate, with no global ordered window.
    """
    ahead = per_slot.select(
        F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + lookback)).alias("slot"), "n_events"
    )
    trailing = ahead.groupBy("slot").agg(F.sum("n_events").alias("before"))
    mean = F.coalesce(F.col("before"), F.lit(0)).cast("double") / F.lit(float(lookback))
    joined = per_slot.where(F.col("n_events") >= min_events).join(trailing, "slot", "left")
    return joined.select("slot", "n_events", mean.alias("trailing_mean")).where(
        F.col("n_events").cast("double") >= F.lit(factor) * F.col("trailing_mean")
    )


def reaction_burst_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s slots with at least 50 events and three times the mean of the five minutes before."""
    ev = timed_events(spark, base_dir, fields=TYPE_AND_TIME)
    per_slot = ev.groupBy(slot(F.col("event_time"), BURST_US).alias("slot")).agg(F.count(F.lit(1)).alias("n_events"))
    return bursts(per_slot).select(
        slot_start(F.col("slot"), BURST_US).alias("bucket_start"), "n_events", "trailing_mean"
    )
