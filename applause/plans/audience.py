"""The match as its viewers lived it: highlight moments and audience retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.eventtime import slot, slot_start
from applause.plans.common import events, timed_events
from applause.plans.window_counts import BURST_US, bursts

HALF_HOUR_US = 1_800_000_000


def highlight_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of bursts at most 30 s apart, with their peak, leading type and number of viewers.

    Events are first counted per 5 s slot, user and type. Bursts and moments both come from those counts,
    and a moment finds its events through the slots that it covers. ``top_type`` is the smallest on a tie.
    """
    per_slot = timed_events(spark, base_dir, fields=("user_id", "emoji_type", "event_time")).groupBy(
        slot(F.col("event_time"), BURST_US).alias("slot"), "user_id", "emoji_type"
    ).agg(F.count(F.lit(1)).alias("n"))
    found = bursts(per_slot.groupBy("slot").agg(F.sum("n").alias("n_events")))
    # Bursts start on multiples of 5 s: a gap between 30 and 35 s joins those 30 s apart and no others.
    moments = found.groupBy(F.session_window(slot_start(F.col("slot"), BURST_US), "32 seconds")).agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.min(F.struct(-F.col("n_events"), "slot"))["slot"].alias("peak"),
    )
    covered = moments.select("first", F.explode(F.sequence("first", "last")).alias("slot"))
    inside = per_slot.join(covered, "slot")
    per_type = inside.groupBy("first", "emoji_type").agg(F.sum("n").alias("n"))
    leading = F.min(F.when(F.col("emoji_type").isNotNull(), F.struct(-F.col("n"), "emoji_type")))["emoji_type"]
    totals = per_type.groupBy("first").agg(F.sum("n").alias("n_events"), leading.alias("top_type"))
    viewers = inside.groupBy("first").agg(F.countDistinct("user_id").alias("n_users"))
    return moments.join(totals, "first").join(viewers, "first").select(
        slot_start(F.col("first"), BURST_US).alias("moment_start"),
        slot_start(F.col("last") + 1, BURST_US).alias("moment_end"),
        "n_events",
        "n_users",
        slot_start(F.col("peak"), BURST_US).alias("peak_start"),
        "top_type",
    )


def viewer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the viewers who first react in each half hour, how many react in every later one (by broker time).

    Only distinct pairs of user and half hour are ordered, so a user who sends a lot costs no more than others.
    """
    ev = events(spark, base_dir, "append_ts").where(F.col("user_id").isNotNull())
    active = ev.select("user_id", slot(F.col("append_ts"), HALF_HOUR_US).alias("active")).distinct()
    cohorts = active.withColumn("cohort", F.min("active").over(Window.partitionBy("user_id")))
    sizes = cohorts.groupBy("cohort", "active").agg(F.count(F.lit(1)).alias("n_users"))
    # Everyone of a cohort is active in its first half hour.
    first = F.first("n_users").over(Window.partitionBy("cohort").orderBy("active"))
    return sizes.withColumn("cohort_size", first).select(
        slot_start(F.col("cohort"), HALF_HOUR_US).alias("cohort_start"),
        slot_start(F.col("active"), HALF_HOUR_US).alias("active_start"),
        "n_users",
        "cohort_size",
        (F.col("n_users") / F.col("cohort_size")).alias("retention"),
    )
