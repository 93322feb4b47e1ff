"""Reaction volume forecast: reactions per minute for the next ten minutes.

Excitement bursts and fades. The forecast learns from the whole match how a
minute as busy as the latest one went on: it is the median volume that
followed such minutes, for each number of minutes ahead. Minutes are equally busy when their
volumes share a power of two. The series holds one row per minute,
however many reactions there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.plans.common import events

HORIZON_MINUTES = 10
MIN_EXAMPLES = 3


def minute_volume(ev: DataFrame, ts: str = "append_ts") -> DataFrame:
    """Events per arrival minute."""
    return ev.groupBy(F.date_trunc("minute", ts).alias("minute_start")).agg(F.count(F.lit(1)).alias("n_events"))


def rhythm_forecast(per_minute: DataFrame, horizon: int = HORIZON_MINUTES) -> DataFrame:
    """Forecast ``horizon`` minutes after the last one; minutes without events count as zero.

    ``n_examples`` is how many equally busy minutes were followed that far. With fewer than
    ``MIN_EXAMPLES``, the forecast is the median of all minutes.
    """
    minute = (F.unix_seconds("minute_start") / 60).cast("bigint")
    counted = per_minute.select(minute.alias("minute"), "n_events")
    span = counted.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    series = (
        span.select("last", F.explode(F.sequence("first", "last")).alias("minute"))
        .join(counted, "minute", "left")
        .select("last", "minute", F.coalesce("n_events", F.lit(0)).alias("n"))
        .withColumn("busy", F.floor(F.log2(F.col("n") + 1)))
    )
    latest = series.where("minute = last").select("last", F.col("busy").alias("busy_now"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    followed = series.select("busy", "minute", steps.alias("horizon")).withColumn(
        "minute", F.col("minute") + F.col("horizon")
    ).join(series.select("minute", "n"), "minute")
    examples = followed.join(latest.select(F.col("busy_now").alias("busy")), "busy").groupBy("horizon").agg(
        F.median("n").alias("after"), F.count(F.lit(1)).alias("n_examples")
    )
    usual = series.groupBy("last").agg(F.median("n").alias("usual"))
    ahead = usual.select("last", "usual", steps.alias("horizon")).join(examples, "horizon", "left")
    return ahead.select(
        F.timestamp_seconds((F.col("last") + F.col("horizon")) * 60).alias("minute_start"),
        "horizon",
        F.when(F.col("n_examples") >= MIN_EXAMPLES, F.col("after")).otherwise(F.col("usual")).alias("forecast_events"),
        F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
    )


def reaction_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast reactions per minute for the ten minutes after the last arrival minute."""
    return rhythm_forecast(minute_volume(events(spark, base_dir, "append_ts")))
