"""Reactions that the service loses: gaps in the topic, lost posts, and events that can be recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.eventtime import recovered_time, wire_time
from applause.functions.jsontext import decoded_text, has_scalar_element, is_json_object, json_value
from applause.operators.envelopes import events_of
from applause.plans.common import events
from applause.plans.requests import posted_events, requests, verdicts
from applause.schemas import EVENT
from applause.session import fresh_dir, use_utc
from applause.sources.topics import raw_records, raw_rows

OFFSETS_PER_RANGE = 1_000_000


def topic_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of offsets missing between a partition's records, with the append times around them.

    Records are ordered within ranges of offsets, so a hot partition spreads over many tasks. The gaps
    between ranges come from each range's first and last record.
    """
    use_utc(spark)
    record = F.struct("msg_offset", "append_ts")
    x = raw_records(spark, base_dir, "append_ts").select(
        "partition_no", F.floor(F.col("msg_offset") / OFFSETS_PER_RANGE).alias("range"), record.alias("record")
    )
    in_range = Window.partitionBy("partition_no", "range").orderBy("record")
    within = x.select("partition_no", F.lag("record").over(in_range).alias("before"), F.col("record").alias("after"))
    edges = x.groupBy("partition_no", "range").agg(F.min("record").alias("after"), F.max("record").alias("last"))
    by_range = Window.partitionBy("partition_no").orderBy("range")
    between = edges.select("partition_no", F.lag("last").over(by_range).alias("before"), "after")
    missing = F.col("after.msg_offset") - F.col("before.msg_offset") - 1
    return within.unionByName(between).where(missing > 0).select(
        "partition_no",
        (F.col("before.msg_offset") + 1).alias("first_missing"),
        (F.col("after.msg_offset") - 1).alias("last_missing"),
        missing.alias("n_missing"),
        F.col("before.append_ts").alias("before_ts"),
        F.col("after.append_ts").alias("after_ts"),
    )


def accepted_request_loss_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted reactions that the topic holds fewer or more times than they were posted.

    Both sides are counted in one aggregate over (user, type, time text), where nulls match.
    """
    group = ("user_id", "emoji_type", "ts_text")
    posted = posted_events(verdicts(requests(spark, base_dir, "content_type", "body"))).withColumn("posted", F.lit(1))
    on_topic = events(spark, base_dir, fields=group).select(*group, F.lit(0).alias("posted"))
    counts = posted.unionByName(on_topic).groupBy(*group).agg(
        F.sum("posted").alias("n_accepted"), F.sum(1 - F.col("posted")).alias("n_on_topic")
    )
    return counts.where((F.col("n_accepted") > 0) & (F.col("n_accepted") != F.col("n_on_topic")))


def recovered_events(records: DataFrame) -> DataFrame:
    """Events that the strict rules lose, with a time read from looser shapes.

    Cause 'envelope': objects in an array that also holds a number, string or boolean, or in an array under
    the key ``events`` of an object. Cause 'time': events of other records whose time text is not wire time.
    Most records give events and hide no others, so only the rest are parsed a second time, with their JSON types.
    """
    text = decoded_text("msg_value")
    v = F.col("v")
    elements = F.when(has_scalar_element(v), F.try_variant_get(v, "$", "array<variant>")).when(
        is_json_object(v), F.try_variant_get(v, "$.events", "array<variant>")
    )
    objects = F.transform("elements", lambda e: F.when(is_json_object(e), F.from_json(F.to_json(e), EVENT)))
    lost = F.col("elements").isNotNull()
    # A key may be written with escapes.
    may_have_key = ~F.col("text").startswith("[") & (F.col("text").contains("events") | F.col("text").contains("\\"))
    typed = F.when(F.col("events").isNull() | may_have_key, json_value(F.col("text")))
    exploded = (
        records.select("partition_no", "msg_offset", text.alias("text"))
        .select("partition_no", "msg_offset", "text", events_of(F.col("text")).alias("events"))
        .select("partition_no", "msg_offset", "events", typed.alias("v"))
        .select("partition_no", "msg_offset", "events", elements.alias("elements"))
        .select(
            "partition_no",
            "msg_offset",
            F.when(lost, F.lit("envelope")).otherwise(F.lit("time")).alias("cause"),
            F.posexplode(F.when(lost, objects).otherwise(F.col("events"))).alias("position", "event"),
        )
    )
    ts = F.col("event.timestamp")
    candidate = (F.col("cause") == "envelope") | wire_time(ts).isNull()
    return exploded.where(candidate).select(
        "partition_no", "msg_offset", "position", "event.user_id", "event.emoji_type",
        recovered_time(ts).alias("event_time"), "cause",
    ).where(F.col("event_time").isNotNull())


def write_backfill(recovered: DataFrame, path: str) -> None:
    """Write the backfill table; a rerun replaces it with the same rows."""
    recovered.write.mode("overwrite").parquet(path)


def lost_reaction_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backfill table of recovered events."""
    use_utc(spark)
    path = fresh_dir(spark, "backfill")
    write_backfill(recovered_events(raw_rows(spark, base_dir, "msg_value")).distinct(), path)
    return spark.read.parquet(path)
