"""User sessions kept in streaming state until the watermark has passed their end."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applause.operators.envelopes import timed, unpack
from applause.session import settings
from applause.streaming.counting import LATENESS, write_batch

SESSION_GAP = "30 seconds"
#: Joins a user's events to sessions before the shuffle, so one that sends a lot costs a row per task and session.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def final_sessions(records: DataFrame, gap: str = SESSION_GAP, lateness: str = LATENESS) -> DataFrame:
    """Sessions of a record stream, each once and in its final form; events later than ``lateness`` are left out."""
    ev = timed(unpack(records, keep=())).where(F.col("user_id").isNotNull()).withWatermark("event_time", lateness)
    sessions = ev.groupBy("user_id", F.session_window("event_time", gap).alias("session")).agg(F.count(F.lit(1)).alias("n_events"))
    return sessions.select(
        "user_id", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"), "n_events"
    )


def start_session_stream(records: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Write final sessions to ``sessions`` as they close."""
    with settings(records.sparkSession, {MERGE_EARLY: "true"}):
        writer = (
            final_sessions(records)
            .writeStream.outputMode("append")
            .foreachBatch(write_batch(f"{out_dir}/sessions"))
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "sessions"))
        )
        return (writer.trigger(availableNow=True) if available_now else writer).start()
