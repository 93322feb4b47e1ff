"""The counting service as Structured Streaming queries.

One stream of raw records feeds three queries, as the service runs them:

* a raw tap showing each record's key and value as text (append, no state);
* the changelog: running counts per (window, type) in 10 s windows sliding
  5 s with 5 s allowed lateness, counts above 1, published after every trigger
  as JSON records keyed by window and type (update mode);
* the snapshot: the whole count table, late events included, every 5 s
  (complete mode, its own checkpoint).

Each sink publishes a micro-batch once, in a folder named by its batch id, so a
retried trigger never repeats rows, and a failed write fails the trigger.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applause.functions.jsontext import decoded_text
from applause.operators.envelopes import timed, unpack
from applause.operators.windows import SLIDE, THRESHOLD, WINDOW, keep_popular, result_rows, window_counts
from applause.plans.results import encode_results
from applause.session import settings
from applause.sources.folders import publish_once

LATENESS = "5 seconds"
SNAPSHOT_EVERY = "5 seconds"
RESULT_PARTITIONS = 3
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Most partitions of the running counts. There is a count per window and type, however many events there are, and every
#: trigger stores each partition anew.
COUNT_PARTITIONS = 16
RESULT_RECORD = "window_start string, emoji_type string, key string, value string, partition_no int, msg_offset bigint"


def tap_rows(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, in full, invalid bytes shown as U+FFFD."""
    return records.select(
        "partition_no",
        "msg_offset",
        decoded_text("msg_key").alias("key"),
        decoded_text("msg_value").alias("value"),
    )


def counts(
    records: DataFrame,
    size: str = WINDOW,
    slide: str = SLIDE,
    lateness: str = LATENESS,
    above: int = THRESHOLD,
) -> DataFrame:
    """Windowed counts per type with a watermark on event time, keeping counts above ``above``.

    The stream is a topic, where each (partition, offset) is one record; a
    dump with repeated rows is compacted first (``raw_record_dedup``). Spark
    allows one watermark per chain of stateful operators, and the lateness
    cut must follow event time alone.
    """
    ev = timed(unpack(records, keep=())).withWatermark("event_time", lateness)
    return keep_popular(window_counts(ev, size=size, slide=slide), above=above)


def write_batch(folder: str):
    """A ``foreachBatch`` writer that publishes the batch as ``folder/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_once(batch, folder, batch_id)

    return write


def publish_changelog(folder: str):
    """Publish each trigger's changed groups as result records (key, JSON value with nulls kept).

    All updates of a group go to the same partition, where their offsets keep the order of the triggers.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        records = encode_results(result_rows(batch)).select(
            "*",
            F.pmod(F.hash("key"), F.lit(RESULT_PARTITIONS)).alias("partition_no"),
            (F.lit(batch_id) * F.lit(1 << 42) + F.monotonically_increasing_id()).alias("msg_offset"),
        )
        publish_once(records, folder, batch_id)

    return publish


def overwrite_snapshot(folder: str):
    """Replace the snapshot table with the whole count table of the trigger."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result_rows(batch).write.mode("overwrite").parquet(folder)

    return write


@dataclass
class ServiceRun:
    """Where one run of the counting service writes, and its queries."""

    out_dir: str
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    @property
    def changelog(self) -> str:
        return os.path.join(self.out_dir, "changelog")

    @property
    def snapshot(self) -> str:
        return os.path.join(self.out_dir, "snapshot")

    @property
    def tap(self) -> str:
        return os.path.join(self.out_dir, "tap")


def start_service(
    records: DataFrame,
    out_dir: str,
    available_now: bool = False,
    above: int = THRESHOLD,
    with_tap: bool = True,
    with_snapshot: bool = True,
) -> ServiceRun:
    """Start the tap, changelog and snapshot queries over one record stream."""
    run = ServiceRun(out_dir)
    # Records read per trigger, reported with the trigger's progress (no second read).
    observed = records.observe("input", F.count(F.lit(1)).alias("rows"))
    windowed = counts(observed, above=above)

    def trigger(w, every: str | None = None):
        if available_now:
            return w.trigger(availableNow=True)
        return w.trigger(processingTime=every) if every else w

    if with_tap:
        # The tap keeps no state; its checkpoint only lets a restarted replay resume.
        tap = (
            tap_rows(records).writeStream.outputMode("append")
            .foreachBatch(write_batch(run.tap))
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "tap"))
        )
        run.queries["tap"] = trigger(tap).start()
    changelog = (
        windowed.writeStream.outputMode("update")
        .foreachBatch(publish_changelog(run.changelog))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "changelog"))
    )
    few = {SHUFFLE_PARTITIONS: str(min(COUNT_PARTITIONS, int(records.sparkSession.conf.get(SHUFFLE_PARTITIONS))))}
    with settings(records.sparkSession, few):
        run.queries["changelog"] = trigger(changelog).start()
    if with_snapshot:
        snapshot = (
            windowed.writeStream.outputMode("complete")
            .foreachBatch(overwrite_snapshot(run.snapshot))
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "snapshot"))
        )
        with settings(records.sparkSession, few):
            run.queries["snapshot"] = trigger(snapshot, SNAPSHOT_EVERY).start()
    return run


def run_until_any_ends(spark: SparkSession, run: ServiceRun) -> None:
    """Live mode: when either counting query ends or fails, stop every query of the run.

    A failure is raised again once all queries are stopped.
    """
    counting = [q for name, q in run.queries.items() if name in ("changelog", "snapshot")]
    try:
        while all(q.isActive for q in counting):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
    finally:
        for q in run.queries.values():
            q.stop()


def finish(run: ServiceRun) -> None:
    """Replay mode: let the counting queries drain their input, then stop the tap."""
    for name in ("changelog", "snapshot", "tap"):
        q = run.queries.get(name)
        if q is not None:
            q.awaitTermination()
            q.stop()


def latest_counts(changelog: DataFrame) -> DataFrame:
    """The greatest published running total per (window, type) from changelog records."""
    value = F.from_json(
        "value", "window_start string, window_end string, emoji_type string, count bigint"
    )
    rows = changelog.select(value.alias("r")).select("r.*")
    return rows.groupBy("window_start", "window_end", "emoji_type").agg(F.max("count").alias("count"))
