"""Continuously flattening the raw topic into a stored events table.

Each trigger's events are written to ``events/batch_id=N`` and its records that
yield no events to ``quarantine/batch_id=N``. The topic may deliver a record more
than once, at any time and in any order. So the keys of all records written are
stored too, by the hour of their append time, which copies share: a trigger
compares its records with the keys of the hours that it touches. Nothing is ever
too late to be written, and no state grows in memory. A retried trigger ignores its
own earlier keys and replaces its own folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applause.operators.envelopes import rejected_records, unpack
from applause.sources.topics import RECORD_KEY

WRITTEN = "partition_no int, msg_offset bigint, append_hour bigint, batch_id bigint"


def unwritten(records: DataFrame, written: DataFrame, batch_id: int) -> DataFrame:
    """Each record of a batch once, without those that other batches have written."""
    first, last = records.agg(F.min("append_hour"), F.max("append_hour")).first()
    known = written.where(F.col("append_hour").between(first, last) & (F.col("batch_id") != batch_id))
    return records.dropDuplicates(list(RECORD_KEY)).join(known, [*RECORD_KEY, "append_hour"], "left_anti")


def write_events_and_rejects(out_dir: str):
    keys_dir = os.path.join(out_dir, "written")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Writing no rows creates the folder, so the first trigger has keys to read.
        spark.createDataFrame([], WRITTEN).write.mode("append").partitionBy("append_hour", "batch_id").parquet(keys_dir)
        records = batch.withColumn("append_hour", F.floor(F.unix_seconds("append_ts") / 3600).cast("long"))
        fresh = unwritten(records, spark.read.schema(WRITTEN).parquet(keys_dir), batch_id).persist()
        try:
            unpack(fresh).write.mode("overwrite").parquet(f"{out_dir}/events/batch_id={batch_id}")
            rejected_records(fresh).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
            keys = fresh.select(*RECORD_KEY, "append_hour", F.lit(batch_id).cast("long").alias("batch_id"))
            (
                keys.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("append_hour", "batch_id")
                .parquet(keys_dir)
            )
        finally:
            fresh.unpersist()

    return write


def start_events_table(records: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start the flattening query; returns the running query."""
    writer = (
        records.select("partition_no", "msg_offset", "append_ts", "msg_value")
        .writeStream.foreachBatch(write_events_and_rejects(out_dir))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "events"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
