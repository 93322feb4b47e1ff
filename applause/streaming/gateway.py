"""The ingest gateway as a stream: posted requests become envelopes on the event topic.

A server packs the reactions that arrive within the same half second. A trigger may end within such an interval, so the requests of its
last one wait for the next trigger. They are stored with the trigger's output, which makes a repeated trigger
give the same envelopes. A row without a request id only tells the time; it closes the intervals before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applause.functions.eventtime import micros
from applause.plans.requests import FLUSH_MS, REQUEST, REQUEST_COLUMNS, event_json, pack_envelopes, verdicts
from applause.sources.folders import publish_once

EVENT_TOPIC_PARTITIONS = 8


def envelope_records(envelopes: DataFrame, batch_id: int) -> DataFrame:
    """Envelopes as records of the event topic, those of one server in one partition."""
    return envelopes.select(
        F.pmod(F.hash("ingest_node"), F.lit(EVENT_TOPIC_PARTITIONS)).alias("partition_no"),
        (F.lit(batch_id) * F.lit(1 << 42) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.timestamp_micros(micros(F.col("flush_start")) + FLUSH_MS * 1000).alias("append_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("envelope").cast("binary").alias("msg_value"),
    )


def _gateway_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        waiting = f"{out_dir}/waiting"
        rows = batch
        if batch_id:
            rows = rows.unionByName(batch.sparkSession.read.schema(REQUEST).parquet(f"{waiting}/batch_id={batch_id - 1}"))
        # Bodies are parsed here, once for all that is written below. A trigger reads one small file, which few tasks could
        # share, so its rows are dealt to all; copies of a request stay together.
        tasks = 2 * batch.sparkSession.sparkContext.defaultParallelism
        judged = verdicts(rows.repartition(tasks, "request_id")).withColumn("event", F.when(F.col("accepted"), event_json())).drop("body_json")
        rows = judged.withColumn("flush", F.floor(micros(F.col("received_at")) / (FLUSH_MS * 1000))).persist()
        try:
            last = F.lit(rows.agg(F.max("flush")).first()[0])
            closed = rows.where((F.col("flush") < last) & F.col("request_id").isNotNull()).drop("flush").distinct()
            publish_once(rows.where(F.col("flush") == last).select(*REQUEST_COLUMNS), waiting, batch_id)
            publish_once(closed.where(~F.col("accepted")).drop("event", "accepted"), f"{out_dir}/quarantine", batch_id)
            publish_once(envelope_records(pack_envelopes(closed.where("accepted")), batch_id), f"{out_dir}/events", batch_id)
        finally:
            rows.unpersist()

    return write


def start_gateway(requests: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Validate and pack a stream of requests in order of arrival; rejected ones go to ``quarantine`` with their reason."""
    writer = requests.writeStream.foreachBatch(_gateway_writer(out_dir)).option(
        "checkpointLocation", os.path.join(out_dir, "_checkpoints", "gateway")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
