"""The whole service: posted requests to what every cluster delivers.

Each part is a stream of its own that reads what the part before it published, from its own position:
gateway > events > counting > result topic > relay > cluster output > one reader for each cluster > deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.streaming.counting import RESULT_RECORD, ServiceRun, start_service
from applause.streaming.gateway import start_gateway
from applause.streaming.relay import start_cluster_readers, start_relay
from applause.sources.folders import published_stream

TOPIC_RECORD = "partition_no int, msg_offset bigint, append_ts timestamp, msg_key binary, msg_value binary"
FORWARDED = "partition_no int, msg_offset bigint, value string"


def _records(published: DataFrame) -> DataFrame:
    """Published JSON values as the records that the relay and the cluster readers take."""
    return published.select(
        "partition_no", "msg_offset", F.lit(None).cast("timestamp").alias("append_ts"), F.col("value").cast("binary").alias("msg_value")
    )


def start_live_service(requests: DataFrame, cluster_ids: list[int], out_dir: str, available_now: bool = False) -> ServiceRun:
    """Start every part over a stream of requests; pass the result to ``run_until_any_ends`` to stop them together.

    With ``available_now`` each part handles all that the part before it has published, and ends before the next begins.
    """
    spark: SparkSession = requests.sparkSession
    run = ServiceRun(out_dir)

    def add(queries: dict) -> None:
        run.queries |= queries
        for query in queries.values() if available_now else ():
            query.awaitTermination()

    add({"gateway": start_gateway(requests, out_dir, available_now)})
    events = published_stream(spark, f"{out_dir}/events", TOPIC_RECORD)
    add(start_service(events, out_dir, available_now, with_tap=False).queries)
    results = published_stream(spark, run.changelog, RESULT_RECORD)
    add({"relay": start_relay(_records(results), f"{out_dir}/relay", available_now)})

    def forwarded(cluster_id: int) -> DataFrame:
        return _records(published_stream(spark, f"{out_dir}/relay/forwarded", FORWARDED))

    readers = start_cluster_readers(forwarded, cluster_ids, out_dir, available_now)
    add({f"cluster-{cluster_id}": query for cluster_id, query in readers.items()})
    return run
