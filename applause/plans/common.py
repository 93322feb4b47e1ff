"""Inputs shared by the jobs: distinct raw records and their events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.operators.envelopes import timed, unpack
from applause.session import use_utc
from applause.sources.tables import read_table
from applause.sources.topics import raw_records


EVENT_FIELDS = ("user_id", "emoji_type", "ts_text", "event_time")


def events(spark: SparkSession, base_dir: str, *record_columns: str, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Events of the raw topic, each record read once, with ``record_columns`` carried along.

    Copies of a record are skipped before it is parsed, so neither messages nor events are shuffled.
    """
    use_utc(spark)
    records = raw_records(spark, base_dir, "msg_value", *record_columns)
    unpacked = unpack(records, keep=("partition_no", "msg_offset", *record_columns))
    return unpacked.select("partition_no", "msg_offset", *record_columns, "position", *fields)


def timed_events(spark: SparkSession, base_dir: str, *record_columns: str, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Events with a parsed event time."""
    return timed(events(spark, base_dir, *record_columns, fields=fields))


def arrival_batches(spark: SparkSession, base_dir: str, topic: str) -> list[tuple[str, Column]]:
    """The earlier and the later half of a topic's time as named batches, each with the filter for its records."""
    first, last = read_table(spark, base_dir, topic, "append_ts").agg(
        F.unix_micros(F.min("append_ts")), F.unix_micros(F.max("append_ts"))
    ).first()
    middle = F.timestamp_micros(F.lit(((first or 0) + (last or 0)) // 2))
    return [("earlier", F.col("append_ts") < middle), ("later", F.col("append_ts") >= middle)]
