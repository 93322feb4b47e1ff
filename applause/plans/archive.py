"""The match archive: every reaction known from any source, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.functions.eventtime import wire_time
from applause.plans.common import timed_events
from applause.plans.landing import file_events
from applause.plans.losses import recovered_events
from applause.plans.requests import posted_events, requests, verdicts
from applause.session import fresh_dir, use_utc
from applause.sources.keyed_table import KeyedTable
from applause.sources.tables import read_table
from applause.sources.topics import raw_rows

REACTION = ("user_id", "emoji_type", "event_time")
SOURCES = ("counted", "recovered", "in_files", "in_requests")
ARCHIVE = "user_id int, emoji_type string, event_time timestamp, " + ", ".join(f"{source} boolean" for source in SOURCES)


def load_source(archive: KeyedTable, reactions: DataFrame, source: str, large: bool = False) -> None:
    """Add a source's timed reactions to the archive; those that it has already only gain the source."""

    def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy(*REACTION).agg(*[F.max(s).alias(s) for s in SOURCES])

    known = reactions.where("event_time is not null").select(*REACTION)
    archive.merge(known.select("*", *[F.lit(s == source).alias(s) for s in SOURCES]), combine, large=large)


def match_reaction_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every different reaction with the sources that hold it, as the stored archive has them.

    The topic's events, by far the most, are loaded last, so no other load has to write them again.
    """
    use_utc(spark)
    archive = KeyedTable(spark, fresh_dir(spark, "archive"), ARCHIVE, keys=REACTION)
    posted = posted_events(verdicts(requests(spark, base_dir, "content_type", "body")))
    loads = {
        "recovered": recovered_events(raw_rows(spark, base_dir, "msg_value")),
        "in_files": file_events(read_table(spark, base_dir, "reaction_files", "file_path", "content")),
        "in_requests": posted.withColumn("event_time", wire_time(F.col("ts_text"))),
        "counted": timed_events(spark, base_dir, fields=REACTION),
    }
    for source, reactions in loads.items():
        load_source(archive, reactions, source, large=source == "counted")
    return archive.read()
