"""Jobs over reaction files uploaded to the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applause.functions.eventtime import file_time
from applause.functions.jsontext import has_scalar_element, is_json_array, is_json_object, json_value
from applause.operators.envelopes import events_of
from applause.operators.windows import keep_popular, result_rows, window_counts
from applause.plans.window_counts import RESULT
from applause.session import fresh_dir, use_utc
from applause.sources.landing import strip_bom
from applause.sources.tables import read_table
from applause.streaming.replay import replay_in_order


def file_events(files: DataFrame) -> DataFrame:
    """Events of landing files; times accept the wire format or ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    parsed = events_of(strip_bom(F.col("content")))
    ev = files.select("file_path", F.posexplode(parsed).alias("position", "event"))
    return ev.select(
        "file_path",
        "position",
        F.col("event.user_id").alias("user_id"),
        F.col("event.emoji_type").alias("emoji_type"),
        F.col("event.timestamp").alias("ts_text"),
        file_time(F.col("event.timestamp")).alias("event_time"),
    )


def event_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed counts from the uploaded files (re-uploads count again), picked up as they land in two runs."""
    use_utc(spark)
    root = fresh_dir(spark, "landing")
    uploads = read_table(spark, base_dir, "reaction_files", "file_path", "modified_at", "content")
    for files in replay_in_order(spark, uploads, "modified_at", root, least_slices=2):
        start_landing_counts(files, f"{root}/out", available_now=True).awaitTermination()
    return spark.read.schema(RESULT).parquet(f"{root}/out/counts")


def landing_rejects(files: DataFrame) -> DataFrame:
    """Files giving no events with the reason: invalid_json, bad_element, empty or not_envelope."""
    text = strip_bom(F.col("content"))
    parsed = events_of(text)
    v = json_value(text)
    reason = (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~(is_json_array(v) | is_json_object(v)), F.lit("not_envelope"))
        .when(has_scalar_element(v), F.lit("bad_element"))
        .when(F.size(F.try_variant_get(v, "$", "array<variant>")) == 0, F.lit("empty"))
        .otherwise(F.lit("not_envelope"))
    )
    return files.where(parsed.isNull() | (F.size(parsed) == 0)).select(
        "file_path", "size_bytes", reason.alias("reason")
    )


def file_landing_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded files that give no events, with the reason, so they can be resent."""
    use_utc(spark)
    return landing_rejects(read_table(spark, base_dir, "reaction_files", "file_path", "size_bytes", "content"))


def start_landing_counts(files: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Count reactions from a stream of files (see ``landing_files``); each file is read once, the table is rewritten per trigger.

    The landing stream has no lateness cut (uploads arrive late by nature), so
    the count table is kept whole in complete mode, as the snapshot view is.
    """
    counts = keep_popular(window_counts(file_events(files).where(F.col("event_time").isNotNull())))

    def write(batch: DataFrame, batch_id: int) -> None:
        result_rows(batch).write.mode("overwrite").parquet(f"{out_dir}/counts")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/landing")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
