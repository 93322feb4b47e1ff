"""Jobs over the raw reaction topic: unpacking, quarantine, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.eventtime import micros
from applause.functions.textfold import fold_type
from applause.operators.envelopes import rejected_records, timed, value_kind, with_event_count
from applause.plans.common import events, timed_events
from applause.schemas import EVENT_ROW, KNOWN_TYPES, RAW_RECORD
from applause.session import fresh_dir, use_utc
from applause.sources.topics import raw_records, raw_rows


def unpack_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events table: one row per event with lineage (partition, offset, position), typed fields and event time."""
    path = fresh_dir(spark, "events")
    write_events_table(events(spark, base_dir, "append_ts"), path)
    return spark.read.schema(EVENT_ROW).parquet(path).select(*EVENT_ROW.names)


def write_events_table(events_df: DataFrame, path: str, batch_id: int = 0) -> None:
    """Store a batch of events by hour of append time; writing the batch again replaces its own rows only."""
    (
        events_df.select(
            *EVENT_ROW.names, F.date_format("append_ts", "yyyy-MM-dd-HH").alias("append_hour"), F.lit(batch_id).alias("batch_id")
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("append_hour", "batch_id")
        .parquet(path)
    )


def envelope_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that yield no events, with the reason and the value size."""
    use_utc(spark)
    return rejected_records(raw_rows(spark, base_dir, "msg_value")).distinct()


def raw_record_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted table: each (partition_no, msg_offset) once with all columns unchanged."""
    use_utc(spark)
    path = fresh_dir(spark, "compacted")
    write_compacted(raw_records(spark, base_dir, "append_ts", "msg_key", "msg_value"), path)
    return spark.read.schema(RAW_RECORD).parquet(path).select(*RAW_RECORD.names)


def write_compacted(records: DataFrame, path: str) -> None:
    """Write the compacted dump in a folder per topic partition; a rerun replaces the table with the same rows.

    Every task writes its own file to each folder, so a hot partition is not gathered in one task.
    """
    records.write.mode("overwrite").partitionBy("partition_no").parquet(path)


def direct_producer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: records holding a JSON array (ingest envelopes), an object (direct producers), or other."""
    use_utc(spark)
    kinds = raw_rows(spark, base_dir, "msg_value").select("partition_no", "msg_offset", value_kind("msg_value").alias("k")).distinct()
    return kinds.groupBy("partition_no").agg(
        F.count(F.when(F.col("k") == "array", 1)).alias("n_arrays"),
        F.count(F.when(F.col("k") == "object", 1)).alias("n_objects"),
        F.count(F.when(F.col("k") == "other", 1)).alias("n_other"),
    )


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, events and record share per topic partition."""
    use_utc(spark)
    sized = with_event_count(raw_rows(spark, base_dir, "msg_value")).drop("msg_value").distinct()
    per = sized.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("n_events").cast("bigint").alias("n_events")
    )
    total = Window.partitionBy()
    return per.withColumn("record_share", F.col("n_records") / F.sum("n_records").over(total))


def envelope_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records hold exactly n events, for every n of at least 1."""
    use_utc(spark)
    sized = with_event_count(raw_rows(spark, base_dir, "msg_value")).drop("msg_value").distinct()
    return (
        sized.where(F.col("n_events") >= 1)
        .groupBy("n_events")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def event_time_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time text shapes (digits shown as d) and whether each parses."""
    ev = events(spark, base_dir)
    return ev.groupBy(
        F.regexp_replace("ts_text", "[0-9]", "d").alias("shape"),
        F.col("event_time").isNotNull().alias("parsed"),
    ).agg(F.count(F.lit(1)).alias("n_events"))


def peak_throughput_seconds(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest seconds of the topic by events appended (ties by earlier second)."""
    ev = events(spark, base_dir, "append_ts")
    per_second = ev.groupBy(F.date_trunc("second", "append_ts").alias("second_start")).agg(
        F.count(F.lit(1)).alias("n_events")
    )
    top = per_second.orderBy(F.col("n_events").desc(), F.col("second_start").asc()).limit(k)
    rank = Window.orderBy(F.col("n_events").desc(), F.col("second_start").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "second_start", "n_events")


def late_event_audit(spark: SparkSession, base_dir: str, lateness_us: int = 5_000_000) -> DataFrame:
    """Per partition: timed events later than the allowed lateness, stamped in the future, and the worst lag."""
    ev = timed_events(spark, base_dir, "append_ts")
    lag = micros(F.col("append_ts")) - micros(F.col("event_time"))
    return (
        ev.select("partition_no", lag.alias("lag_us"))
        .groupBy("partition_no")
        .agg(
            F.count(F.lit(1)).alias("n_timed"),
            F.count(F.when(F.col("lag_us") > lateness_us, 1)).alias("n_late"),
            F.count(F.when(F.col("lag_us") < -lateness_us, 1)).alias("n_future"),
            F.max("lag_us").alias("max_lag_us"),
        )
    )


def arrival_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of append time minus event time (ms) per partition.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and
    merges summaries map-side; rank error is at most 1/accuracy of the count.
    """
    ev = timed_events(spark, base_dir, "append_ts")
    delay = F.floor((micros(F.col("append_ts")) - micros(F.col("event_time"))) / F.lit(1000)).cast("bigint")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = ev.groupBy("partition_no").agg(F.count(F.lit(1)).alias("n_timed"), q.alias("q"))
    return agg.select(
        "partition_no",
        "n_timed",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"),
    )


def reaction_totals_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per type over the whole match, timed or not."""
    ev = events(spark, base_dir)
    return ev.groupBy("emoji_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )


def _type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events(spark, base_dir).where(F.col("emoji_type").isNotNull())
    return ev.groupBy("emoji_type").agg(F.count(F.lit(1)).alias("n_events"))


def normalized_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals after folding case, width, edge white space and accent composition together.

    Events are counted per exact spelling first; only the distinct spellings go
    through the fold.
    """
    per_spelling = _type_counts(spark, base_dir)
    folded = per_spelling.withColumn("normalized", fold_type("emoji_type"))
    return folded.groupBy("normalized").agg(
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).alias("n_variants"),
    )


def unknown_emoji_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Types other than the five offered, with counts and whether folding maps them to a known one."""
    per_spelling = _type_counts(spark, base_dir).where(~F.col("emoji_type").isin(*KNOWN_TYPES))
    folded = per_spelling.withColumn("normalized", fold_type("emoji_type"))
    return folded.select(
        "emoji_type",
        "n_events",
        "normalized",
        F.coalesce(F.col("normalized").isin(*KNOWN_TYPES), F.lit(False)).alias("folds_to_known"),
    )


def _values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with its number of events and a digest of its value.

    Copies are matched on a SHA-256 digest plus the byte length, so the
    shuffles carry 40 bytes per record instead of the whole envelope.
    """
    use_utc(spark)
    return with_event_count(raw_rows(spark, base_dir, "msg_value")).select(
        "partition_no",
        "msg_offset",
        "n_events",
        F.sha2(F.col("msg_value"), 256).alias("digest"),
        F.octet_length("msg_value").alias("value_bytes"),
    ).distinct()


def dedup_resent_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (partition, distinct value): the lowest offset holding it and how many records do."""
    part = _values(spark, base_dir).where(F.col("n_events") >= 1)
    return part.groupBy("partition_no", "digest", "value_bytes").agg(
        F.min("msg_offset").alias("msg_offset"), F.count(F.lit(1)).cast("int").alias("n_copies")
    ).select("partition_no", "msg_offset", "n_copies")


def duplicate_envelope_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records repeating an earlier record's exact value in the same partition.

    The first offset per value comes from an aggregate; joining it back is a
    shuffle join on (partition, digest), where AQE splits any hot copy group.
    """
    values = _values(spark, base_dir)
    # Both sides read the same columns, so the messages are parsed once for the two of them.
    firsts = values.groupBy("partition_no", "digest", "value_bytes").agg(
        F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("n_copies"), F.max("n_events").alias("most")
    ).where((F.col("n_copies") > 1) & (F.col("most") >= 1))
    joined = values.join(firsts, ["partition_no", "digest", "value_bytes"], "inner")
    return joined.where(F.col("msg_offset") > F.col("first_offset")).select(
        "partition_no", "msg_offset", "first_offset", "n_events"
    )
