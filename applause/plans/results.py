"""Jobs over the result topic: decoding, relay, quarantine, upsert and audits.

A result record is JSON ``{"window_start", "window_end", "emoji_type",
"count"}``. Counts are running totals: one (window, type) is published several
times with rising counts, so the current value is the greatest, never a sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.eventtime import bound_time, micros
from applause.functions.jsontext import decoded_text, is_json_object, json_value
from applause.plans.common import arrival_batches
from applause.plans.window_counts import popular_counts
from applause.schemas import RESULT_KEYS
from applause.session import fresh_dir, use_utc
from applause.sources.folders import publish_once
from applause.sources.keyed_table import KeyedTable
from applause.sources.topics import RESULT_TOPIC, result_records

RESULT_LOG = "partition_no int, msg_offset bigint, window_start string, emoji_type string, count bigint"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _all_keys(v: Column) -> Column:
    present = _field(v, RESULT_KEYS[0]).isNotNull()
    for name in RESULT_KEYS[1:]:
        present = present & _field(v, name).isNotNull()
    return present


def _text_of(f: Column) -> Column:
    """A JSON string exactly, any other value as compact JSON text, null for JSON null."""
    return (
        F.when(f.isNull() | F.is_variant_null(f), F.lit(None).cast("string"))
        .when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))
        .otherwise(F.to_json(f))
    )


def parsed_results(records: DataFrame) -> DataFrame:
    """Add the parsed value ``v`` and ``accepted``: an object holding all four keys."""
    v = json_value(decoded_text("msg_value"))
    return records.withColumn("v", v).withColumn(
        "accepted", F.coalesce(is_json_object(F.col("v")) & _all_keys(F.col("v")), F.lit(False))
    )


def decode(parsed: DataFrame) -> DataFrame:
    """Typed window counts from accepted records."""
    v = F.col("v")
    count = _field(v, "count")
    return parsed.where("accepted").select(
        "partition_no",
        "msg_offset",
        "append_ts",
        _text_of(_field(v, "window_start")).alias("window_start"),
        _text_of(_field(v, "window_end")).alias("window_end"),
        _text_of(_field(v, "emoji_type")).alias("emoji_type"),
        F.when(F.schema_of_variant(count) == "BIGINT", F.variant_get(count, "$", "bigint")).alias("count"),
    )


def decode_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result topic as a typed table, one row per accepted record."""
    use_utc(spark)
    return decode(parsed_results(result_records(spark, base_dir, "append_ts", "msg_value")))


def result_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result records the relay cannot forward: 'not_json' or 'missing_key'."""
    use_utc(spark)
    return rejected(parsed_results(result_records(spark, base_dir, "msg_value")))


def rejected(parsed: DataFrame) -> DataFrame:
    """Records that are not accepted, with the reason."""
    is_object = F.coalesce(is_json_object(F.col("v")), F.lit(False))
    reason = F.when(is_object, F.lit("missing_key")).otherwise(F.lit("not_json"))
    return parsed.where(~F.col("accepted")).select("partition_no", "msg_offset", reason.alias("reason"))


def forward_value(parsed: DataFrame) -> DataFrame:
    """Accepted records with ``value``: the four fields unchanged, extra keys dropped."""
    v = F.col("v")
    value = F.to_json(F.struct(*[_field(v, k).alias(k) for k in RESULT_KEYS]))
    return parsed.where("accepted").select("partition_no", "msg_offset", value.alias("value"))


def result_relay_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """The relay's output: each accepted result, four fields, once per record."""
    use_utc(spark)
    return forward_value(parsed_results(result_records(spark, base_dir, "msg_value")))


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    d = decode_results(spark, base_dir)
    return d.where(F.col("count").isNotNull() & F.col("window_start").isNotNull())


def current_counts(decoded: DataFrame) -> DataFrame:
    """The greatest published count per (window_start, type) and how many records published it."""
    return decoded.groupBy("window_start", "emoji_type").agg(
        F.max("count").alias("count"), F.count(F.lit(1)).alias("n_updates")
    )


def merge_results(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored log of results with a batch of decoded records; records that it has already change nothing.

    The current table is ``current_counts`` of the log: a greatest value and a number of different records.
    """
    return log.unionByName(batch.select(*log.columns)).dropDuplicates(["partition_no", "msg_offset"])


def result_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current count per window and type, from a stored table into which the changelog is merged batch by batch.

    The table is kept by window and type and holds their records, since a record may come again in any later batch.
    """
    table = KeyedTable(spark, fresh_dir(spark, "result-log"), RESULT_LOG, keys=("window_start", "emoji_type"))
    current = _current(spark, base_dir)
    for _, arrived in arrival_batches(spark, base_dir, RESULT_TOPIC):
        table.merge(current.where(arrived), merge_results)
    return current_counts(table.read())


def result_count_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose published running total dropped below an earlier one."""
    d = _current(spark, base_dir)
    order = Window.partitionBy("window_start", "emoji_type").orderBy("append_ts", "partition_no", "msg_offset")
    before = F.max("count").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = d.withColumn("regress", F.coalesce(F.col("count") < before, F.lit(False)))
    per_key = flagged.groupBy("window_start", "emoji_type").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("regress"), 1)).alias("n_regressions")
    )
    return per_key.where(F.col("n_regressions") > 0)


def result_publish_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: append time minus window end (ms), nearest-rank p50/p99 and max.

    Exact nearest-rank percentiles without sorting every record in one task:
    records are first counted per (partition, latency ms); the running count
    then orders only distinct latencies, bounded by the time span, not by volume.
    """
    use_utc(spark)
    d = decode(parsed_results(result_records(spark, base_dir, "append_ts", "msg_value")))
    end = bound_time(F.col("window_end"))
    lat = F.floor((micros(F.col("append_ts")) - micros(end)) / F.lit(1000)).cast("bigint")
    x = d.select("partition_no", lat.alias("latency_ms")).where(F.col("latency_ms").isNotNull())
    hist = x.groupBy("partition_no", "latency_ms").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("partition_no").orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("n").over(upto)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("partition_no"))
    )

    def nearest(q: float) -> Column:
        return F.min(F.when(F.col("cum") >= F.ceil(F.lit(q) * F.col("total")), F.col("latency_ms")))

    return cum.groupBy("partition_no").agg(
        F.max("total").alias("n_records"),
        nearest(0.5).alias("p50_ms"),
        nearest(0.99).alias("p99_ms"),
        F.max("latency_ms").alias("max_ms"),
    )


def changelog_batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where published counts and a batch recount from the raw topic disagree."""
    published = current_counts(_current(spark, base_dir)).select(
        "window_start", "emoji_type", F.col("count").alias("published")
    )
    recomputed = popular_counts(spark, base_dir).select(
        "window_start", "emoji_type", F.col("count").alias("recomputed")
    )
    on = (published["window_start"] == recomputed["window_start"]) & published["emoji_type"].eqNullSafe(
        recomputed["emoji_type"]
    )
    joined = published.join(recomputed, on, "full_outer")
    return joined.select(
        F.coalesce(published["window_start"], recomputed["window_start"]).alias("window_start"),
        F.when(published["window_start"].isNotNull(), published["emoji_type"]).otherwise(
            recomputed["emoji_type"]
        ).alias("emoji_type"),
        "published",
        "recomputed",
    ).where(~F.col("published").eqNullSafe(F.col("recomputed")))


def result_key(window_start: Column, emoji_type: Column) -> Column:
    """Message key: ``window_start|emoji_type``, or the bare window start for a null type."""
    return F.when(emoji_type.isNull(), window_start).otherwise(F.concat(window_start, F.lit("|"), emoji_type))


def encode_results(rows: DataFrame) -> DataFrame:
    """Result rows as topic records: a key per group and the JSON value, nulls kept."""
    value = F.to_json(
        F.struct(*[F.col(k) for k in RESULT_KEYS]), {"ignoreNullFields": "false"}
    )
    return rows.select(
        "window_start",
        "emoji_type",
        result_key(F.col("window_start"), F.col("emoji_type")).alias("key"),
        value.alias("value"),
    )


def publish_result_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch recount as records of the result topic, as written there; a failed write fails the job."""
    topic = fresh_dir(spark, "result-topic")
    publish_once(encode_results(popular_counts(spark, base_dir)), topic, 0)
    return spark.read.parquet(topic).select("window_start", "emoji_type", "key", "value")
