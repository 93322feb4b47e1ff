"""Topic records: the raw reaction topic and the result topic.

A topic dump holds one row per delivered record, keyed by ``(partition_no,
msg_offset)``. The dump may hold the same record more than once (identical
rows); every job reads each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.sources.tables import read_table

RAW_TOPIC = "emoji_messages"
RESULT_TOPIC = "result_messages"
RECORD_KEY = ("partition_no", "msg_offset")
#: Keys of repeated records that every task may hold, some 100 MB.
MOST_REPEATED = 1_000_000


def topic_rows(spark: SparkSession, base_dir: str, topic: str, *columns: str) -> DataFrame:
    """Rows of a topic dump with the key columns plus ``columns``; a record may be there more than once.

    A job computes the few columns it needs from a row and then drops the copies, which are equal in them too. So no
    message text is shuffled. Only a dump of fewer files than the session has cores is dealt out by record, as a file may be
    a single unit of work.
    """
    rows = read_table(spark, base_dir, topic, *RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return _dealt(rows, rows)


def _dealt(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of a table, dealt out by record if the table has fewer files than the session has cores."""
    few_files = len(table.inputFiles()) < table.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(*RECORD_KEY) if few_files else rows


def topic_records(spark: SparkSession, base_dir: str, topic: str, *columns: str, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """Each record of a topic dump once, with whole messages if ``columns`` has them.

    Only the keys are shuffled, to find the records that are there more than once. Of these every task
    skips all copies but the first. If more than ``most_repeated`` records are repeated, whole rows are compared instead.
    """
    rows = read_table(spark, base_dir, topic)
    place = F.struct(F.col("_metadata.row_index").alias("row"), F.xxhash64("_metadata.file_path").alias("file"))
    placed = rows.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY], place.alias("place"))
    repeated = placed.groupBy(*RECORD_KEY).agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    if repeated.limit(most_repeated + 1).count() > most_repeated:
        return topic_rows(spark, base_dir, topic, *columns).distinct()
    first = repeated.select(*[F.col(c).alias(f"repeated_{c}") for c in RECORD_KEY], "first")
    later_copy = (F.col("place") != F.col("first")) & (F.col("partition_no") == F.col("repeated_partition_no")) & (
        F.col("msg_offset") == F.col("repeated_msg_offset")
    )
    return _dealt(rows, placed.join(F.broadcast(first), later_copy, "left_anti").drop("place"))


def raw_rows(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Rows of the raw reaction topic; records may repeat."""
    return topic_rows(spark, base_dir, RAW_TOPIC, *columns)


def raw_records(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Each record of the raw reaction topic once."""
    return topic_records(spark, base_dir, RAW_TOPIC, *columns)


def result_records(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Each record of the result topic once."""
    return topic_records(spark, base_dir, RESULT_TOPIC, *columns)


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id: str | None = None,
    stream: bool = True,
) -> DataFrame:
    """Read a Kafka topic as records with the dump's column names.

    Needs the ``spark-sql-kafka-0-10`` connector on the classpath. Lost offsets
    are tolerated, as a live counting service should keep running.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("append_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for writing a ``key``/``value`` DataFrame to a Kafka topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
