"""Tables that the raw topic jobs store."""

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from applause.llm.storage import BATCH_ROWS, stored
from applause.plans import common, raw_topic
from applause.session import fresh_dir
from applause.sources.topics import RAW_TOPIC, topic_records


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_events_and_records(spark, data_root):
    base = f"{data_root}/odd"
    assert same(raw_topic.unpack_envelopes(spark, base), common.events(spark, base))
    rows = pq.read_table(f"{base}/emoji_messages.parquet").to_pylist()
    got = [tuple(r[:2]) + (r.msg_value and bytes(r.msg_value),) for r in raw_topic.raw_record_dedup(spark, base).collect()]
    assert len(got) < len(rows)
    assert sorted(got, key=repr) == sorted({(r["partition_no"], r["msg_offset"], r["msg_value"]) for r in rows}, key=repr)


def test_batches_of_one_hour_keep_each_other(spark, data_root):
    events = common.events(spark, f"{data_root}/odd", "append_ts")
    path = fresh_dir(spark, "events-test")
    even, odd = events.where("msg_offset % 2 = 0"), events.where("msg_offset % 2 != 0")
    for batch, number in ((even, 0), (odd, 1), (odd, 1)):
        raw_topic.write_events_table(batch, path, number)
    stored = spark.read.parquet(path).select(*events.drop("append_ts").columns)
    assert same(stored, events.drop("append_ts"))


def test_empty_topic(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/odd/emoji_messages.parquet")
    table.where("false").write.parquet(f"{tmp_path}/emoji_messages.parquet")
    assert raw_topic.unpack_envelopes(spark, str(tmp_path)).count() == 0
    assert raw_topic.raw_record_dedup(spark, str(tmp_path)).count() == 0


def test_repeated_records_are_read_once_without_shuffling_events(spark, tmp_path):
    # Made-up records in 12 files; one is twice in a file and others are in several files.
    value = """encode(concat('[{"emoji_type":"', id, '"}]'), 'utf-8') AS msg_value"""
    records = spark.range(40).selectExpr("int(id % 3) AS partition_no", "id AS msg_offset", "timestamp_seconds(id) AS append_ts", value)
    dump = records.union(records.where("id < 9")).union(records.where("id = 5")).union(records.where("id = 5"))
    dump.repartition(12).write.parquet(f"{tmp_path}/emoji_messages.parquet")
    for most_repeated in (9, 8):
        read = topic_records(spark, str(tmp_path), RAW_TOPIC, "append_ts", "msg_value", most_repeated=most_repeated)
        assert read.count() == 40 and same(read, records)
    events = common.events(spark, str(tmp_path))
    assert events.count() == 40
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "emoji_type" in line]


def test_stored_tables_pass_to_python_in_small_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")

    @F.pandas_udf("long")
    def batch_rows(ids: pd.Series) -> pd.Series:
        return ids * 0 + len(ids)

    table = stored(spark, spark.range(0, 5_000, 1, 1).select("id", batch_rows("id").alias("n")))
    assert table.count() == 5_000
    assert table.agg(F.max("n")).first()[0] == BATCH_ROWS
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
