"""Text that only begins like JSON gives no events, and every input treats it alike."""

import json

import pytest
from pyspark.sql import functions as F

from applause.operators.envelopes import rejected_records, unpack
from applause.plans.landing import file_events, landing_rejects
from applause.plans.results import forward_value, parsed_results, rejected
from applause.session import use_utc

# Deliberately corrupted texts, made up for the test.
EVENT = '{"user_id":1,"emoji_type":"a","timestamp":"2026-03-14T10:00:00.000Z"}'
BROKEN = [EVENT + " tail", EVENT + EVENT, EVENT + ',"x":2', f'[{EVENT}],"x":[1]', f"[{EVENT}]]", f"[{EVENT}] x", EVENT.replace('"', "'"), "NaN", "null and void", "123 go", "[] x", ""]


@pytest.fixture(autouse=True)
def settings(spark):
    use_utc(spark)


def messages(spark, texts):
    rows = [(0, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "partition_no int, msg_offset bigint, text string").withColumn("msg_value", F.encode("text", "UTF-8"))


def test_raw_topic(spark):
    records = messages(spark, [*BROKEN, EVENT, f"[{EVENT},null]", "5", '{"user_id":1,"user_id":2}'])
    events = [(r.msg_offset, r.user_id) for r in unpack(records).orderBy("msg_offset", "position").collect()]
    n = len(BROKEN)
    assert events == [(n, 1), (n + 1, 1), (n + 1, None), (n + 3, 2)]
    reasons = {r.msg_offset: r.reason for r in rejected_records(records).collect()}
    assert reasons == {i: "not_json" for i in range(n)} | {n + 2: "not_envelope"}


def test_landing_files(spark):
    files = messages(spark, [*BROKEN, EVENT]).select(F.col("msg_offset").cast("string").alias("file_path"), F.lit(1).alias("size_bytes"), F.col("text").alias("content"))
    assert [r.file_path for r in file_events(files).collect()] == [str(len(BROKEN))]
    assert {(r.file_path, r.reason) for r in landing_rejects(files).collect()} == {(str(i), "invalid_json") for i in range(len(BROKEN))}


def test_results(spark):
    good = json.dumps({"window_start": "a", "window_end": "b", "emoji_type": "c", "count": 2})
    parsed = parsed_results(messages(spark, [good + " tail", "[1,2]", "5", "null", "{}", good]))
    assert [(r.msg_offset, r.reason) for r in rejected(parsed).orderBy("msg_offset").collect()] == [
        (0, "not_json"), (1, "not_json"), (2, "not_json"), (3, "not_json"), (4, "missing_key")
    ]
    assert [r.msg_offset for r in forward_value(parsed).collect()] == [5]
