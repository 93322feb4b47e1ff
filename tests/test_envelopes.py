"""Envelope unpacking and windowed counts, on hand-built edge rows and the small tables."""

import collections
import datetime as dt

import bruteforce as B
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from applause.operators.envelopes import rejected_records, unpack
from applause.plans import common, raw_topic, window_counts
from applause.schemas import RAW_RECORD

E = b'{"user_id":7,"emoji_type":"happy","timestamp":"2024-01-01T00:00:01.123Z"}'


def records(spark, values):
    rows = [(0, i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_RECORD)


def test_edge_envelopes(spark):
    # Made-up records for the test, some deliberately broken or cut short.
    values = [
        b"[" + E + b"," + E + b"]",  # two events
        E,  # a bare object is one event
        b"[]",
        None,
        b"nope",
        b"[" + E + b",5]",  # a scalar element loses the whole record
        b"[" + E + b",",  # cut short
        b"[{}]",
        b"[null]",
        b'[{"user_id":"7","emoji_type":5,"timestamp":null}]',
        b'[{"user_id":3000000000,"emoji_type":["a",1]}]',
        b'{"events":[{"user_id":1}]}',
        b"  ",
        b"null",
    ]
    got = {(r.msg_offset, r.position): (r.user_id, r.emoji_type, r.ts_text) for r in unpack(records(spark, values)).collect()}
    ts = "2024-01-01T00:00:01.123Z"
    assert got == {
        (0, 0): (7, "happy", ts),
        (0, 1): (7, "happy", ts),
        (1, 0): (7, "happy", ts),
        (7, 0): (None, None, None),
        (8, 0): (None, None, None),
        (9, 0): (None, "5", None),
        (10, 0): (None, '["a",1]', None),
        (11, 0): (None, None, None),
    }
    reasons = {r.msg_offset: r.reason for r in rejected_records(records(spark, values)).collect()}
    assert reasons == {
        2: "empty",
        3: "null_value",
        4: "not_json",
        5: "bad_element",
        6: "not_json",
        12: "not_json",
        13: "not_envelope",
    }


@pytest.mark.parametrize(
    "text,parsed",
    [
        ("2024-01-01T00:00:01.123Z", True),
        ("2024-01-01T00:00:01.1Z", True),
        ("2024-01-01T00:00:01Z", False),
        ("2024-01-01T00:00:01.123456Z", False),
        ("2024-01-01 00:00:01", False),
        ("2024-01-01T00:00:01.123+05:30", False),
        ("2024-02-30T00:00:01.123Z", False),
        ("junk", False),
    ],
)
def test_event_time_rule(spark, text, parsed):
    value = ('[{"timestamp":"%s"}]' % text).encode()
    row = unpack(records(spark, [value])).collect()[0]
    assert (row.event_time is not None) == parsed


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_unpack_matches_plain_python(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    expected = B.unpack_rows(pq.read_table(f"{base}/emoji_messages.parquet").to_pylist())
    got = common.events(spark, base).collect()

    def norm(t):
        return t.replace(tzinfo=None) if isinstance(t, dt.datetime) and t.tzinfo is None else (
            t.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(t, dt.datetime) else t
        )

    e = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    g = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    assert e == g


def _expected_counts(rows, size=10, slide=5):
    cnt = collections.Counter()
    for r in rows:
        if r[6] is not None:
            for s in B.window_starts(r[6], size, slide):
                cnt[(B.bound(s), r[4])] += 1
    return cnt


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_popular_and_sliding_counts(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    rows = B.unpack_rows(pq.read_table(f"{base}/emoji_messages.parquet").to_pylist())
    cnt = _expected_counts(rows)
    popular = {(r.window_start, r.emoji_type): r["count"] for r in window_counts.popular_reactions_batch(spark, base).collect()}
    assert popular == {k: v for k, v in cnt.items() if v > 1}
    sliding = window_counts.sliding_window_counts(spark, base)
    total = sliding.agg(F.sum("count")).collect()[0][0]
    timed = sum(1 for r in rows if r[6] is not None)
    assert total == 2 * timed


def test_hourly_windows(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = B.unpack_rows(pq.read_table(f"{base}/emoji_messages.parquet").to_pylist())
    cnt = _expected_counts(rows, 3600, 1800)
    got = {(r.window_start, r.emoji_type): r["count"] for r in window_counts.hourly_window_counts(spark, base).collect()}
    assert got == {k: v for k, v in cnt.items() if v > 1}


def test_snapshot_preview_orders_null_first(spark, data_root):
    base = f"{data_root}/odd"
    got = [(r.window_start, r.emoji_type) for r in window_counts.snapshot_preview(spark, base).collect()]
    full = sorted(
        ((r.window_start, r.emoji_type) for r in window_counts.popular_reactions_batch(spark, base).collect()),
        key=lambda k: (k[0], k[1] is not None, (k[1] or "").encode("utf-8")),
    )
    assert got == full[:10]


def test_record_dedup_and_rejects_partition_records(spark, data_root):
    base = f"{data_root}/odd"
    recs = pq.read_table(f"{base}/emoji_messages.parquet").to_pylist()
    keys = {(r["partition_no"], r["msg_offset"]) for r in recs}
    assert raw_topic.raw_record_dedup(spark, base).count() == len(keys)
    rejected = {(r.partition_no, r.msg_offset) for r in raw_topic.envelope_rejects(spark, base).collect()}
    giving = {(p, o) for (p, o, *_rest) in B.unpack_rows(recs)}
    assert rejected.isdisjoint(giving)
    assert rejected | giving == keys


def test_envelope_size_law(spark, data_root):
    base = f"{data_root}/sf0.001"
    hist = raw_topic.envelope_size_distribution(spark, base).collect()
    n_events = common.events(spark, base).count()
    assert sum(r.n_events * r.n_records for r in hist) == n_events


def test_duplicate_report_law(spark, data_root):
    base = f"{data_root}/odd"
    repeats = raw_topic.duplicate_envelope_report(spark, base).count()
    firsts = raw_topic.dedup_resent_envelopes(spark, base).agg(F.count(F.lit(1)), F.sum("n_copies")).collect()[0]
    participating = raw_topic.envelope_size_distribution(spark, base).agg(F.sum("n_records")).collect()[0][0]
    assert repeats + firsts[0] == participating == firsts[1]


def test_validated_counts_never_exceed_popular(spark, data_root):
    base = f"{data_root}/odd"
    popular = {(r.window_start, r.emoji_type): r["count"] for r in window_counts.popular_reactions_batch(spark, base).collect()}
    for r in window_counts.validated_popular_reactions(spark, base).collect():
        assert r["count"] <= popular[(r.window_start, r.emoji_type)]
