"""Highlights, retention, losses and alerts against plain-Python restatements."""

import collections
import datetime as dt
import json
import re

import bruteforce as B
import pyarrow.parquet as pq
import pytest

from applause.plans import audience, forecast, losses, window_counts
from applause.schemas import RAW_RECORD
from conftest import rows_set

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
HALF_HOUR = dt.timedelta(minutes=30)


def utc(rows):
    fixed = [tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows]
    return sorted(fixed, key=repr)


@pytest.fixture(scope="module")
def records(data_root):
    return pq.read_table(f"{data_root}/odd/emoji_messages.parquet").to_pylist()


def test_highlight_moments(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = pq.read_table(f"{base}/emoji_messages.parquet").to_pylist()
    events = [r for r in B.unpack_rows(rows) if r[6] is not None]
    slots = sorted(r.bucket_start.replace(tzinfo=dt.timezone.utc) for r in window_counts.reaction_burst_detection(spark, base).collect())
    moments = []
    for s in slots:
        if moments and s - moments[-1][-1] <= dt.timedelta(seconds=30):
            moments[-1].append(s)
        else:
            moments.append([s])
    want = []
    five = dt.timedelta(seconds=5)
    for m in moments:
        inside = [e for e in events if m[0] <= e[6] < m[-1] + five]
        peak = min(m, key=lambda s: (-sum(s <= e[6] < s + five for e in inside), s))
        kinds = collections.Counter(e[4] for e in inside if e[4] is not None)
        top = min(kinds, key=lambda k: (-kinds[k], k)) if kinds else None
        want.append((m[0], m[-1] + five, len(inside), len({e[3] for e in inside} - {None}), peak, top))
    assert want and utc(rows_set(audience.highlight_moments(spark, base))) == utc(want)


def test_viewer_retention(spark, data_root, records):
    arrival = {(r["partition_no"], r["msg_offset"]): r["append_ts"] for r in records}
    active = collections.defaultdict(set)
    for e in B.unpack_rows(records):
        if e[3] is not None:
            active[e[3]].add(EPOCH + (arrival[e[0], e[1]] - EPOCH) // HALF_HOUR * HALF_HOUR)
    pairs = collections.Counter((min(a), t) for a in active.values() for t in a)
    want = [(c, t, n, pairs[c, c], n / pairs[c, c]) for (c, t), n in pairs.items()]
    assert want and utc(rows_set(audience.viewer_retention_cohorts(spark, f"{data_root}/odd"))) == utc(want)


def test_topic_offset_gaps(spark, data_root, records, monkeypatch):
    monkeypatch.setattr(losses, "OFFSETS_PER_RANGE", 7)
    parts = collections.defaultdict(dict)
    for r in records:
        parts[r["partition_no"]][r["msg_offset"]] = r["append_ts"]
    want = []
    for p, ts in parts.items():
        known = sorted(ts)
        want += [(p, a + 1, b - 1, b - a - 1, ts[a], ts[b]) for a, b in zip(known, known[1:]) if b - a > 1]
    assert want and utc(rows_set(losses.topic_offset_gaps(spark, f"{data_root}/odd"))) == utc(want)


def loose_time(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{13}", text):
        return EPOCH + dt.timedelta(milliseconds=int(text))
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", text, re.ASCII):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc) if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def test_lost_reactions_are_recovered(spark, data_root, records):
    made_up = [
        b'[3, {"user_id": 1, "emoji_type": "a", "timestamp": "2024-01-01T00:00:00.000Z"}, null, "{}"]',
        b'{"events": [{"user_id": "2", "timestamp": "2024-01-01 05:30:00+05:30"}, 7]}',
        b'[{"user_id": 3, "timestamp": 1704067200000}, {"timestamp": "2024-02-30 00:00:00"}, {"timestamp": "2024-01-01T00:00:00.5Z"}]',
        b'not json',
        None,
    ]
    rows = [(0, i, EPOCH, None, v) for i, v in enumerate(made_up)]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    got = losses.recovered_events(spark.createDataFrame(rows, RAW_RECORD))
    assert utc(rows_set(got)) == utc([
        (0, 0, 1, 1, "a", start, "envelope"), (0, 1, 0, None, None, start, "envelope"), (0, 2, 0, 3, None, start, "time"),
    ])
    want = set()
    for r in records:
        try:
            doc = json.loads((r["msg_value"] or b"").decode("utf-8", "replace"))
        except ValueError:
            continue
        nested = doc.get("events") if isinstance(doc, dict) else doc
        lost = isinstance(nested, list) and (isinstance(doc, dict) or any(not isinstance(e, (dict, list, type(None))) for e in doc))
        for i, e in enumerate(nested if lost else doc if isinstance(doc, list) else [doc]):
            if isinstance(e, dict):
                uid, kind, ts, at = B.events_of(json.dumps(e).encode())[0]
                if loose_time(ts) and (lost or at is None):
                    cause = "envelope" if lost else "time"
                    want.add((r["partition_no"], r["msg_offset"], i, uid, kind, loose_time(ts), cause))
    assert want and utc(rows_set(losses.lost_reaction_recovery(spark, f"{data_root}/odd"))) == utc(want)


def test_forecast_follows_equally_busy_minutes(spark):
    """A made-up match where ten reactions are always followed by 100, then 30."""
    start = dt.datetime(2024, 1, 1)
    series = [10, 100, 30] * 5 + [10]
    rows = [(start + dt.timedelta(minutes=i), n) for i, n in enumerate(series)]
    got = forecast.rhythm_forecast(spark.createDataFrame(rows, "minute_start timestamp, n_events bigint"), 3).orderBy("horizon").collect()
    assert [(r.horizon, r.forecast_events) for r in got] == [(1, 100), (2, 30), (3, 10)]
    assert [r.minute_start for r in got] == [start + dt.timedelta(minutes=16 + i) for i in range(3)]


def test_highlights_shuffle_no_time_text(spark, data_root):
    plan = audience.highlight_moments(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    assert "ts_text" not in plan
