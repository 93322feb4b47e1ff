"""Plain-Python restatements of the job rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

WIRE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}Z$")
UTC = dt.timezone.utc


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def wire_time(s):
    if not isinstance(s, str) or not WIRE.match(s):
        return None
    head, frac = s[:-1].split(".")
    try:
        base = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None
    return base + dt.timedelta(milliseconds=int(frac.ljust(3, "0")))


def events_of(value: bytes | None):
    """Events of one record value, or [] when it yields none."""
    if value is None:
        return []
    try:
        doc = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return []
    if isinstance(doc, dict):
        elems = [doc]
    elif isinstance(doc, list):
        if any(not (e is None or isinstance(e, dict)) for e in doc):
            return []
        elems = doc
    else:
        return []
    out = []
    for e in elems:
        e = e or {}
        uid = e.get("user_id")
        if not (isinstance(uid, int) and not isinstance(uid, bool) and -(2**31) <= uid < 2**31):
            uid = None
        ts = _text(e.get("timestamp"))
        out.append((uid, _text(e.get("emoji_type")), ts, wire_time(ts)))
    return out


def unpack_rows(records):
    """records: iterable of dicts with partition_no, msg_offset, msg_value (copies allowed)."""
    seen = {}
    for r in records:
        seen[(r["partition_no"], r["msg_offset"])] = r
    rows = []
    for (p, o), r in seen.items():
        for i, ev in enumerate(events_of(r["msg_value"])):
            rows.append((p, o, i) + ev)
    return rows


def window_starts(t: dt.datetime, size_s=10, slide_s=5):
    us = (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    step = slide_s * 1_000_000
    last = (us // step) * step
    starts = []
    s = last
    while s > us - size_s * 1_000_000:
        starts.append(s)
        s -= step
    return starts


def bound(us):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).strftime("%Y-%m-%dT%H:%M:%S")
