"""Event-time parsing and UTC time text.

Clients stamp events as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (1 to 3 fraction digits,
a literal Z meaning UTC). Anything else, or an impossible date, has no event
time. Window bounds are published as ``yyyy-MM-ddTHH:mm:ss`` UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wire time shape: date, T, time, a dot, 1 to 3 digits, Z.
WIRE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}Z\z"
# A space-separated time without fraction, as landing files write it.
FILE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A result window bound.
BOUND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Date, T or a space, time, up to 6 fraction digits, and Z, an offset or nothing (UTC).
LOOSE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
# Milliseconds since 1970 UTC.
EPOCH_MILLIS = r"^[0-9]{13}\z"

BOUND_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
FILE_PATTERN = "yyyy-MM-dd HH:mm:ss"


def wire_time(text: Column) -> Column:
    """Parse wire time text into a timestamp; null for any other shape or a bad date.

    Of texts in this shape, a cast reads the same times as a pattern would, but faster.
    """
    return F.when(text.rlike(WIRE_SHAPE), text.try_cast("timestamp"))


def file_time(text: Column) -> Column:
    """Wire time, or the landing files' space-separated UTC time without fraction."""
    return F.coalesce(
        wire_time(text),
        F.when(text.rlike(FILE_SHAPE), F.try_to_timestamp(text, F.lit(FILE_PATTERN))),
    )


def bound_time(text: Column) -> Column:
    """Parse a window bound text (UTC, no fraction); null when malformed."""
    return F.when(text.rlike(BOUND_SHAPE), F.try_to_timestamp(text, F.lit(BOUND_PATTERN)))


def bound_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss`` text (session pinned to UTC)."""
    return F.date_format(ts, BOUND_PATTERN)


def wire_text(ts: Column) -> Column:
    """A timestamp as wire text with exactly three fraction digits, truncated."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def recovered_time(text: Column) -> Column:
    """Time text in the looser shapes that clients also send; null for anything else or an impossible date."""
    return F.when(text.rlike(LOOSE_SHAPE), text.try_cast("timestamp")).when(
        text.rlike(EPOCH_MILLIS), F.timestamp_millis(text.try_cast("bigint"))
    )


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def slot(ts: Column, length_us: int) -> Column:
    """The number of the ``length_us`` long slot, counted from 1970 UTC, that holds ``ts``."""
    t = micros(ts)
    return ((t - F.pmod(t, F.lit(length_us))) / F.lit(length_us)).cast("bigint")


def slot_start(number: Column, length_us: int) -> Column:
    return F.timestamp_micros(number * F.lit(length_us))
