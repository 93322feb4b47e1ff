"""Envelope parsing: raw topic records to one row per reaction event.

A record's value is UTF-8 JSON: an array of event objects (an envelope from
the ingest service) or one bare event object (a direct producer). The
reaction service reads it with a fixed array-of-event schema, which fixes what
counts as an event:

* an array gives one event per element, in order; a bare object gives one;
* null and ``{}`` elements give an event with null fields;
* a number, string or boolean element loses the whole record, as does text
  that is not JSON or JSON that is neither array nor object;
* ``user_id`` is kept only when it is a JSON integer in 32-bit range;
* ``emoji_type`` and ``timestamp`` keep string values exactly and other JSON
  values as their compact JSON text.

Everything here is a built-in expression, so it runs inside whole-stage
codegen on the executors, for batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from applause.functions.eventtime import wire_time
from applause.functions.jsontext import (
    computed_once,
    decoded_text,
    has_scalar_element,
    is_json_array,
    is_json_object,
    json_value,
)
from applause.schemas import ENVELOPE

#: Standard JSON only.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_envelope(value: Column | str = "msg_value") -> Column:
    """The record value parsed as an array of events; null when it yields nothing parseable."""
    return events_of(decoded_text(value))


def events_of(text: Column) -> Column:
    """JSON text of an array of events or of one event as an array; null unless it is one complete value.

    The typed parser stops after the first value, so the text is read as the first of two arrays. The second holds a
    checksum of the text: whatever follows the value breaks the whole, adds an array or moves the checksum.
    """
    return computed_once(text, _events)


def _events(text: Column) -> Column:
    # Most texts are arrays, which the first character tells without a search.
    alone = ~text.startswith("[") & text.rlike(r"^\s*\{")
    checksum = F.hex(F.xxhash64(text))
    end = F.concat(F.lit(',[{"timestamp":"'), checksum, F.lit('"}]]'))
    wrapped = F.when(alone, F.concat(F.lit("[["), text, F.lit("]"), end)).otherwise(F.concat(F.lit("["), text, end))

    def checked(read: Column) -> Column:
        complete = (F.size(read) == 2) & (read[1][0]["timestamp"] == checksum) & ((F.size(read[0]) == 1) | ~alone)
        return F.when(complete, read[0])

    return computed_once(F.from_json(wrapped, ArrayType(ENVELOPE), STRICT), checked)


def unpack(records: DataFrame, keep: tuple[str, ...] = ("partition_no", "msg_offset")) -> DataFrame:
    """One row per event: ``keep`` columns, ``position`` and the event fields.

    ``event_time`` is the parsed wire time (null when the text does not match
    the strict wire format); a timed event is one with a non-null event time.
    """
    exploded = records.select(
        *keep, F.posexplode(parsed_envelope("msg_value")).alias("position", "event")
    )
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("event.user_id").alias("user_id"),
        F.col("event.emoji_type").alias("emoji_type"),
        F.col("event.timestamp").alias("ts_text"),
        wire_time(F.col("event.timestamp")).alias("event_time"),
    )


def timed(events: DataFrame) -> DataFrame:
    """Events with a parsed event time."""
    return events.where(F.col("event_time").isNotNull())


def n_events(value: Column | str = "msg_value") -> Column:
    """How many events a record yields."""
    return F.greatest(F.coalesce(F.size(parsed_envelope(value)), F.lit(0)), F.lit(0))


def with_event_count(records: DataFrame) -> DataFrame:
    """Add ``n_events``: the number of events the record yields (0 when none).

    It is the only element of an exploded array, since a filter on a plain column would parse the message again.
    """
    return records.select("*", F.explode(F.array(n_events())).alias("n_events"))


def value_kind(value: Column | str = "msg_value") -> Column:
    """'array', 'object' or 'other' for the decoded record value (null values are 'other')."""
    v = json_value(decoded_text(value))
    return (
        F.when(is_json_array(v), F.lit("array"))
        .when(is_json_object(v), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def reject_reason(value: Column | str = "msg_value") -> Column:
    """Why a record yields no events, checked in order.

    'null_value', 'not_json' (not one complete JSON value), 'not_envelope'
    (JSON but neither array nor object), 'bad_element' (an array holding a
    number, string or boolean) or 'empty' (an empty array). Only meaningful for
    records that yield no events.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.isNull(), F.lit("null_value")).otherwise(computed_once(json_value(decoded_text(col)), _fault))


def _fault(v: Column) -> Column:
    """What keeps a parsed value from giving events."""
    return (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~(is_json_array(v) | is_json_object(v)), F.lit("not_envelope"))
        .when(has_scalar_element(v), F.lit("bad_element"))
        .when(F.size(F.try_variant_get(v, "$", "array<variant>")) == 0, F.lit("empty"))
        .otherwise(F.lit("not_envelope"))
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that yield no events, with ``reason`` and ``value_bytes``.

    The cheap typed parse finds the records first; only those few are parsed a
    second time to name the reason.
    """
    no_events = records.where(n_events() == 0)
    return no_events.select(
        "partition_no",
        "msg_offset",
        reject_reason("msg_value").alias("reason"),
        F.octet_length("msg_value").cast("int").alias("value_bytes"),
    )
