"""Schemas of the reaction data model.

An event is what a client posts: ``user_id``, ``emoji_type`` and ``timestamp``.
An envelope is one topic message holding a JSON array of events (or one bare
event object). A result is one published window count.
"""

from pyspark.sql import types as T

# One reaction as clients send it; all fields nullable, extra fields ignored.
EVENT = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("emoji_type", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)

# One topic message: an array of events. A bare object reads as a one-element array.
ENVELOPE = T.ArrayType(EVENT)

# The same envelope with each field kept as a variant, so JSON types stay visible.
RAW_FIELDS = T.ArrayType(
    T.StructType(
        [
            T.StructField("user_id", T.VariantType(), True),
            T.StructField("emoji_type", T.VariantType(), True),
            T.StructField("timestamp", T.VariantType(), True),
        ]
    )
)

# Columns of a raw topic record as dumped from the broker.
RAW_RECORD = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("append_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
    ]
)

# One unpacked event with its lineage.
EVENT_ROW = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("emoji_type", T.StringType(), True),
        T.StructField("ts_text", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

# The four keys of a published result message.
RESULT_KEYS = ("window_start", "window_end", "emoji_type", "count")

# The reaction types the clients offer.
KNOWN_TYPES = ("happy", "sad", "neutral", "pensive", "heart")
