"""Reaction files dropped in a landing folder.

Each file is one pretty-printed JSON document: an array of events (or one
event object). Files are read whole, one row per file, so a file's bytes are
parsed with the same envelope rule as topic records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def strip_bom(content: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(content, "^\\uFEFF", "")


def landing_files(spark: SparkSession, folder: str, stream: bool = True) -> DataFrame:
    """Files of a landing folder as (file_path, content); as a stream, each new file is read once."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("text").option("wholetext", "true").load(folder)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))
