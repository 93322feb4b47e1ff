"""Parquet table access.

Every job names the columns it needs so that the scan reads only those
(``ReadSchema`` in the plan) and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, projecting ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
