"""Intermediate tables that several plans of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from applause.session import fresh_dir, settings

#: Rows that a task passes to Python at once. A batch is held several times on its way, and whole texts are long.
BATCH_ROWS = 1_000


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and written to a new folder under ``spark.checkpoint.dir``.

    Every executor reaches the files, so losing one costs no recomputation. The folder is removed when
    the session's process ends.
    """
    path = fresh_dir(spark, "table")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}):
        df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
