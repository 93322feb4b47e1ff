"""A stored table that takes batches: each batch is merged into the rows that share its keys."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """Rows kept in buckets by their keys, under a folder that every executor reaches.

    A merge writes new files for the buckets it touches and then switches to them by renaming one small file, so
    readers see the table before or after a merge and never in between, and a merge that fails changes nothing. One job may
    merge at a time. Files of earlier versions stay for readers that still use them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...], buckets: int = 16):
        self._spark, self._path, self._schema, self._keys, self._buckets = spark, path.rstrip("/"), schema, keys, buckets
        self._file = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._file(self._path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _state(self) -> dict:
        """The latest version: where each bucket's rows are, and the batches merged so far."""
        folder = self._file(f"{self._path}/versions")
        found = self._files.listStatus(folder) if self._files.exists(folder) else []
        versions = [int(f.getPath().getName()) for f in found if f.getPath().getName().isdigit()]
        if not versions:
            return {"version": 0, "buckets": {}, "batches": []}
        stream = self._files.open(self._file(f"{self._path}/versions/{max(versions)}"))
        try:
            return json.loads(self._spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, state: dict) -> None:
        written = self._file(f"{self._path}/versions/_{uuid.uuid4().hex}")
        stream = self._files.create(written)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if not self._files.rename(written, self._file(f"{self._path}/versions/{state['version']}")):
            raise OSError(f"cannot switch {self._path} to its new version")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(self._buckets)).cast("int")

    def read(self) -> DataFrame:
        """The table as of now."""
        return self._rows(list(self._state()["buckets"].values()))

    def merge(self, batch: DataFrame, combine: Combine, batch_id: str | None = None, large: bool = False) -> None:
        """Replace the rows of the batch's buckets with ``combine(those rows, batch)``.

        ``combine`` must leave rows alone whose keys the batch lacks. A named batch is merged once; merging it again
        changes nothing. A ``large`` batch is taken to touch every bucket, which saves storing it to find out.
        """
        state = self._state()
        if batch_id is not None and batch_id in state["batches"]:
            return
        stored = state["buckets"]
        look_first = bool(stored) and not large
        if look_first:
            batch = batch.persist()
            touched = {str(row[0]) for row in batch.select(self._bucket()).distinct().collect()}
            stored = {bucket: folder for bucket, folder in stored.items() if bucket in touched}
        folder = f"{self._path}/rows/{state['version'] + 1}-{uuid.uuid4().hex[:12]}"
        merged = combine(self._rows(list(stored.values())), batch).withColumn("_bucket", self._bucket())
        merged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
        if look_first:
            batch.unpersist()
        names = [f.getPath().getName() for f in self._files.listStatus(self._file(folder))]
        fresh = {name.removeprefix("_bucket="): f"{folder}/{name}" for name in names if name.startswith("_bucket=")}
        kept = {bucket: where for bucket, where in state["buckets"].items() if bucket not in stored}
        batches = state["batches"] + ([batch_id] if batch_id is not None else [])
        self._switch({"version": state["version"] + 1, "buckets": kept | fresh, "batches": batches})
