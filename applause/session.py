"""Session helpers shared by every job.

All jobs render and parse times in UTC, so each job pins the session time zone
before building its plan. Jobs that write intermediate tables (stream replays,
stored tables) put them under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session settings that results depend on.

    Window bounds and wire times are UTC text, and of a JSON object's repeated keys the last one counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the streams that are started within; each stream keeps those it started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir``. A local session without the setting gets a
    fresh folder of its own; a cluster session must name one, because executors
    on other machines cannot see a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running this job"
        )
    root = tempfile.mkdtemp(prefix="applause-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """An unused folder under the shared root for one run of one job, removed when the session's process ends."""
    own = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")
    files = own.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(own)
    files.deleteOnExit(own)
    return f"{own}/data"


def build_session(app_name: str = "applause", master: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Envelope parsing is CPU-bound per byte; smaller post-shuffle partitions keep every core busy.
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark
