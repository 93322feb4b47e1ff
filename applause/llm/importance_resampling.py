"""Quality selection by importance resampling.

Two generative models of hashed word and word-pair features are compared: one of the target text (documents
labelled as good), one of the raw corpus. A document's weight is the likelihood ratio of the two, normalised for its length.
Adding Gumbel noise to the log-weights and keeping the largest k draws k documents without replacement in proportion to
their weights. k is the share of good documents among the labelled ones, plus two standard errors in favour of keeping.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.ranking import largest_cut
from applause.llm.samples import labelled_sample
from applause.llm.storage import stored
from applause.llm.subwords import chunks, remembered
from applause.sources.tables import read_table

BUCKETS = 1 << 16
#: Good labelled documents that the target model is fitted on, at most.
TARGET_DOCS = 4_000
#: How strongly the length-normalised ratio (nats a feature) counts against the noise.
SHARPNESS = 60.0
#: Chunks that a Python worker remembers.
KNOWN_CHUNKS = 150_000
TOKEN = regex.compile(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+")


def _token_hasher(_: str) -> Callable[[str], bytes]:
    return lambda chunk: np.array([xxhash.xxh64_intdigest(t) for t in TOKEN.findall(chunk.lower())], np.uint64).tobytes()


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's words, numbers and runs of signs, and of their neighbouring pairs."""
    single = np.frombuffer(b"".join(map(remembered(_token_hasher, "", KNOWN_CHUNKS).__getitem__, chunks(text))), np.uint64)
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    return (np.concatenate((single, pairs ^ (pairs >> np.uint64(31)))) % np.uint64(BUCKETS)).astype(np.int64)


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    """Feature counts over all documents; each task adds up its own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py()), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[counted["bucket"].to_numpy(np.int64)] = counted["n"].to_numpy()
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """log p(bucket | target) - log p(bucket | raw), both smoothed towards the raw distribution."""
    shared = (raw + 1) / (raw + 1).sum()
    smooth = float(BUCKETS) / 8
    return np.log((target + smooth * shared) / (target.sum() + smooth)) - np.log((raw + smooth * shared) / (raw.sum() + smooth))


def resample(docs: DataFrame, labels: DataFrame, target_docs: int = TARGET_DOCS, sharpness: float = SHARPNESS, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """(doc_id, log_weight, selected) for every document; ``key`` names another column to return in place of ``doc_id``.

    ``labels`` (doc_id, quality) name good (1) and bad (0) documents; without any good one all documents stay. A text without features has
    the weight of average text. The noise is a function of ``seed`` and ``doc_id``, so a repeated run selects the same documents;
    documents whose values tie at the cut are all selected.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.col(key).alias("_id"))
    good, rated = labels.agg(F.count(F.when(F.col("quality") == 1, 1)), F.count("quality")).first()
    target = _bucket_counts(labelled_sample(docs, labels, "quality", 1, target_docs))
    ratios = spark.sparkContext.broadcast(log_ratios(target, _bucket_counts(docs)))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        found = (features(t) for t in texts)
        return pd.Series([float(ratios.value[f].mean()) if len(f) else 0.0 for f in found], dtype="float64")

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    weighed = stored(spark, docs.select("doc_id", "_id", (sharpness * weigh("text")).alias("log_weight")).withColumn("_key", noisy))
    rows = weighed.count()
    k = rows if not good else math.ceil(rows * min(1.0, good / rated + 2 * math.sqrt(good * (rated - good) / rated**3)))
    return weighed.select(F.col("_id").alias(key), "log_weight", (F.col("_key") >= largest_cut(weighed, "_key", k)).alias("selected"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its importance weight and whether the resampling keeps it."""
    return resample(read_table(spark, base_dir, "documents", "doc_id", "text"), read_table(spark, base_dir, "labels"))
