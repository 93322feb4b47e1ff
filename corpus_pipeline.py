"""Preparation of a text corpus for training: select, deduplicate, decontaminate, redact, pack.

``STAGES`` lists the steps in order. Each takes the documents that the previous one kept and returns a DataFrame;
all but the last return the columns of the documents table. ``run`` writes every step's result as Parquet and reads it
back as the next step's input, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm import decontamination, importance_resampling, packing, personal_data, simhash
from applause.llm.spans import replaced
from applause.llm.storage import stored
from applause.llm.subwords import default_vocabulary
from applause.sources.tables import read_table


def _wrapped(docs: DataFrame) -> DataFrame:
    """The documents as ``text`` and one column with all others, so that none of them can clash with what a stage adds."""
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("others"), "text")


def _unwrapped(wrapped: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The documents with their columns as before. With a new ``text``, a count of characters is taken anew."""
    new = {"text": F.col("text")} if text is None else {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    changed = wrapped if text is None else wrapped.withColumn("new", text)
    return changed.select(*[new.get(c, F.col("others")[c]).alias(c) for c in columns])


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The wrapped documents with a number for each row, written so that it stays; ids may be null or repeated."""
    return stored(spark, _wrapped(docs).withColumn("row", F.monotonically_increasing_id()))


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws for their likeness to good text."""
    rows = _numbered(spark, docs)
    texts = rows.select("row", F.col("others.doc_id").alias("doc_id"), "text")
    judged = importance_resampling.resample(texts, read_table(spark, sf_dir, "labels"), key="row")
    return _unwrapped(rows.join(judged.where("selected").select("row"), "row", "left_semi"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has an id."""
    rows = _numbered(spark, docs)
    groups = simhash.near_duplicates(spark, rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    ids = rows.select("row", F.col("others.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return _unwrapped(rows.join(first, "row", "left_semi"), docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the passages that repeat benchmark items; a document of nothing else goes."""
    found = decontamination.with_benchmark_hits(_wrapped(docs), read_table(spark, sf_dir, "benchmark"))
    hit = F.size("hits.spans") > 0
    # The mark is a word, so the text before and after a passage cannot join into a new one.
    text = F.when(hit, replaced(F.col("text"), F.col("hits.spans"), "[removed]")).otherwise(F.col("text"))
    covered = F.aggregate("hits.words", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return _unwrapped(found.where(~hit | (covered < F.col("hits.n_words"))), docs.columns, text)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write personal data and secrets as a mark."""
    return _unwrapped(personal_data.redacted(_wrapped(docs)), docs.columns, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    return packing.pack(spark, packing.token_pieces(docs, default_vocabulary()))


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir))
    return docs
