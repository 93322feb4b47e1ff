"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, value: int, rows: int, among: Column | None = None) -> DataFrame:
    """``docs`` (doc_id, text) of at most ``rows`` documents whose ``label`` is ``value``.

    The rows with the smallest hashes of their ids are taken, so the sample is random and repeatable. ``among`` restricts
    the ids. Only the ids, ``rows`` at most, are broadcast.
    """
    chosen = labels.where(F.col(label) == value)
    if among is not None:
        chosen = chosen.where(among)
    ids = chosen.select(F.col("doc_id").cast("long")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
