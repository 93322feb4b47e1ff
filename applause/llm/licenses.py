"""License statements in documents, by an exact set-similarity join with known notices.

A stretch of text, at most twice as long as a notice and over any line breaks, matches it if it contains at least four fifths
of the notice's distinct words, its name among them. The notice words are ordered by how many documents use them, rarest first. A match must
hold one of a notice's first few words (prefix filter), so only the text around those is looked at; it must have enough
notice words at all (length filter) and enough of those that are no rarer than the one found (positional filter). Only
what is left is compared in full. Everything is made of DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.storage import stored
from applause.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.8

#: Label and usual wording of license notices, and the word that tells a notice from others and may not be missing.
NOTICES = [
    ("agpl", "GNU Affero General Public License", "affero"),
    ("all-rights-reserved", "All rights reserved", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by", "Licensed under CC BY 4.0", "by"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "sa"),
    ("cc0", "This work has been dedicated to the public domain under CC0 1.0 Universal", "cc0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "general"),
    ("lgpl", "GNU Lesser General Public License", "lesser"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
]


def words(text: Column) -> Column:
    """Letters, digits and everything beyond ASCII make words; only A-Z change to lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), NOT_WORD), "")


def _notices(spark: SparkSession, notices: list[tuple[str, str, str]]) -> DataFrame:
    """(notice, label, name, length, parts, need): number of words, distinct words and how many of those a match must hold."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, label string, wording string, name string")
    parts = rows.select("notice", "label", "name", F.size(words(F.col("wording"))).alias("length"), F.array_distinct(words(F.col("wording"))).alias("parts"))
    return parts.withColumn("need", F.ceil(F.size("parts") * F.lit(CONTAINMENT) - 1e-9).cast("int"))


def _phrase_starts(found: Column) -> Column:
    """Word numbers at which "mit license", "apache license" or "general public license" begins, with the label."""

    def start(word: Column, at: Column) -> Column:
        before, second = F.get(found, at - 1), F.get(found, at - 2)
        place = F.when(before.isin("mit", "apache"), F.struct((at - 1).cast("long").alias("at"), before.alias("label"))).when(
            (before == "public") & (second == "general"), F.struct((at - 2).cast("long").alias("at"), F.lit("gpl").alias("label"))
        )
        return F.when(word == "license", place)

    return F.filter(F.transform(found, start), lambda p: p.isNotNull())


def similar_stretches(blocks: DataFrame, prefix: DataFrame) -> DataFrame:
    """(row, label, shared, containment, covered) for the notices that reach the threshold around a telling word.

    ``blocks``: (row, at, start, near) with the word number of a telling word and the words around it, from number ``start``;
    ``prefix``: (word, rest, label, name, length, parts, need) with the notices' telling words and the parts that are no rarer.
    ``covered`` lists the numbers of the words that the best stretch shares with the notice: most words, then in the notice's
    order, then the shortest.
    """
    here = F.col("at") - F.col("start")
    pairs = blocks.withColumn("word", F.get("near", here)).join(F.broadcast(prefix), "word")
    pairs = pairs.where(F.size(F.array_intersect("near", "rest")) >= F.col("need"))

    def stretch(first: Column) -> Column:
        """The first place of each notice word from ``first`` on."""
        window = F.slice("near", first + 1, 2 * F.col("length"))
        found = F.filter(F.transform("parts", lambda w: F.array_position(window, w).cast("int")), lambda p: p > 0)
        covered = F.transform(found, lambda p: p + first + F.col("start") - 1)
        ordered = found == F.array_sort(found)
        named = (F.col("name") == "") | F.array_contains(window, F.col("name"))
        return F.struct(F.when(named, F.size(found)).otherwise(0).alias("shared"), ordered.alias("ordered"), (-F.array_max(found)).alias("short"), covered.alias("covered"))

    starts = F.filter(F.sequence(F.greatest(here - 2 * F.col("length") + 1, F.lit(0)), here), lambda k: F.array_contains("parts", F.get("near", k)))
    best = pairs.withColumn("best", F.array_max(F.transform(starts, stretch))).where(F.col("best.shared") >= F.col("need"))
    return best.select("row", "label", "best.shared", (F.col("best.shared") / F.size("parts")).alias("containment"), "best.covered")


def license_statements(spark: SparkSession, docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """License phrases and notices of every document (doc_id, text).

    ``n_base`` counts phrases, ``first_word`` and ``last_word`` say where the first and last begin; ``score`` is the largest
    containment of a notice, 1 with any phrase and 0 without either. A null or empty text has no words and no labels.
    """
    known = _notices(spark, notices)
    rows = known.collect()
    vocabulary = sorted({w for r in rows for w in r.parts})
    least, reach = min(r.need for r in rows), 2 * max(r.length for r in rows)
    docs = docs.select("doc_id", "text")
    listed = F.array(*[F.lit(w) for w in vocabulary])
    used = docs.select(F.explode(F.array_intersect(words(F.col("text")), listed)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = {r.word: r.n for r in used.collect()}
    telling = []
    for r in rows:
        ordered = sorted(r.parts, key=lambda w: (counts.get(w, 0), w))
        telling += [(ordered[k], ordered[k:], r.label, r.name, r.length, r.parts, r.need) for k in range(len(ordered) - r.need + 1)]
    prefix = spark.createDataFrame(telling, "word string, rest array<string>, label string, name string, length int, parts array<string>, need int")
    telling_words = sorted({t[0] for t in telling})

    # One pass reads the texts: it leaves the phrases and the words around each telling word.
    found = F.col("_words")
    places = F.filter(F.transform(found, lambda w, k: F.when(w.isin(telling_words), k)), lambda k: k.isNotNull())

    def block(at: Column) -> Column:
        start = F.greatest(at - reach + 1, F.lit(0))
        return F.struct(at.alias("at"), start.alias("start"), F.slice(found, start + 1, at - start + reach).alias("near"))

    blocks = F.filter(F.transform(places, block), lambda b: F.size(F.array_intersect(b["near"], listed)) >= least)
    phrases = F.when(F.array_contains("_words", "license"), _phrase_starts(found))
    read = docs.select("doc_id", words(F.col("text")).alias("_words")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.size("_words").cast("long").alias("n_words"), phrases.alias("phrases"),
        F.when(F.arrays_overlap("_words", F.array(*[F.lit(w) for w in telling_words])), blocks).alias("blocks"),
    )
    read = stored(spark, read)

    similar = similar_stretches(read.select("row", F.explode("blocks").alias("b")).select("row", "b.*"), prefix)
    # Notices share much of their wording: each word counts for the closest one, and a notice left without words is none.
    closest = similar.select("*", F.explode("covered").alias("at")).groupBy("row", "at").agg(F.max(F.struct("shared", "containment", "label")).alias("best"))
    matched = closest.groupBy("row").agg(F.collect_set("best.label").alias("found"), F.max("best.containment").alias("containment"))
    none = F.array().cast("array<string>")
    base = F.coalesce(F.transform("phrases", lambda p: p["label"]), none)
    n_base = F.coalesce(F.size("phrases"), F.lit(0))
    return read.join(matched, "row", "left").select(
        "doc_id",
        "n_words",
        F.greatest(n_base, F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["at"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["at"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", none))), ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the licenses that it names."""
    return license_statements(spark, read_table(spark, base_dir, "documents", "doc_id", "text"))
