"""Benchmark passages in training documents.

Documents form shards of bounded size, each with a full-text index of its own. Ten-word windows of the benchmark
items are searched in it backwards, their occurrences are located, and the words they cover are merged into spans.
The index holds every word of the shard; those that no item uses share one symbol. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.fm_index import FMIndex
from applause.llm.spans import merged
from applause.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text that one search structure holds; a larger benchmark is searched block by block.
BLOCK_CHARS = 16_000_000
#: Text that one index covers; a longer document has its own. An index takes some 25 bytes a character while it is built.
SHARD_CHARS = 2_000_000

#: Digits, letters and everything beyond ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SEPARATOR = np.zeros(1, np.int32)
FOUND = "n_words long, items array<long>, words array<struct<start:bigint,end:bigint>>, spans array<struct<start:bigint,end:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Windows:
    """All distinct windows of a set of items, as rows of word numbers."""

    def __init__(self, items: list[tuple[int, str | None]], width: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                owners.setdefault(tuple(ids[at : at + width]), set()).add(item_id)
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.rows = np.zeros((len(owners), width), np.int64)
        for row, window in zip(self.rows, owners):
            row[: len(window)] = window
        #: Stands for every word of no item.
        self.other = len(self.numbers) + 1


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marks.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def shards_of(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in groups of at most ``SHARD_CHARS`` characters or one text."""
    shard, size = [], 0
    for text in texts:
        length = len(text or "")
        if shard and size + length > SHARD_CHARS:
            yield shard
            shard, size = [], 0
        shard.append(text)
        size += length
    if shard:
        yield shard


def search_shard(texts: list[str | None], windows: Windows) -> list[tuple[int, list, list, list]]:
    """(n_words, items, word spans, text spans) for each text of a shard."""
    number, other = windows.numbers.get, windows.other
    shard = []
    for text in texts:
        words = words_of(text)
        shard += (np.fromiter((number(w, other) for w in words), np.int32, len(words)), SEPARATOR)
    sizes = [len(words) for words in shard[::2]]
    first = np.cumsum([0, *[n + 1 for n in sizes]])
    covered = np.zeros(first[-1] + 1, np.int32)
    items: dict[int, set[int]] = {}
    if sum(sizes) and len(windows.rows):
        index = FMIndex(np.concatenate(shard))
        low, high = index.search(windows.rows, windows.lengths)
        hits = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(hits)), hits)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(hits) - hits, hits) + low[which]
        starts = index.locate(rows)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + windows.lengths[which], -1)
        documents = np.searchsorted(first, starts, side="right") - 1
        for document, window in np.unique(np.stack((documents, which)), axis=1).T.tolist():
            items.setdefault(document, set()).update(windows.owners[window])
    hit = np.cumsum(covered) > 0
    result = []
    for k, (text, size) in enumerate(zip(texts, sizes)):
        if k not in items:
            result.append((size, [], [], []))
            continue
        spans = list(zip(*(x.tolist() for x in runs(hit[first[k] : first[k] + size]))))
        places = [m.span() for m in WORD.finditer(text)]
        result.append((size, sorted(items[k]), spans, [(places[a][0], places[b - 1][1]) for a, b in spans]))
    return result


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Add ``hits``: the document's ``n_words``, the ``items`` found, and what they cover.

    An occurrence of any ``width`` consecutive words of an item counts; a shorter item must occur whole. ``words``
    are the covered word spans, ``spans`` the same in code points. A null text has no words; null items and items
    without words are never found. The benchmark goes to the tasks in blocks of at most ``BLOCK_CHARS`` characters
    (and one item), whatever its size.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 2 * chars // BLOCK_CHARS + 1

    def finder(block: int):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in rows], width))

        @F.pandas_udf(FOUND)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                found = [row for shard in shards_of(texts.tolist()) for row in search_shard(shard, windows.value)]
                yield pd.DataFrame(found, columns=["n_words", "items", "words", "spans"])

        return find

    names = [f"_found_{block}" for block in range(blocks)]
    found = docs.select("*", *[finder(k)(docs["text"]).alias(name) for k, name in enumerate(names)])
    if blocks == 1:
        return found.withColumnRenamed(names[0], "hits")
    joined = {part: F.flatten(F.array(*[F.col(n)[part] for n in names])) for part in ("items", "words", "spans")}
    hits = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(joined["items"])).alias("items"),
        merged(joined["words"]).alias("words"),
        merged(joined["spans"]).alias("spans"),
    )
    return found.select(*[docs[f"`{c}`"] for c in docs.columns], hits.alias("hits"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark passages, and of which items."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("hits.words", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    listed = F.concat_ws(",", F.array_sort(F.col("hits.items").cast("array<string>")))
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
