"""Log-probabilities of documents under a smoothed n-gram model of the corpus.

The model is a backoff automaton. Every word of the training text is a state, with an arc for every word that
ever followed it there; a weighted failure arc leads to the root, which knows every single word. A text is scored from left to
right: each word moves on from the state that the words before it led to, and adds the log-probabilities of the arcs taken.

The model grows with the corpus, so it is never in one place: documents are dealt into shards, and each shard receives
the corpus counts of its own words and word pairs. To get them, a shard sends sorted 64-bit keys of its n-grams,
divided by ranges of keys; for each range the counts of all shards are added up and returned in the order of the keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.storage import stored
from applause.sources.tables import read_table

SHARD_CHARS = 12_000_000
#: Shards for each range of keys; a range holds about as many n-grams as so many shards.
SHARDS_A_RANGE = 2
#: Words that one walk through the automaton covers. A state knows one word, so the next walk of a long text can start at once.
WALK_WORDS = 1_024
#: Occurrences of a word at which its arcs count as much as the root.
ROOT_WEIGHT = 500.0
#: The end of a text, counted as a token. Words hold no white space, so none equals it.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class Backoff:
    """The constants of the automaton; its counts come with each call."""

    train_tokens: int
    distinct: int
    discount: float

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their training count; all unseen words are one event."""
        if not self.train_tokens:
            return np.ones(len(counts))
        unseen = self.discount * self.distinct
        return np.where(counts > 0, counts - self.discount, unseen) / self.train_tokens

    def following(self, pairs: np.ndarray, before: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of words after others, by the counts of the pair, of the word before and of the word itself.

        Without the pair this is the failure arc's weight times the root's probability.
        """
        return (pairs + ROOT_WEIGHT * self.root(counts)) / (before + ROOT_WEIGHT)


class Automaton:
    """States, arcs and failure arcs for the words of one shard, with log10 weights.

    State ``w`` follows word ``w``; ``ROOT`` follows words never seen in training. ``counts`` are the words' training counts,
    ``pairs`` those of each word (``after``) behind another (``before``); pairs never seen have no arc.
    """

    ROOT = -1

    def __init__(self, model: Backoff, counts: np.ndarray, before: np.ndarray, after: np.ndarray, pairs: np.ndarray):
        seen = pairs > 0
        before, after, pairs = before[seen], after[seen], pairs[seen]
        names = before * len(counts) + after
        order = np.argsort(names)
        #: Closed by a name that no arc has, so that every search ends at an arc.
        self._arcs = np.append(names[order], np.iinfo(np.int64).max)
        self._weights = np.log10(model.following(pairs, counts[before], counts[after]))[order]
        self._failure = np.log10(ROOT_WEIGHT / (counts + ROOT_WEIGHT))
        self._root = np.log10(model.root(counts))
        self._next = np.where(counts > 0, np.arange(len(counts)), self.ROOT)

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after reading one word in each of ``states``, and the weights of the arcs taken."""
        names = states * len(self._next) + words
        arcs = np.searchsorted(self._arcs, names)
        taken = (self._arcs[arcs] == names) & (states != self.ROOT)
        weights = self._root[words]
        weights[taken] = self._weights[arcs[taken]]
        failed = ~taken & (states != self.ROOT)
        weights[failed] += self._failure[states[failed]]
        return self._next[words], weights

    def read(self, words: np.ndarray) -> np.ndarray:
        """The weight of every word of a text, or of texts in a row that all end with the same token, read in equal walks."""
        weights = np.empty(len(words))
        starts = np.arange(0, len(words), WALK_WORDS)
        states = self._next[words[starts - 1]]
        for at in range(min(WALK_WORDS, len(words))):
            places = starts + at
            if places[-1] >= len(words):
                places = places[:-1]
            states, weights[places] = self.step(states[: len(places)], words[places])
        return weights


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text; for all tokens in turn the key of the word, and of the word with the one before it."""
    number: dict[bytes, int] = {}
    ids = []
    for text in texts:
        found = tokens(text.as_py())
        ids.append(np.fromiter((number.setdefault(w, len(number)) for w in found), np.int32, len(found)))
    words = np.array([xxhash.xxh64_intdigest(w) for w in number], np.uint64)[np.concatenate(ids)]
    # Every text ends with the end token, which so stands before the first word of the next one.
    return np.array([len(i) for i in ids]), words, np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15) + words


def _corpus_counts(shards: DataFrame, ranges: int) -> DataFrame:
    """(shard, size, range, n, tokens, distinct, once, twice) for n-grams of ``size`` 1 and 2.

    ``n`` packs the training counts of the shard's distinct n-grams in the range, in the order of their keys. The
    last four columns describe the words of a range in one of its rows and are 0 in the others.
    """

    def count(table: pa.Table) -> pa.Table:
        lengths, *ngrams = _ngrams(table.column("text"))
        train = np.repeat(table.column("train").to_numpy(), lengths)
        shard, rows = table.column("shard")[0].as_py(), []
        for size, keys in enumerate(ngrams, 1):
            distinct, at = np.unique(keys, return_inverse=True)
            n = np.bincount(at[train], minlength=len(distinct))
            part = (distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(distinct)]
            for a, b in zip(cuts, cuts[1:]):
                steps = np.diff(distinct[a:b], prepend=np.uint64(0))
                rows.append((shard, size, int(part[a]), _packed(steps), _packed(n[a:b])))
        return pa.table(dict(zip(("shard", "size", "range", "keys", "n"), map(list, zip(*rows)))), schema=counted)

    def add(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("keys")]
        n = np.concatenate([_unpacked(x.as_py(), np.int64) for x in table.column("n")])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, n)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        result = table.select(["shard", "size", "range"]).append_column("n", pa.array(map(_packed, np.split(total[at], ends)), pa.binary()))
        words = total if table.column("size")[0].as_py() == 1 else total[:0]
        for name, value in (("tokens", words.sum()), ("distinct", (words > 0).sum()), ("once", (words == 1).sum()), ("twice", (words == 2).sum())):
            result = result.append_column(name, pa.array([int(value), *[0] * (len(table) - 1)], pa.int64()))
        return result

    counted = pa.schema([("shard", pa.int64()), ("size", pa.int32()), ("range", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())])
    sent = shards.groupBy("shard").applyInArrow(count, "shard long, size int, range long, keys binary, n binary")
    return sent.groupBy("size", "range").applyInArrow(
        add, "shard long, size int, range long, n binary, tokens long, distinct long, once long, twice long"
    )


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``train`` marks the documents that the model learns from. ``score`` is the model's log10 probability of
    the text, ``base_score`` that of an add-one word model; ``n_known`` counts tokens seen in training. In both models all unseen words
    are one event. A null or empty text is the end token alone. With no training text every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    n_shards = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS + 1
    shards = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)))
    counts = stored(docs.sparkSession, _corpus_counts(shards, -(-n_shards // SHARDS_A_RANGE)))
    train_tokens, distinct, once, twice = (x or 0 for x in counts.agg(*map(F.sum, ("tokens", "distinct", "once", "twice"))).first())
    model = Backoff(train_tokens, distinct, once / (once + 2 * twice) if once and twice else 0.5)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        lengths, *ngrams = _ngrams(table.column("text"))
        known = known.sort_by([("size", "ascending"), ("range", "ascending")])
        total = np.concatenate([_unpacked(n.as_py(), np.int64) for n in known.column("n")])
        kinds, text = np.unique(ngrams[0], return_inverse=True)
        counts, pairs = np.split(total, [len(kinds)])
        first = np.unique(ngrams[1], return_index=True)[1]
        likely = Automaton(model, counts, text[first - 1], text[first], pairs).read(text)
        starts, words = np.cumsum(lengths) - lengths, counts[text]
        base = np.log10((words + 1) / (model.train_tokens + model.distinct + 1))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_tokens": pa.array(lengths, pa.int64()),
                "n_known": pa.array(np.add.reduceat((words > 0).astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(lengths), model.train_tokens, np.int64)),
                "base_score": pa.array(np.add.reduceat(base, starts)),
                "score": pa.array(np.add.reduceat(likely, starts)),
            }
        )

    return shards.groupBy("shard").cogroup(counts.select("shard", "size", "range", "n").groupBy("shard")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def held_out_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log-probability, learned without the held-out seventh of the documents."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
