"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model learns the spelling of the words in toxic documents, one that in ordinary documents. Both predict a letter
from the letters before it in the word and fall back to continuation counts that the classes share, so an expression
that is rare in both says nothing about toxicity, while a known stem counts with every ending. The length-normalised
difference of the two log-likelihoods, together with its certainty in a text of that length, gives the score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.decontamination import words_of
from applause.llm.samples import labelled_sample
from applause.llm.subwords import Memory
from applause.sources.tables import read_table

#: Labelled documents of each class that the models are fitted on, at most.
SAMPLE_DOCS = 3_000
CONTEXT_LETTERS = 6
DISCOUNT = 0.75
DECISION = 0.7
#: In nats.
CLEAR_RATIO = 2.0
WORD_START, WORD_END = "<", ">"


def _letters(word: bytes) -> str:
    return WORD_START + word.decode() + WORD_END


class SharedBackoff:
    """Kneser-Ney letter probabilities from the counts of all classes together."""

    def __init__(self, grams: Counter):
        self._count, kinds = Counter(grams), set(grams)
        for _ in range(CONTEXT_LETTERS):
            # A shorter sequence counts by the number of different letters seen before it.
            shorter = Counter(g[1:] for g in kinds if len(g) > 1 and g[0] != WORD_START)
            self._count.update({g: n for g, n in shorter.items() if g not in grams})
            kinds = set(shorter)
        self._total: Counter = Counter()
        self._kinds: Counter = Counter()
        for gram, n in self._count.items():
            self._total[gram[:-1]] += n
            self._kinds[gram[:-1]] += 1

    def probability(self, gram: str) -> float:
        likely, weight = 0.0, 1.0
        while len(gram) > 1:
            total = self._total[gram[:-1]]
            if total:
                likely += weight * max(self._count[gram] - DISCOUNT, 0) / total
                weight *= DISCOUNT * self._kinds[gram[:-1]] / total
            gram = gram[1:]
        return likely + weight * (self._count[gram] + 1) / (self._total[""] + 256)


class ClassModels:
    """Log-likelihood ratios, toxic to ordinary, of words."""

    def __init__(self, toxic: list[str | None], ordinary: list[str | None]):
        counts = [self._count(texts) for texts in (toxic, ordinary)]
        shared = SharedBackoff(counts[0] + counts[1])
        contexts = []
        for count in counts:
            seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for gram, n in count.items():
                seen[gram[:-1]][0] += n
                seen[gram[:-1]][1] += 1
            contexts.append(seen)

        def share(k: int, context: str) -> float:
            """What class k leaves to the shared counts in a context."""
            total, kinds = contexts[k].get(context, (0, 0))
            return DISCOUNT * kinds / total if total else 1.0

        #: For a letter that neither class has seen in a context, the shared probability cancels.
        self._open = {c: math.log(share(0, c) / share(1, c)) for c in contexts[0].keys() | contexts[1].keys()}
        self._arc = {}
        for gram in counts[0].keys() | counts[1].keys():
            context, backoff = gram[:-1], shared.probability(gram)
            toxic_p, ordinary_p = (
                max(counts[k][gram] - DISCOUNT, 0) / contexts[k].get(context, (1,))[0] + share(k, context) * backoff for k in (0, 1)
            )
            self._arc[gram] = math.log(toxic_p / ordinary_p)
        self._words: Memory | None = None

    @staticmethod
    def _count(texts: list[str | None]) -> Counter:
        """Letter sequences of the words; a document counts each of its words once, however often it repeats lines."""
        words, grams = Counter(w for text in texts for w in set(words_of(text))), Counter()
        for word, n in words.items():
            letters = _letters(word)
            for at in range(1, len(letters)):
                grams[letters[max(0, at - CONTEXT_LETTERS) : at + 1]] += n
        return grams

    def word(self, word: bytes) -> float:
        letters, total = _letters(word), 0.0
        for at in range(1, len(letters)):
            gram = letters[max(0, at - CONTEXT_LETTERS) : at + 1]
            found = self._arc.get(gram)
            total += self._open.get(gram[:-1], 0.0) if found is None else found
        return total

    def _clear_ratio(self, word: bytes) -> float:
        return max(0.0, self.word(word) - CLEAR_RATIO)

    def __getstate__(self) -> dict:
        """Tasks start with an empty memory of words."""
        return self.__dict__ | {"_words": None}

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Mean ratio of a text's words, and the mean times the root of their number; zeros without words.

        Ratios below ``CLEAR_RATIO`` count as none: added up over a long text, they tell its language and topic.
        """
        if self._words is None:
            self._words = Memory(self._clear_ratio)
        words = words_of(text)
        mean = sum(map(self._words.__getitem__, words)) / max(1, len(words))
        return mean, mean * math.sqrt(len(words))


class ToxicityScorer:
    """Class models from two thirds of the labelled texts, turned into probabilities with the others."""

    def __init__(self, toxic: list[str | None], ordinary: list[str | None]):
        fit, check = zip(*(([t for i, t in enumerate(c) if i % 3], c[::3]) for c in (toxic, ordinary)))
        self.models = ClassModels(*fit)
        self.weights = np.zeros(3)
        if check[0] and check[1]:
            x = np.array([[1.0, *self.models.evidence(t)] for texts in check for t in texts])
            y = np.repeat([1.0, 0.0], [len(check[0]), len(check[1])])
            self.weights = _logistic(x, y)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ [1.0, *self.models.evidence(text)], -40, 40))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, train: Column | None = None, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(doc_id, score, predicted) for every document; ``predicted`` is 1 from a score of 0.7 on.

    ``labels`` (doc_id, toxic) teach the models, with at most ``sample_docs`` documents of each class; ``train`` restricts them.
    A text without words has no evidence and gets the score of neutral text. Without labels of both classes every score is 0.5.
    """
    spark = docs.sparkSession
    toxic, ordinary = (labelled_sample(docs, labels, "toxic", v, sample_docs, train).orderBy("doc_id").collect() for v in (1, 0))
    scorer = spark.sparkContext.broadcast(ToxicityScorer([r.text for r in toxic], [r.text for r in ordinary]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([scorer.value.score(t) for t in texts], dtype="float64")

    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def held_out_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity_scores(
        read_table(spark, base_dir, "documents", "doc_id", "text"), read_table(spark, base_dir, "labels"), ~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
