"""Greedy subword counts of every document, without building the pieces.

The vocabulary becomes a trie whose nodes carry a failure link and the number of
pieces that following the link completes. One pass over a word's symbols then
gives its greedy longest-match length: each symbol either goes down the trie or
follows links, and the completed pieces are added up from the precomputed counts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.subwords import WordSplitter, chunks, default_vocabulary, load_tokenizer, remembered
from applause.sources.tables import read_table

WORD_END = "</w>"


class PieceCounter:
    """Longest-match automaton over a vocabulary whose word-final pieces end in ``</w>``.

    A word's last symbol is written as the symbol with the end mark, so a word-final piece can
    only match at the end of a word. A word with a symbol the vocabulary lacks counts as one piece.
    """

    def __init__(self, vocabulary: list[str]):
        self._next: list[dict[str, int]] = [{}]
        ends = [False]
        for piece in vocabulary:
            node = 0
            for symbol in self.symbols(piece):
                child = self._next[node].get(symbol)
                if child is None:
                    child = self._next[node][symbol] = len(self._next)
                    self._next.append({})
                    ends.append(False)
                node = child
            ends[node] = True
        self._link: list[int | None] = [None] * len(self._next)
        self._popped = [0] * len(self._next)
        self._connect(ends)

    @staticmethod
    def symbols(piece: str) -> list[str]:
        if piece.endswith(WORD_END) and len(piece) > len(WORD_END):
            body = piece[: -len(WORD_END)]
            return [*body[:-1], body[-1] + WORD_END]
        return list(piece)

    def _connect(self, ends: list[bool]) -> None:
        """Breadth first: a node that is a piece pops itself; any other pops what its parent's links complete."""
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self._next[parent].items():
                queue.append(node)
                if ends[node]:
                    self._link[node], self._popped[node] = 0, 1
                    continue
                at, popped = self._link[parent], self._popped[parent]
                while at is not None and symbol not in self._next[at]:
                    popped += self._popped[at]
                    at = self._link[at]
                if at is not None:
                    self._link[node], self._popped[node] = self._next[at][symbol], popped

    def count(self, word: str) -> int:
        node = total = 0
        for symbol in self.symbols(word + WORD_END):
            while symbol not in self._next[node]:
                total += self._popped[node]
                link = self._link[node]
                if link is None:
                    return 1
                node = link
            node = self._next[node][symbol]
        while node:
            link = self._link[node]
            if link is None:
                return 1
            total += self._popped[node]
            node = link
        return total


def _chunk_counter(path: str) -> Callable[[str], complex]:
    """(words, pieces) of a chunk, as the two parts of a complex number."""
    counter, splitter = PieceCounter(list(load_tokenizer(path).get_vocab())), WordSplitter(path)

    def measure(chunk: str) -> complex:
        words = splitter.words(chunk)
        return complex(len(words), sum(map(counter.count, words)))

    return measure


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` (longs) for the whole text; null and empty texts have none.

    Existing columns of those names are replaced. There is no shuffle.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        # One sum adds both counts.
        known = remembered(_chunk_counter, vocabulary).__getitem__
        totals = [sum(map(known, chunks(text)), 0j) for text in texts]
        return pd.DataFrame({"n_words": [int(t.real) for t in totals], "n_tokens": [int(t.imag) for t in totals]})

    kept = [c for c in docs.columns if c not in ("n_words", "n_tokens")]
    return docs.select(*[docs[f"`{c}`"] for c in kept], measure(docs[text]).alias("_counts")).select(
        *[F.col(f"`{c}`") for c in kept], "_counts.n_words", "_counts.n_tokens"
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and greedy subword tokens of every document."""
    return with_token_counts(read_table(spark, base_dir, "documents", "doc_id", "text"), default_vocabulary()).drop("text")
