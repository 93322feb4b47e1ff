"""Packing of tokenized documents into training sequences of fixed length.

Placement keeps the open sequences' remaining gaps evenly used: each document goes where
the sum, over gap sizes, of the squared number of open sequences becomes smallest. Documents
are taken longest first, and a new sequence is opened only when no gap is large enough, so
the short documents at the end fill what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.storage import stored
from applause.llm.subwords import SPECIAL_MARK, Memory, WordSplitter, chunks, default_vocabulary, load_tokenizer, remembered
from applause.sources.tables import read_table

END_ID = 1
SEQUENCE_TOKENS = 4096
#: Pieces that one task packs; about a thousand times as many as a sequence holds, so that the
#: sequence each task leaves unfilled does not count.
GROUP_PIECES = 40_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


def _chunk_encoder(path: str) -> Callable[[str], bytes]:
    """Little-endian ids of a chunk."""
    tokenizer, splitter = load_tokenizer(path), WordSplitter(path)
    model = tokenizer.model

    def word_ids(word: str) -> bytes:
        return np.array([t.id for t in model.tokenize(word)], "<u4").tobytes()

    words = Memory(word_ids, 200_000)

    def encode(chunk: str) -> bytes:
        if SPECIAL_MARK in chunk:  # may name a special token
            return np.array(tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(words.__getitem__, splitter.words(chunk)))

    return encode


def document_ids(text: str | None, vocabulary: str) -> bytes:
    """A text's token ids and the end id, as little-endian 32-bit numbers."""
    return b"".join(map(remembered(_chunk_encoder, vocabulary).__getitem__, chunks(text))) + END_ID.to_bytes(4, "little")


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of at most ``size`` tokens. Only longer documents are cut.

    A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = document_ids(text.as_py(), vocabulary)
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for lengths given in falling order."""
    open_by_gap = np.zeros(size + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(open_by_gap[length:]) + length
        if len(gaps):
            # Moving one sequence from gap g to g - length changes the sum of squares by
            # 2 * (n[g - length] - n[g] + 1); a filled sequence leaves the sum altogether.
            change = 2 * (open_by_gap[gaps - length] - open_by_gap[gaps] + 1)
            if gaps[0] == length:
                change[0] = 1 - 2 * open_by_gap[length]
            gap = int(gaps[np.argmin(change)])
            number = waiting[gap].pop()
            open_by_gap[gap] -= 1
        else:
            gap, number, opened = size, opened, opened + 1
        sequence[i], offset[i] = number, size - gap
        if gap > length:
            waiting[gap - length].append(number)
            open_by_gap[gap - length] += 1
    return sequence, offset


def pack(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and a gapless ``offset`` in it.

    Pieces are dealt at random, by a hash of document and piece, into groups that one task packs;
    only the few numbers of a piece are shuffled, never its text or ids. Within a group the order is fixed by
    length, document and piece, so a repeated task gives the same sequences.
    """
    pieces = stored(spark, pieces)
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(
            ["length", "doc_id", "piece", "start", "ids_crc32"], ascending=[False, True, True, True, True]
        )
        sequence, rows["offset"] = place(rows["length"].to_numpy(), size)
        rows.insert(rows.columns.get_loc("offset"), "sequence_id", (int(key[0]) << 32) + sequence)
        return rows

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack_group, PACKED)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as training sequences of 4,096 tokens: one row for each piece and its place."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    return pack(spark, token_pieces(docs, default_vocabulary()))
