"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are compared only around anchors, the words of a covering code. The code is the
perfect (63, 57) Hamming code with a free 64th bit: every 64-bit value is at most one bit from an
anchor. Two fingerprints within two bits have a value between them that is at most one bit from both,
and that value has an anchor at most one bit away. So a fingerprint copied to every anchor within two bits
(2 or 33 of them) meets each of its partners, and no anchor can ever hold more than the 2,081
values that lie within two bits of it, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.graph import components
from applause.llm.storage import stored
from applause.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCK_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, of the hashes of all word shingles. No words: zero."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK_SHINGLES):
        bits = np.unpackbits(hashes[at : at + BLOCK_SHINGLES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed long. No shuffle."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, "doc_id long, bits long")


def anchors_within_two(bits: Column) -> Column:
    """All code words at most two bits from ``bits``.

    Position p of the first 63 bits counts as the number p (from 1); a value belongs to the code if the
    numbers of its set bits cancel under exclusive or. What is left over, the syndrome, names the one bit to
    flip, or the pairs of bits. The 64th bit is free.
    """
    zero = F.lit(0).cast("long")

    def parity(k: int) -> Column:
        mask = sum(1 << (p - 1) for p in range(1, 64) if p >> k & 1)
        return F.shiftleft(F.bit_count(bits.bitwiseAND(F.lit(mask))) % 2, k)

    def flip(position: Column) -> Column:
        """Positions 1 to 63; 0 flips nothing."""
        return F.when(position == 0, zero).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), position - 1))

    syndrome = reduce(lambda a, b: a + b, (parity(k) for k in range(6)))
    # p and (p xor syndrome) together leave the code's syndrome; with p or its partner 0, one flip is enough.
    pairs = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda p: p < p.bitwiseXOR(syndrome))
    flips = F.transform(pairs, lambda p: flip(p).bitwiseXOR(flip(p.bitwiseXOR(syndrome))))
    last = F.lit(-(1 << 63))
    on_code = F.array(zero, last)
    one_away = F.concat(flips, F.array(flip(syndrome).bitwiseXOR(last)))
    # A code word itself has no pairs; its only neighbours within two bits are itself and the free bit's flip.
    masks = F.when(syndrome == 0, on_code).otherwise(one_away)
    return F.transform(masks, lambda m: m.bitwiseXOR(bits))


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Positions of enough close pairs to connect all that are connected, at most one for each value."""
    left, links = np.arange(len(values)), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= distance
            found = left[near].tolist()
            links += [(at, other) for other in found]
            reached += found
            left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between ``node`` ids whose ``bits`` differ in at most ``distance`` (0 to 2) bits.

    ``distinct`` holds each fingerprint once. Not all pairs are listed, but every pair is connected.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the anchors cover distances up to 2 bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = [], []
            offsets = batch.column(0).offsets.to_numpy()
            members = batch.column(0).values
            bits = members.field("bits").to_numpy().view(np.uint64)
            nodes = members.field("node").to_numpy()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for a, b in spanning_links(bits[start:end], distance):
                    first.append(nodes[start + a])
                    second.append(nodes[start + b])
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], names=["a", "b"])

    copies = distinct.select(F.explode(anchors_within_two(F.col("bits"))).alias("anchor"), "bits", "node")
    met = copies.groupBy("anchor").agg(F.collect_list(F.struct("bits", "node")).alias("members")).where(F.size("members") > 1)
    return met.select("members").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``distance`` bits, the
    document itself included. Null and empty texts have fingerprint zero and are linked like any other.
    Equal fingerprints are joined before anything is compared, so exact copies cost one row in all.
    """
    prints = stored(spark, fingerprints(docs, shingle_words))
    distinct = stored(spark, prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    found = components(spark, fingerprint_links(distinct, distance))
    classes = distinct.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return near_duplicates(spark, read_table(spark, base_dir, "documents", "doc_id", "text"))
