"""Nearest neighbours of many query vectors among all vectors, by inner product.

Queries and candidates are dealt into blocks, and a task compares one block of each. Vectors are rounded to
bytes, whose products form tiles with a known greatest error. Only pairs that can still be among the nearest are
computed again from the original numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.sources.tables import read_table

NEAREST = 20
#: Numbers in a task's block of queries, and of candidates.
QUERY_NUMBERS = 16_000_000
CANDIDATE_NUMBERS = 500_000
#: Rows of one product tile.
TILE_QUERIES, TILE_CANDIDATES = 256, 8192
#: Products of this many bytes add up exactly in single precision.
EXACT_WIDTH = 2**24 // 127**2
#: Covers the rounding of the bounds themselves, as a share of the vectors' lengths.
SLACK = 1e-5

PAIRS = "query_id long, vec_id long, score double"


class Rounded:
    """Vectors as rows of whole numbers from -127 to 127, with what bounds the error of their products."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        whole = np.rint(vectors / self.scale[:, None])
        self.bytes = whole.astype(np.int8)
        self.length = np.linalg.norm(vectors, axis=1)
        self.rounded_length = np.linalg.norm(whole, axis=1) * self.scale
        self.error = np.linalg.norm(vectors - whole * self.scale[:, None], axis=1)


def product_tile(queries: Rounded, rows: slice, candidates: Rounded, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products and how far each can be off."""
    a, b = queries.bytes[rows], candidates.bytes[columns]
    products = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        products += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    products *= queries.scale[rows, None]
    products *= candidates.scale[columns]
    off = queries.error[rows, None] * candidates.length[columns]
    off += queries.rounded_length[rows, None] * (candidates.error[columns] + SLACK * candidates.length[columns])
    return products, off


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """(query, vector, score) of the ``k`` nearest vectors of a block for each query, itself excepted."""
    a, b = Rounded(queries), Rounded(vectors)
    # The heap of each query has its worst neighbour on top: the lowest score, of equals the greatest id.
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for top in range(0, len(query_ids), TILE_QUERIES):
        rows = slice(top, top + TILE_QUERIES)
        for left in range(0, len(vec_ids), TILE_CANDIDATES):
            columns = slice(left, left + TILE_CANDIDATES)
            products, off = product_tile(a, rows, b, columns)
            own = query_ids[rows, None] == vec_ids[columns]
            least = products - off
            least[own] = -np.inf
            needed = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[rows]])
            if least.shape[1] > k:
                needed = np.maximum(needed, np.partition(least, -k, axis=1)[:, -k])
            i, j = np.nonzero((products + off >= needed[:, None]) & ~own)
            scores = np.einsum("ij,ij->i", queries[top + i], vectors[left + j])
            for query, score, vec_id in zip((top + i).tolist(), scores.tolist(), vec_ids[left + j].tolist()):
                heap = heaps[query]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
    return [(q, -vec_id, score) for q, heap in zip(query_ids.tolist(), heaps) for score, vec_id in heap]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows in double precision, short ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return filled


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and all its numbers are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank from 1, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` chooses the queries among them. All other rows are candidates
    of a query, equal scores go by the smaller id, and fewer than ``k`` candidates are all listed. Vectors that are null,
    zero, or hold null or non-finite numbers take no part, nor do rows without an id. A shorter vector counts as filled up
    with zeros. Of rows that share an id the least vector counts. Every row is sent once to each block of queries and
    every query once to each block of candidates.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    size = rows.agg(F.count("*"), F.count(F.when(is_query, 1)), F.max(F.size("embedding"))).first()
    width = size[2] or 1
    query_blocks = size[1] * width // QUERY_NUMBERS + 1
    candidate_blocks = size[0] * width // CANDIDATE_NUMBERS + 1
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            sides = [(t["vec_id"].to_numpy(), _matrix(t["embedding"], width)) for t in (queries, candidates)]
            found = nearest_in_block(*sides[0], *sides[1], k)
        query_id, vec_id, score = zip(*found) if found else ((), (), ())
        return pa.table(
            {"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())}
        )

    asked = dealt(rows.where(is_query), "query_block", query_blocks, "candidate_block", candidate_blocks)
    offered = dealt(rows, "candidate_block", candidate_blocks, "query_block", query_blocks)
    tile = ("query_block", "candidate_block")
    found = asked.groupBy(*tile).cogroup(offered.groupBy(*tile)).applyInArrow(search, PAIRS)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return nearest(read_table(spark, base_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
