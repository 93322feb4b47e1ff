"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.storage import stored


def _regrouped(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node among them and itself.

    With ``both_ways`` only larger neighbours move; without, the smaller ones and the node itself do.
    The smallest neighbour is a plain aggregate, so a node with very many links stays cheap.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = joined.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``, longs).

    ``component`` is the smallest node reachable. The graph is rewritten in turns until every
    component is a star around its smallest node; each turn is cut from its lineage by a checkpoint.
    Self-links and repeated links are allowed; no links give no rows.
    """
    edges = stored(
        spark,
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
    )
    before = None
    while True:
        # An order-free digest tells whether a turn changed anything.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = stored(spark, _regrouped(_regrouped(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
