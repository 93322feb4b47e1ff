"""Exact selection of the largest values of a column without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1_000


def largest_cut(df: DataFrame, value: str, k: int) -> float:
    """The ``k``-th largest of the finite doubles in ``value``; infinity for no rows wanted, minus infinity for all.

    Each turn counts rows in equal bins of the range that holds the answer and goes on with one bin, so only
    bin counts reach the driver. The range shrinks a thousandfold a turn until a single value is left in it.
    """
    low, high, rows = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if k <= 0:
        return float("inf")
    if k >= rows:
        return float("-inf")
    left = k
    while low < high:
        width = (high - low) / BINS
        if not width or low + width == low:
            break
        inside = df.where(F.col(value).between(low, high))
        number = F.least(F.floor((F.col(value) - low) / width), F.lit(BINS - 1))
        bins = inside.groupBy(number.alias("bin")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if row["n"] >= left:
                low, high = row["low"], row["high"]
                break
            left -= row["n"]
    return low
