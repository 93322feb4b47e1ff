"""Arrays of half-open text spans (``start``, ``end`` in code points) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint>>"


def merged(spans: Column) -> Column:
    """Sorted spans of ``SPANS`` type without overlaps: those that overlap or touch become one."""

    def extend(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            F.coalesce(last["end"] >= span["start"], F.lit(False)),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans.cast(SPANS)), F.array().cast(SPANS), extend)


def replaced(text: Column, spans: Column, replacement: str) -> Column:
    """``text`` with every one of the merged ``spans`` written as ``replacement``."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.concat(done["kept"], before, F.lit(replacement)).alias("kept"), span["end"].alias("at"))

    return F.aggregate(
        spans, start, step, lambda done: F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    )
