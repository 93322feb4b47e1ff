"""Quality rules whose limits follow the data.

A fixed share of repeated or symbol text that is normal in one language or source is a sign of junk in another. So
the limits are taken from quantile sketches of each language and source; sketches merge, and a group too small to judge
itself uses the merged sketch of its language. Two plain rules (too few words, mostly repeated words) hold everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.storage import stored
from applause.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A group with fewer documents is judged by its language.
GROUP_DOCS = 200
#: Distance from the upper quartile, in interquartile ranges, and the least range that counts, for each measure.
FENCE = 4.0
LEAST_RANGE = {"chars_a_word": 1.0, "symbol_share": 0.015, "repeated_line_share": 0.1, "repeated_word_share": 0.1}

POSITION_BITS = 31


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def with_measures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the counts the rules need. A null text has no words.

    Repeated words are those covered by a three-word window that occurs more than once. The windows' hashes are sorted with
    their positions packed into the low bits, which leaves few candidates; those are compared by their full hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rest = [c for c in docs.columns if c != "text"]
    measured = docs.select(
        *rest,
        F.array_remove(F.split(text, SPACE), "").alias("_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    measured = measured.select(
        *rest, "word_chars", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(window, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))).alias("_hashes"),
    )
    low = (1 << POSITION_BITS) - 1
    packed = F.transform("_hashes", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
    measured = measured.withColumn("_packed", F.sort_array(packed))

    def high(value: Column) -> Column:
        return F.shiftright(value, POSITION_BITS)

    # Beyond the ends, get() gives null, which counts as different.
    alike = F.filter(
        "_packed", lambda v, i: (high(v) == high(F.get("_packed", i + 1))) | (high(v) == high(F.get("_packed", i - 1)))
    )
    positions = F.transform(alike, lambda v: v.bitwiseAND(F.lit(low)).cast("int"))
    exact = F.sort_array(F.transform(positions, lambda p: F.struct(F.get("_hashes", p).alias("h"), p.alias("at"))))
    measured = measured.withColumn("_exact", exact)
    twice = F.filter(
        "_exact", lambda v, i: (v["h"] == F.get("_exact", i + 1)["h"]) | (v["h"] == F.get("_exact", i - 1)["h"])
    )
    measured = measured.withColumn("_starts", F.sort_array(F.transform(twice, lambda v: v["at"])))
    covered = F.transform("_starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3))).cast("long"))
    return measured.withColumn("n_repeat_words", _total(covered)).drop("_hashes", "_packed", "_exact", "_starts")


def _with_shares(measured: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return measured.withColumns(
        {
            "chars_a_word": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
            "repeated_word_share": share("n_repeat_words", "n_words"),
        }
    )


def adaptive_limits(shares: DataFrame) -> DataFrame:
    """(lang, source, max_<measure>...): upper limits of every language and source."""
    group = ["lang", "source"]
    own = shares.groupBy(*group).agg(F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in LEAST_RANGE])
    language = own.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in LEAST_RANGE])
    both = own.join(language, own["lang"].eqNullSafe(language["lang"])).drop(language["lang"])

    def limit(measure: str, least: float) -> Column:
        sketch = F.when(F.col("docs") >= GROUP_DOCS, F.col(measure)).otherwise(F.col(f"lang_{measure}"))
        lower, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return upper + FENCE * F.greatest(upper - lower, F.lit(least))

    return both.select(*group, *[limit(m, least).alias(f"max_{m}") for m, least in LEAST_RANGE.items()])


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document (doc_id, text, lang, source).

    Null languages and sources form groups of their own. Documents that fail a plain rule do not shape the limits.
    """
    measured = stored(spark, _with_shares(with_measures(docs.select("doc_id", "text", "lang", "source"))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    limits = adaptive_limits(measured.where("not base_failed")).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    within = F.lit(True)
    for measure in LEAST_RANGE:
        within = within & F.coalesce(F.col(measure) <= F.col(f"max_{measure}"), F.lit(True))
    return measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & within)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text", "lang", "source")
    return judge(spark, docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
