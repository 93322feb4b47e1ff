"""Personal data and secrets in documents.

Regular expressions propose spans, checksums and ranges confirm them (Luhn for cards, the remainder by 97 for bank
accounts), and words close by raise or lower a span's score where its form alone proves nothing. All of it is made of column
expressions. The patterns never give characters back that cannot matter, so a long run of letters or digits costs linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applause.llm.spans import merged, replaced
from applause.sources.tables import read_table

CONTEXT_CHARS = 40
ACCEPTED = 0.6
FOUND = "array<struct<start:bigint,end:bigint,match:string>>"
#: Characters of an international bank account number, and the countries where it has so many.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Ends at the country's length, so that words and accounts that follow stay out; other countries take what is there."""

    def account(country: str, groups: str, rest: str) -> str:
        return rf"{country}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){groups}{rest}"

    known = [
        account(f"(?:{countries.replace(' ', '|')})", f"{{{n // 4 - 1}}}", rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, countries in ACCOUNT_LENGTHS.items()
    ]
    listed = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = account(f"(?!{listed})[A-Z]{{2}}", "{2,7}", r"(?:\x20?[A-Z0-9]{1,3})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_ip(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _valid_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _valid_account(match: Column) -> Column:
    """International bank account number: country and check digits moved to the end leave 1 when divided by 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 30), F.substring(compact, 1, 4))
    rest = F.aggregate(
        F.filter(F.split(moved, ""), lambda c: c != ""),
        F.lit(0),
        lambda left, c: (left * F.when(c.rlike("[0-9]"), 10).otherwise(100) + F.conv(c, 36, 10).cast("int")) % 97,
    )
    return F.length(compact).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """What a span of one kind looks like and how it is confirmed."""

    name: str
    pattern: str
    needs: str  # a text without this substring (or, for "0", without digits) is not searched
    valid: object = None
    #: Score by form alone; ``near`` adds ``ACCEPTED`` when it matches the words around.
    form: float = 1.0
    near: str | None = None
    base: bool = True


#: In the order in which kinds are listed. ``\\G`` continues where the last match ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0", _valid_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "0", _valid_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(9, 15)),
    Kind("iban", _account_pattern(), "0", _valid_account, base=False),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,128}(?![A-Za-z0-9])", "0", None, 0.4, r"(?i)token|secret|passw|api.?key|credential", False),
    Kind("local_phone", r"(?<![0-9+(])(?<!\+[0-9]{1,3}[\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "0", None, 0.3, r"(?i)phone|\btel\b|\bcall\b|mobile|\bfax\b", False),
)


def _located(text: Column, matches: Column, gaps: Column) -> Column:
    """Places of ``matches``, given the stretches of ``text`` between them."""

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FOUND).alias("found"))
    return F.aggregate(pairs, start, add, lambda done: done["found"])


def with_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``personal``: an array of (start, rank, end, kind, base, score), sorted, in code points with exclusive ends.

    Per kind the matches are leftmost and do not overlap; different kinds may. ``rank`` is the kind's place in the list. A null
    text has none. Columns of the same name are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "personal"]
    has_digits = F.when(text.rlike("[0-9]"), F.lit(True)).otherwise(F.lit(False))
    found = docs.select(*rest, has_digits.alias("_digits"))

    def wanted(kind: Kind) -> Column:
        return F.col("_digits") if kind.needs == "0" else F.contains(text, F.lit(kind.needs))

    none = F.array().cast("array<string>")
    found = found.select(
        *rest,
        *[F.when(wanted(k), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(none).alias(f"_{k.name}") for k in kinds],
    )

    def spans(rank: int, kind: Kind) -> Column:
        matches = F.col(f"_{kind.name}")
        places = _located(text, matches, F.split(text, kind.pattern, -1))
        if kind.valid:
            places = F.filter(places, lambda s: kind.valid(s["match"]))

        def scored(s: Column) -> Column:
            score = F.lit(kind.form)
            if kind.near:
                before = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
                around = F.substring(text, (before + 1).cast("int"), (s["end"] - before + CONTEXT_CHARS).cast("int"))
                score = score + F.when(around.rlike(kind.near), ACCEPTED).otherwise(0.0)
            return F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                F.lit(kind.name).alias("kind"), F.lit(kind.base).alias("base"), score.alias("score"),
            )

        shape = "array<struct<start:bigint,rank:int,end:bigint,kind:string,base:boolean,score:double>>"
        kept = F.filter(F.transform(places, scored), lambda s: s["score"] >= ACCEPTED).cast(shape)
        return F.when(F.size(matches) > 0, kept).otherwise(F.array().cast(shape))

    return found.select(*rest, F.sort_array(F.concat(*[spans(i, k) for i, k in enumerate(kinds)])).alias("personal"))


def redacted(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """The same columns, with all personal data in ``text`` written as ``mark``. Null texts stay null."""
    found = with_personal_data(docs)
    places = F.transform("personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    clean = F.when(F.size("personal") > 0, replaced(F.col("text"), merged(places), mark)).otherwise(F.col("text"))
    return found.select(*[clean.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much personal data it holds and where."""
    found = with_personal_data(read_table(spark, base_dir, "documents", "doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[number(k.name) for k in KINDS if k.base],
        F.sha2(listed(F.filter("personal", lambda s: s["base"])), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )
