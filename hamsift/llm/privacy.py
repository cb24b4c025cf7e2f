"""Finding and removing personal data, and terms that give it away.

Patterns find e-mail, IP, card and phone numbers. A term may still reveal whose
document it is: corpus counts tell how much a term says about a protected value
that occurs with it. Whole values seldom recur, but their parts do, such as the
domain of an address or the network of an IP number, so parts count as values too.
A term that gives away more than an allowed share of a value's information is
removed along with it, if the two meet more often than chance explains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.storage import free_name, stored

#: Kinds in their order, with patterns that read any text in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
NOT_LETTERS = r"[^\p{L}]+"
LETTERS = r"\p{L}+"
MAX_DISCLOSURE = 0.95
#: The chance of taking any pair at all for a disclosure that is none, over all pairs looked at.
CHANCE = 0.05
_FOUND = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: Column) -> Column:
    """All matches of a pattern, leftmost first: array of (start, end, value) in code points, end exclusive."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(found))).alias("out"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("out")), step, lambda state: state["out"])


def _passes(kind: str) -> Callable[[Column], Column]:
    """The check that a match of ``kind`` must pass."""

    def check(match: Column) -> Column:
        value = match["value"]
        digits = F.regexp_replace(value, "[^0-9]", "")
        if kind == "ip":
            return value.rlike(IP_PARTS)
        if kind == "card":
            return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)

    return check


def _ranked(found: Column, kind: str) -> Column:
    rank = [*PATTERNS, TERM].index(kind)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))


def personal_data(text: Column) -> Column:
    """Array of (start, rank, end, kind, value), by start and kind. A null text has none.

    Matches that fail their kind's check are dropped; spans of different kinds may overlap.
    """
    body = F.coalesce(text, F.lit(""))
    none = F.array().cast(_FOUND)
    hints = {"email": body.contains("@"), "ip": body.rlike(r"[0-9]\.[0-9]"), "card": body.rlike("[0-9][ -]?[0-9]"), "phone": body.contains("+")}
    kinds = [
        _ranked(F.when(hints[kind], F.filter(matches(body, F.lit(pattern)), _passes(kind))).otherwise(none), kind)
        for kind, pattern in PATTERNS.items()
    ]
    return F.array_sort(F.concat(*kinds))


def _entities(found: Column) -> Column:
    """The distinct values of ``found`` and their parts that other values may share.

    Parts are an address's name and its domains, an IP number's networks, a phone
    number's country and area code, and a card number's issuer.
    """

    def parts(match: Column) -> Column:
        value, kind = match["value"], match["kind"]
        labels = F.split(F.lower(F.substring_index(value, "@", -1)), r"\.")
        domains = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)), lambda at: F.concat(F.lit("@"), F.array_join(F.slice(labels, at, F.size(labels)), ".")))
        digits = F.regexp_replace(value, "[^0-9]", "")
        area = F.regexp_replace(F.regexp_extract(value, r"^\+[0-9]+[ ().-]+[0-9]+", 0), "[^0-9]", "")
        return (
            F.when(kind == "email", F.concat(F.array(F.concat(F.lower(F.substring_index(value, "@", 1)), F.lit("@"))), domains))
            .when(kind == "ip", F.array(*[F.concat(F.substring_index(value, ".", n), F.lit(".")) for n in (2, 3)]))
            .when(kind == "phone", F.when(area != "", F.array(F.concat(F.lit("+"), area))).otherwise(F.array().cast("array<string>")))
            .otherwise(F.array(F.concat(F.lit("card "), F.left(digits, F.lit(6)))))
        )

    return F.array_distinct(F.concat(found["value"], F.flatten(F.transform(found, parts))))


def text_terms(spanned: DataFrame) -> DataFrame:
    """(key, values, terms) of every distinct text in ``spanned`` (text, found), stored: its protected values and its other words.

    Words of three letters or more count, in lower case. Those inside a protected value don't, so no value
    reveals itself. Copies of a text say nothing new and count once.
    """
    outside = redacted(F.col("text"), F.col("found"), lambda span: F.lit(" "))
    terms = F.filter(F.array_distinct(F.split(F.lower(outside), NOT_LETTERS)), lambda term: F.length(term) > 2)
    values = F.when(F.size("found") > 0, _entities(F.col("found"))).otherwise(F.array().cast("array<string>"))
    texts = spanned.select(F.md5("text").alias("key"), values.alias("values"), terms.alias("terms"))
    return stored(texts.groupBy("key").agg(F.any_value("values").alias("values"), F.any_value("terms").alias("terms")), "text-terms")


def _meetings(texts: DataFrame) -> DataFrame:
    """(key, value, n_value, term): every term of a text with every value that the text shares with another one."""
    values = texts.select("key", F.explode("values").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n_value")).where("n_value > 1")
    holders = texts.where(F.size("values") > 0).select("key", "terms")
    return values.join(shared, "value").join(holders, "key").select("key", "value", "n_value", F.explode("terms").alias("term"))


def revealing_terms(texts: DataFrame, max_disclosure: float = MAX_DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """(value, term, n_both, disclosure): terms that disclose a protected value or a part of it, from counts over all ``text_terms``.

    What a term tells about a value is their pointwise mutual information; ``disclosure`` is its
    share of the value's own information. Terms with a share of ``max_disclosure`` or more are returned, unless
    so many meetings could be chance: the bound on that (Chernoff's, for independent terms) must stay under
    ``chance`` for all pairs together. A value that every text holds has nothing left to disclose, and one
    that a single text holds can't be told from chance.
    """
    n = texts.count()
    met = stored(_meetings(texts).groupBy("value", "n_value", "term").agg(F.count("*").alias("n_both")), "value-terms")
    tests = max(1, met.count())
    terms = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    pairs = met.where("n_both > 1").join(terms, "term")
    expected = F.col("n_value") * F.col("n_term") / F.lit(max(1, n))
    surprise = F.col("n_both") * F.log(F.col("n_both") / expected) - F.col("n_both") + expected
    told = F.try_divide(F.log(F.col("n_both") / expected), F.log(n / F.col("n_value")))
    found = pairs.where((told >= max_disclosure) & (F.col("n_both") > expected) & (surprise >= F.log(F.lit(tests / chance))))
    return stored(found.select("value", "term", "n_both", told.alias("disclosure")), "revealing-terms")


def with_disclosures(spanned: DataFrame) -> DataFrame:
    """``spanned`` (text, found and other columns) with a column ``spans``: found, and the places of terms that reveal its values.

    Only texts with personal data move, and each gets only those revealing terms that it
    contains. Terms inside other spans add none. Null and repeated ids make no difference, as texts are
    told apart by their content.
    """
    texts = text_terms(spanned)
    revealing = revealing_terms(texts)
    if revealing.isEmpty():
        return spanned.withColumn("spans", F.col("found"))
    key, terms = free_name("key", spanned), free_name("terms", spanned)
    told = _meetings(texts).join(revealing, ["value", "term"], "left_semi").groupBy("key").agg(F.collect_set("term").alias(terms)).withColumnRenamed("key", key)
    told = stored(told, "disclosures")

    def reveals(word: Column) -> Column:
        return F.array_contains(terms, F.lower(word["value"])) & ~F.exists("found", lambda f: (f["start"] < word["end"]) & (word["start"] < f["end"]))

    spans = F.when(F.col(terms).isNull(), F.col("found")).otherwise(F.array_sort(F.concat("found", _ranked(F.filter(matches(F.col("text"), F.lit(LETTERS)), reveals), TERM))))
    private = spanned.where(F.size("found") > 0).withColumn(key, F.md5("text")).join(told, key, "left").withColumn("spans", spans).drop(key, terms)
    return spanned.where(F.size("found") == 0).withColumn("spans", F.col("found")).unionByName(private)


def redacted(text: Column, spans: Column, mark: Callable[[Column], Column] = lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))) -> Column:
    """The text with a ``mark`` in place of every span, such as [EMAIL]; overlapping spans go as one."""

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), mark(span))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    changed = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many spans of a kind there are (bigint)."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
