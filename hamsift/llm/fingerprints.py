"""Document fingerprints from the terms that are neither common nor rare (I-Match).

Terms within a band of inverse document frequency form a lexicon. It is cut into many
small random subsets, dealt over ``PLACES`` places in a random order. In each place the
first subset that a document has terms of gives a hash of these terms, sorted. Documents
agree in about as many places as they share terms, however long they are. One more
hash covers all terms, so equal fingerprints mean equal terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.arrays import let
from hamsift.llm.storage import free_name, hash_bits

#: Shares of all documents that a term of the lexicon may occur in.
MIN_SHARE, MAX_SHARE = 0.0002, 0.05
#: The lexicon is kept as bits over this many hashed positions, whatever its size.
LEXICON_BITS = 1 << 20
PLACES = 32
SUBSETS_PER_PLACE = 1 << 16
NOT_TERMS = r"[^\p{L}\p{N}]+"


def _term_hashes(text: Column) -> Column:
    return F.transform(F.split(F.lower(text), NOT_TERMS), lambda term: F.xxhash64(term))


def _position(term: Column) -> Column:
    return F.pmod(term, F.lit(LEXICON_BITS))


def lexicon(texts: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> str:
    """Bits (64-bit integers, joined by commas) of the terms whose share of all ``texts`` (text) lies in the band.

    A few further terms share the bits of lexicon terms; they do so in every
    document alike. The bits have one size for any corpus.
    """
    n = texts.count()
    counts = texts.select(F.explode(F.array_distinct(_term_hashes(F.col("text")))).alias("term")).groupBy("term").count()
    inside = counts.where(F.col("count").between(min_share * n, max_share * n))
    return ",".join(map(str, hash_bits(inside, "term", LEXICON_BITS)))


def fingerprint(text: Column, lexicon_bits: str) -> Column:
    """Struct of ``whole`` (a hash of all lexicon terms) and ``places`` (subset hashes) of a text without nulls.

    Every lexicon term of the text counts, whatever its length. Places without a term are null. A text
    without lexicon terms uses all its terms.
    """
    bits = F.split(F.lit(lexicon_bits), ",").cast("array<bigint>")

    def in_lexicon(term: Column) -> Column:
        place = _position(term)
        return F.getbit(F.element_at(bits, (F.shiftright(place, 6) + 1).cast("int")), (place % 64).cast("int")) == 1

    def of_terms(every: Column) -> Column:
        return let(F.filter(every, in_lexicon), lambda found: F.array_sort(F.when(F.size(found) > 0, found).otherwise(every)))

    def dealt(term: Column) -> Column:
        # the bits above those that place a term in the lexicon
        subset = F.pmod(F.shiftright(term, 24), F.lit(PLACES * SUBSETS_PER_PLACE))
        return F.struct((subset % PLACES).alias("place"), F.floor(subset / PLACES).alias("subset"), term.alias("term"))

    def first_subset(own: Column) -> Column:
        terms = let(F.array_min(own)["subset"], lambda first: F.filter(own, lambda t: t["subset"] == first)["term"])
        return F.when(F.size(own) > 0, F.xxhash64(terms))

    def of_places(placed: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda k: let(F.filter(placed, lambda t: t["place"] == k), first_subset))

    terms = let(F.array_distinct(_term_hashes(text)), of_terms)
    return let(terms, lambda t: F.struct(F.xxhash64(t).alias("whole"), let(F.transform(t, dealt), of_places).alias("places")))


def likeness(one: Column, other: Column) -> Column:
    """Share of places with a term of either text in which two fingerprints agree (0 to 1)."""
    both = F.zip_with(one["places"], other["places"], lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    agree = F.size(F.filter(both, lambda p: p["x"] == p["y"]))
    return F.coalesce(F.try_divide(agree, F.size(F.filter(both, lambda p: p["x"].isNotNull() | p["y"].isNotNull()))), F.lit(0.0))


def written(print_: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for all terms, then eight digits or a dash for each place."""
    digits = F.transform(print_["places"], lambda h: F.coalesce(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8)), F.lit("-")))
    return F.concat(F.lpad(F.hex(print_["whole"]), 16, "0"), F.lit(":"), F.array_join(digits, ""))


def with_next(docs: DataFrame, columns: list[str], parts: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the row with the next lower key; the lowest row is followed by the highest.

    Rows are dealt over about ``parts`` ranges of the key that hold about as many rows each, however the keys
    are spread. Each range is ordered by itself; its first row also goes, as a copy, to the end of the range
    before it. Null keys come last.
    """
    at, copied = free_name("part", docs), free_name("copied", docs)
    bounds = docs.agg(F.percentile_approx(key, F.array(*[F.lit(n / parts) for n in range(1, parts)]), F.lit(100 * parts))).first()[0] if parts > 1 else None
    limits = F.array(*[F.lit(bound) for bound in sorted(set(bounds or []))]).cast("array<bigint>")
    part = F.coalesce(F.size(F.filter(limits, lambda bound: bound < F.col(key))), F.lit(0))
    # one row for each range: the key that leads it, and the range before it
    firsts = sorted(docs.groupBy(part.alias("part")).agg(F.max(key).alias("first")).collect(), key=lambda row: -row.part)
    copies = [F.lit(v) for n, row in enumerate(firsts) if row["first"] is not None for v in (row["first"], firsts[n - 1].part)]
    places = F.array_compact(F.array(part, F.create_map(*copies)[F.col(key)])) if copies else F.array(part)
    dealt = docs.select("*", F.posexplode(places).alias(copied, at))
    order = Window.partitionBy(at).orderBy(copied, F.col(key).desc())
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where(F.col(copied) == 0).drop(copied, at)
