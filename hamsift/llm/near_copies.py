"""Groups of near copies, by the weighted Jaccard similarity of five-word runs.

Every text becomes a bag of its five-word runs. A BagMinHash signature agrees
between two bags in each place with a probability equal to their weighted
similarity. Signatures are cut into bands; texts that agree in a band are
compared in full, and chains of links of ``MIN_SIMILARITY`` or more form a group.

No bucket is expanded into all its pairs. One leader of a bucket is compared with those
members that no link joins to it yet. Bands are looked at in turns, the first one alone:
it already joins most texts of a large group, so the group costs about one comparison
for each text and not one for each band. Where a bucket still holds texts of different
groups at the end, all pairs of these are looked at, and compared unless their rare runs
prove them unlike. Equal texts count as one throughout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.chunks import ChunkTable, slices, text_function
from hamsift.llm.storage import broadcast_if_small, free_name, stored

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
#: 25 bands of 5 places miss a pair of similarity 0.8 with probability 0.00005.
BANDS, ROWS = 25, 5
#: Where each turn's bands end.
TURNS = (1, 3, 7, 15, BANDS)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bag_signatures(bag: np.ndarray, items: np.ndarray, weights: np.ndarray, n_bags: int, places: int) -> np.ndarray:
    """BagMinHash signatures of ``n_bags`` bags, given as rows (bag, item hash, whole weight of 1 or more).

    The weights of an item are cut into blocks [0,1), [1,2), [2,4), [4,8) and so
    on. Every block has its own Poisson process, seeded by item and block, with a
    rate equal to its length; each point has a time, a place in the signature and
    a weight level. Points over the item's weight don't count. A place keeps its
    earliest point, so points are drawn in order of time only while they can still
    be the earliest somewhere. Bags without items have infinite places.
    """
    blocks = np.ceil(np.log2(weights)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(items)), blocks)
    block = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block == 0, 0.0, 2.0 ** (block - 1))
    length = np.where(block == 0, 1.0, low)
    bag, weight, time, drawn = bag[row], weights[row], np.zeros(len(row)), 0
    seed = _mix(items[row] + block.astype(np.uint64) * _GOLDEN)
    first = np.full(n_bags * places, np.inf)
    while len(row):
        step = int(np.clip(16_384 // len(row), 1, 64))
        point = _mix(seed[:, None] + np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * _GOLDEN)
        times = time[:, None] + np.cumsum(-np.log(((point >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / length[:, None], axis=1)
        other = _mix(point + _GOLDEN)
        place = (other % np.uint64(places)).astype(np.int64)
        level = low[:, None] + (other >> np.uint64(32)).astype(float) * 2.0**-32 * length[:, None]
        counts = np.floor(level) < weight[:, None]
        np.minimum.at(first, (bag[:, None] * places + place)[counts], times[counts])
        time, drawn = times[:, -1], drawn + step
        going = time < first.reshape(n_bags, places).max(axis=1)[bag]
        row, bag, weight, time, seed, low, length = (v[going] for v in (row, bag, weight, time, seed, low, length))
    return first.reshape(n_bags, places)


def _word_hashes() -> ChunkTable:
    return ChunkTable(lambda words: [xxhash.xxh3_64_digest(word.encode()) for word in words], limit=100_000)


def _runs(words: list[str]) -> list[str]:
    """The five-word runs of a text; a shorter text is one run."""
    return [" ".join(words[at : at + RUN_WORDS]) for at in range(max(1, len(words) - RUN_WORDS + 1))] if words else []


def _run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every run of a text, from the hashes of its words (one or more)."""
    runs = max(1, len(words) - RUN_WORDS + 1)
    item = np.zeros(runs, dtype=np.uint64)
    for step in range(min(RUN_WORDS, len(words))):
        item = _mix(item * _GOLDEN + words[step : step + runs])
    return item


def _hashed_words(table: ChunkTable, texts: list[str]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(v), dtype=">u8").astype(np.uint64) for v in table.look_up([t.split() for t in texts])]


def _bands_of(table: ChunkTable, texts: list[str]) -> np.ndarray:
    """Band hashes (one row for each text)."""
    bags, items = [], []
    for at, words in enumerate(_hashed_words(table, texts)):
        if len(words):
            items.append(_run_hashes(words))
            bags.append(np.full(len(items[-1]), at))
    if not bags:
        return np.zeros((len(texts), BANDS), dtype=np.int64)
    bag, item = np.concatenate(bags), np.concatenate(items)
    order = np.lexsort((item, bag))
    bag, item = bag[order], item[order]
    starts = np.flatnonzero(np.r_[True, (bag[1:] != bag[:-1]) | (item[1:] != item[:-1])])
    places = bag_signatures(bag[starts], item[starts], np.diff(np.r_[starts, len(bag)]), len(texts), BANDS * ROWS)
    places = places.view(np.uint64).reshape(len(texts), BANDS, ROWS)
    bands = np.arange(BANDS, dtype=np.uint64) * np.ones((len(texts), 1), dtype=np.uint64)
    for at in range(ROWS):
        bands = _mix(bands * _GOLDEN + places[:, :, at])
    return bands.view(np.int64)


def band_hashes(text: Column) -> Column:
    """array<bigint>: texts of the same value in any place have the same values in a band of their signatures."""

    def bands(table: ChunkTable, texts: Iterable[str | None]) -> pa.Array:
        found = [_bands_of(table, group) for group in slices(texts)]
        values = pa.array(np.concatenate(found).ravel() if found else [], pa.int64())
        return pa.ListArray.from_arrays(pa.array(range(0, len(values) + 1, BANDS), pa.int32()), values)

    return text_function("array<bigint>", _word_hashes, bands)(text)


def _numbered(runs: np.ndarray) -> np.ndarray:
    """Run hashes with repeats told apart: the first of a run, the second and so on."""
    runs = np.sort(runs)
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    nth = np.arange(len(runs)) - np.repeat(starts, np.diff(np.r_[starts, len(runs)]))
    return _mix(runs + nth.astype(np.uint64) * _GOLDEN)


def numbered_runs(text: Column) -> Column:
    """array<bigint>: distinct hashes of a text's runs; two texts share as many as their bags do."""

    def runs(table: ChunkTable, texts: Iterable[str | None]) -> pa.Array:
        found = [_numbered(_run_hashes(words)) if len(words) else words for group in slices(texts) for words in _hashed_words(table, group)]
        values = pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)

    return text_function("array<bigint>", _word_hashes, runs)(text)


def weighted_similarity(one: str, other: str) -> float:
    """Weighted Jaccard similarity of two texts' bags of runs; 1 for two texts without words."""
    a, b = Counter(_runs(one.split())), Counter(_runs(other.split()))
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared) if a or b else 1.0


def similarity(one: Column, other: Column) -> Column:
    """``weighted_similarity`` of two text columns without nulls."""

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([weighted_similarity(a.as_py(), b.as_py()) for a, b in zip(ones, others, strict=True)], pa.float64())

    return compare(one, other)


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node that chains of links reach.

    Each round takes the smallest root among a node's neighbours, then the root of
    that root, so long chains shrink by half or more.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        new = stored(lower.join(above, "next").select("node", F.least("next", "above").alias("root"), (F.least("next", "above") < F.col("old")).alias("moved")), "roots")
        roots = new.select("node", "root")
        if new.where("moved").isEmpty():
            return roots


def _signed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored tables of all rows (doc_id, key) and of all distinct texts (key, id, doc_id, bands).

    Texts are told apart by their ``key`` and numbered by ``id``. ``doc_id`` is the smallest one that has
    the text, null if all of them are.
    """
    text = F.coalesce("text", F.lit(""))
    signed = stored(docs.select("doc_id", F.md5(text).alias("key"), band_hashes(text).alias("bands")), "signed")
    # a missing id sorts behind all others
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "bands")).alias("first")
    texts = signed.groupBy("key").agg(first).select("key", F.monotonically_increasing_id().alias("id"), "first.doc_id", "first.bands")
    return signed.select("doc_id", "key"), stored(texts, "texts")


def _bodies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, text) of the ``wanted`` texts (key, id, doc_id), each read from one row that has it."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.md5("text"))
    named = rows.where("doc_id is not null").join(broadcast_if_small(wanted.where("doc_id is not null")), ["doc_id", "key"])
    nameless = rows.where("doc_id is null").drop("doc_id").join(wanted.where("doc_id is null").drop("doc_id"), "key")
    return stored(named.select("id", "text").union(nameless.select("id", "text")).dropDuplicates(["id"]), "candidate-texts")


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows (doc_id, key), and the group of every text: (key, group_key, group_id).

    A group is named by its smallest doc_id; ``group_key`` is the text that has it.
    """
    signed, texts = _signed(docs)
    cells = texts.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = stored(cells.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    met = stored(cells.join(shared, "bucket"), "members")
    # a text that meets many others is likely the one that they are copies of
    central = stored(met.groupBy("id").agg(F.sum("n").alias("meets")), "candidates")
    members = stored(met.join(central, "id").select("bucket", "band", "id", F.struct(-F.col("meets"), F.xxhash64("id"), F.col("id")).alias("turn")), "members")
    bodies = _bodies(docs, stored(texts.join(central, "id", "left_semi").select("key", "id", "doc_id"), "candidate-keys"))

    roots = _roots_of_links(members, bodies)
    placed = texts.select("key", "id", "doc_id").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    names = placed.groupBy("root").agg(first).select("root", F.col("first.key").alias("group_key"), F.col("first.doc_id").alias("group_id"))
    return signed, stored(placed.join(names, "root").select("key", "group_key", "group_id"), "groups")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id) for every row of ``docs`` (doc_id, text); the group is named by its smallest doc_id.

    A document without near copies is a group of its own. Null and empty texts are
    equal to each other. Rows without a doc_id take part; a group of such rows alone has no name.
    Repeated rows stay, in one group. An empty table gives an empty result.
    """
    signed, groups = _grouped(docs)
    return signed.join(groups, "key").select("doc_id", "group_id")


def _linked_parts(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """(a, b): groups with a link among ``pairs`` (id, part, other, other_part), by comparing the texts in full."""
    one = bodies.select("id", F.col("text").alias("one_text"))
    other = bodies.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
    alike = pairs.join(one, "id").join(other, "other").where(similarity(F.col("one_text"), F.col("other_text")) >= MIN_SIMILARITY)
    return stored(alike.select(F.col("part").alias("a"), F.col("other_part").alias("b")).distinct(), "found")


def _moved(roots: DataFrame, joined: DataFrame) -> DataFrame:
    """``roots`` after their groups were joined; ``joined`` is (node, root) of groups."""
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return stored(moved.union(joined.join(roots, "node", "left_anti")), "roots")


def _possible_pairs(texts: DataFrame, bodies: DataFrame) -> DataFrame:
    """(id, part, other, other_part): all pairs of ``texts`` (id, part) of different groups that may have a link.

    Every text's runs are put in one order, rare ones first. All runs that two texts
    share come at or after the first one they share, so the shorter rest from there
    on bounds their similarity. Only pairs that this bound proves unlike are left out.
    """
    runs = stored(bodies.join(texts, "id").select("id", "part", numbered_runs(F.col("text")).alias("runs")), "runs")
    every = runs.select("id", "part", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    common = stored(every.groupBy("run").agg(F.count("*").alias("n")).where("n > 1"), "common-runs")
    ordered = every.join(common, "run").groupBy("id", "part", "size").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("shared"))
    rest = F.transform("shared", lambda run, at: F.struct(run["run"].alias("run"), (F.size("shared") - at).alias("rest")))
    leading = F.greatest(F.lit(0), F.size("shared") - F.ceil(F.col("size") * MIN_SIMILARITY - 1e-6).cast("int") + 1)
    heads = stored(ordered.select("id", "part", "size", F.inline(F.slice(rest, F.lit(1), leading))), "leading-runs")
    # groups meet before texts do, so that texts of one group are never paired
    groups = heads.groupBy("run", F.col("part").alias("other_part")).agg(F.max("rest").alias("most"), F.min("size").alias("least"))
    other = heads.select("run", F.col("part").alias("other_part"), F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))

    def enough(rest: str, size: str) -> Column:
        return F.least("rest", rest) * (1 + MIN_SIMILARITY) >= (F.col("size") + F.col(size)) * MIN_SIMILARITY - 1e-6

    met = heads.join(groups, "run").where((F.col("part") < F.col("other_part")) & enough("most", "least")).join(other, ["run", "other_part"])
    return stored(met.where(enough("other_rest", "other_size")).select("id", "part", "other", "other_part").distinct(), "pairs")


def _roots_of_links(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """(node, root) of all texts with links to other texts of their buckets.

    ``members`` has bucket, band, id and turn: the first member by turn leads its bucket. Comparing
    leaders only saves work; what they leave in mixed buckets is settled pair by pair.
    """
    roots = members.sparkSession.createDataFrame([], "node bigint, root bigint")

    def parted(rows: DataFrame) -> DataFrame:
        """``rows`` with the group that each text belongs to so far."""
        return rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("root", "id")).drop("root")

    def mixed(rows: DataFrame) -> DataFrame:
        """The leader of every bucket that holds different groups."""
        first = F.min(F.struct("turn", "id", "part")).alias("first")
        found = rows.groupBy("bucket").agg(first, F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        return found.select("bucket", F.col("first.id").alias("other"), F.col("first.part").alias("other_part"))

    for start, end in zip((0, *TURNS), TURNS):
        rows = stored(parted(members.where(F.col("band").between(start, end - 1))), "turn")
        apart = rows.alias("m").join(mixed(rows).alias("l"), (F.col("m.bucket") == F.col("l.bucket")) & (F.col("part") != F.col("other_part")))
        found = _linked_parts(stored(apart.select("id", "part", "other", "other_part").distinct(), "pairs"), bodies)
        if not found.isEmpty():
            roots = _moved(roots, connect(found))
    rows = stored(parted(members), "last-turn")
    left = stored(rows.join(mixed(rows), "bucket", "left_semi").select("id", "part").distinct(), "left")
    if left.isEmpty():
        return roots
    found = _linked_parts(_possible_pairs(left, bodies), bodies)
    return roots if found.isEmpty() else _moved(roots, connect(found))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that name their group: one document of each group of near copies.

    All columns stay. Of equal rows that name a group one remains, and so does one row of a group without any doc_id.
    """
    signed, groups = _grouped(docs)
    placed = signed.groupBy("doc_id", "key").agg(F.count("*").alias("n")).join(groups, "key")
    leads = (F.col("key") == F.col("group_key")) & F.col("doc_id").eqNullSafe(F.col("group_id"))
    key = free_name("key", docs)

    def listed(rows: DataFrame, name: str) -> DataFrame:
        return broadcast_if_small(stored(rows.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")), name))

    copies, repeated = listed(placed.where(~leads), "copies"), listed(placed.where(leads & (F.col("n") > 1)), "repeated")
    keyed = docs.withColumn(key, F.md5(F.coalesce("text", F.lit(""))))

    def joined(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        return rows.join(listed, (rows[key] == listed["_key"]) & rows["doc_id"].eqNullSafe(listed["_id"]), how)

    first = joined(keyed, copies, "left_anti")
    return joined(first, repeated, "left_anti").unionByName(joined(first, repeated, "left_semi").dropDuplicates(["doc_id", key])).select(*docs.columns)
