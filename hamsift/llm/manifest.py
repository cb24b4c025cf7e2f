"""A manifest that proves which rows a dataset holds: a hash tree with a witness for every row.

Every row is a leaf. The leaves of each group (such as a source) form a tree of their
own, and the groups' roots form one on top. A row's witness, the digests beside its
path to the root, is enough to check it against the root alone.

Trees grow by appending: a node joins the open run of its level with the digests
before it as a partial witness, every later node of the run extends that witness, and
a full run becomes a node that is appended one level higher. Tasks grow blocks of
``BLOCK`` aligned leaves side by side; the blocks' roots are then appended in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.storage import stored
from hamsift.operators.ordering import numbered

FANOUT = 16
BLOCK_LEVELS = 2
BLOCK = FANOUT**BLOCK_LEVELS
_STEPS = "array<struct<before:string,after:string>>"


def digest_of(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts, each written as its UTF-8 length, a colon and its value, or as - if null."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p.cast("string")), F.lit(":"), p.cast("string")), F.lit("-")) for p in parts]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Node:
    """A digest with its witness so far: what stands before and after it in its run, and the node that its run became."""

    __slots__ = ("digest", "before", "after", "above")

    def __init__(self, value: str, before: str):
        self.digest, self.before, self.after, self.above = value, before, [], None

    def steps(self) -> list[tuple[str, str]]:
        """The whole witness, from this node's run up to the last one that was closed."""
        node, out = self, []
        while node.above:
            out.append((node.before, "".join(node.after)))
            node = node.above
        return out


class GrowingTree:
    """A tree of open runs, one for each level."""

    def __init__(self):
        self._open: list[list[Node]] = [[]]

    def append(self, value: str, level: int = 0) -> Node:
        run = self._open[level]
        node = Node(value, "".join([n.digest for n in run]))
        for earlier in run:
            earlier.after.append(value)
        run.append(node)
        if len(run) == FANOUT:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        if level + 1 == len(self._open):
            self._open.append([])
        above = self.append(digest("".join([n.digest for n in run])), level + 1)
        for node in run:
            node.above = above

    def finish(self, levels: int | None) -> str:
        """Close what is open and return the root: after exactly ``levels`` levels, or once one node is left if None."""
        level = 0
        while level != levels and (levels or len(self._open[level]) != 1 or any(self._open[level + 1 :])):
            if self._open[level]:
                self._close(level)
            level += 1
        return self._open[level][0].digest


def grow(leaves: Iterable[str], whole: bool) -> tuple[list[Node], str]:
    """Nodes of one block's leaves and the block's root. A ``whole`` tree may end below the height of a block."""
    tree = GrowingTree()
    nodes = [tree.append(leaf) for leaf in leaves]
    return nodes, tree.finish(None if whole else BLOCK_LEVELS)


def _root() -> Column:
    """The root of each block."""

    @F.arrow_udf("string")
    def root(leaves: pa.Array, whole: pa.Array) -> pa.Array:
        return pa.array([grow(row.as_py(), one.as_py())[1] for row, one in zip(leaves, whole, strict=True)], pa.string())

    return root("members.digest", "whole")


def _steps() -> Column:
    """The witnesses of each block's members under the block's root."""

    @F.arrow_udf(f"array<{_STEPS}>")
    def steps(leaves: pa.Array, whole: pa.Array) -> pa.Array:
        kind = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return pa.array([[[{"before": b, "after": a} for b, a in n.steps()] for n in grow(row.as_py(), one.as_py())[0]] for row, one in zip(leaves, whole, strict=True)], kind)

    return steps("members.digest", "whole")


def proof(steps: Iterable[tuple[str, str]]) -> str:
    """One digest of all digests in a witness, in order."""
    return digest("".join([before + after for before, after in steps]))


def folded(leaf: str, steps: Iterable[tuple[str, str]]) -> str:
    """The root that follows from a leaf and a witness."""
    for before, after in steps:
        leaf = digest(before + leaf + after)
    return leaf


def _checked() -> Column:
    """For each member of a block: the digest of its whole witness, and the root that follows from what was shown."""

    @F.arrow_udf("array<struct<proof:string,folded:string>>")
    def checked(leaves: pa.Array, shown: pa.Array, whole: pa.Array, path: pa.Array) -> pa.Array:
        out = []
        for row, claims, one, upper in zip(leaves, shown, whole, path, strict=True):
            above = [(step["before"], step["after"]) for step in upper.as_py()]
            witnesses = [node.steps() + above for node in grow(row.as_py(), one.as_py())[0]]
            out.append([{"proof": proof(steps), "folded": folded(claim, steps)} for claim, steps in zip(claims.as_py(), witnesses, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("proof", pa.string()), ("folded", pa.string())])))

    return checked("members.digest", "members.about.shown", "whole", "path")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, digest, about) by blocks: tree, block, whole, size and their members in order."""
    member = F.struct("place", "digest", "about")
    block = F.floor(F.col("place") / BLOCK).alias("block")
    return stored(nodes.groupBy("tree", block).agg(F.max("size").alias("size"), F.sort_array(F.collect_list(member)).alias("members")).withColumn("whole", F.col("size") <= BLOCK), "blocks")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All layers of blocks of the trees over ``nodes``, from the leaves up, and each tree's root (tree, digest)."""
    layers = [_blocks(nodes)]
    largest = layers[0].agg(F.max("size")).first()[0] or 0
    while True:
        # a block's root is appended to its tree like any leaf
        roots = layers[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), _root().alias("digest"), F.lit(None).cast("string").alias("about"))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return layers, stored(roots.select("tree", "digest"), "roots")
        layers.append(_blocks(roots))


def _paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, block, path, root) of every lowest block, from ``above``: the path over each tree's root, with that root."""
    paths = above.withColumn("block", F.lit(0).cast("bigint"))
    for layer in reversed(layers[1:]):
        steps = layer.join(paths, ["tree", "block"]).select("tree", "path", "root", F.posexplode(_steps()).alias("at", "own"), "block")
        paths = stored(steps.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), F.concat("own", "path").alias("path"), "root"), "paths")
    return paths


def manifest(rows: DataFrame, group: Column, leaf: Column, shown: Column | None = None, key: str = "doc_id") -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    ``leaf`` is the row's digest as registered. ``shown`` is what the row gives now (``leaf``
    if left out): it is folded with the registered witness, and the row is
    verified if that gives the root. ``proof_sha256`` sums up the witness. In a group
    (string) the leaves ascend by ``key``, then by digest; groups ascend by name, a null group first. An
    empty table gives an empty result; repeated rows are leaves of their own.
    """
    about = F.struct(F.col(key).alias("key"), F.coalesce(shown if shown is not None else leaf, leaf).alias("shown"))
    # names start with a mark, so a null group differs from all others and comes first
    named = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), leaf.alias("digest"), about.alias("about")).withColumn("key", F.col("about.key"))
    layers, subroots = _grown(numbered(named, "tree", ["key", "digest"]).drop("key"))

    groups = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("about"))
    top, roots = _grown(numbered(groups, "tree", ["about"]))
    root = roots.first()
    root = F.lit(root.digest if root else None).cast("string")
    start = roots.select("tree", F.array().cast(_STEPS).alias("path"), F.col("digest").alias("root"))
    placed = F.zip_with("members", _steps(), lambda m, own: F.struct(m["about"].alias("tree"), m["digest"].alias("root"), own.alias("own")))
    over = top[0].join(_paths(top, start), ["tree", "block"]).select("path", F.inline(placed))
    paths = _paths(layers, over.select("tree", F.concat("own", "path").alias("path"), "root"))

    blocks = layers[0].join(paths, ["tree", "block"])
    each = blocks.select("root", F.inline(F.zip_with("members", _checked(), lambda m, c: F.struct(m["about"]["key"].alias(key), m["digest"].alias("leaf"), c.alias("checked")))))
    return each.select(key, "leaf", F.col("root").alias("subroot"), root.alias("root"), F.col("checked.proof").alias("proof_sha256"), F.col("checked.folded").alias("folded_root"), (F.col("checked.folded") == root).alias("verified"))
