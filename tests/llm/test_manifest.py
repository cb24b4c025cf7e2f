"""Manifests against a hash tree built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hamsift.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root and witnesses [(before, after), ...] of a list of digests."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for at in range(len(run)):
                for i in under[start + at]:
                    paths[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(sha("".join(run)))
            members.append(sum(under[start : start + 16], []))
        nodes, under = above, members
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 255, 256])
def test_a_growing_tree_equals_one_built_by_levels(n):
    leaves = [sha(str(i)) for i in range(n)]
    nodes, root = manifest.grow(leaves, whole=True)
    want, paths = plain_tree(leaves)
    assert root == want and [node.steps() for node in nodes] == paths


def test_every_row_is_proved_and_changes_are_found(spark):
    draw = random.Random(2)
    groups = ["big"] * 4200 + [None] * 18 + ["", "b", "é", "-"] + ["b"] * 300
    rows = [(i, group, draw.choice(["x", "y", None])) for i, group in enumerate(groups)]
    # repeated rows, a row without an id and columns that look like the operator's own
    rows += [rows[5], rows[5], (None, "b", "x")]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id bigint, source string, text string, leaf string, place int")
    leaf = manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("text"))
    shown = F.when(F.col("doc_id") % 7 == 0, manifest.digest_of(F.col("doc_id"), F.col("source"), F.lit("changed")))
    got = sorted((tuple(r) for r in manifest.manifest(docs, F.col("source"), leaf, shown).collect()), key=str)

    def plain_leaf(*values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    by_group = {}
    for row in rows:
        by_group.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(*row), row))
    trees = {group: plain_tree([m[2] for m in sorted(members, key=lambda m: m[:3])]) for group, members in by_group.items()}
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, above = plain_tree([trees[name][0] for name in names])
    want = []
    for name, upper in zip(names, above, strict=True):
        for (_, _, digest, row), path in zip(sorted(by_group[name], key=lambda m: m[:3]), trees[name][1], strict=True):
            now = plain_leaf(row[0], row[1], "changed") if row[0] is not None and row[0] % 7 == 0 else digest
            for before, after in path + upper:
                now = sha(before + now + after)
            want.append((row[0], digest, trees[name][0], root, sha("".join(b + a for b, a in path + upper)), now, now == root))
    assert got == sorted(want, key=str)
    assert manifest.manifest(docs.limit(0), F.col("source"), leaf).collect() == []
