"""The Merkle manifest against a plain version over small tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tickframe.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields):
    texts = [None if f is None else str(f) for f in fields]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def plain_tree(leaves):
    """The root and every leaf's siblings, by repeated grouping in threes."""
    siblings, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    nodes = leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        nodes, under = [digest(*(nodes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], siblings


def plain_manifest(rows):
    """``{(source, id): (leaf, subroot, root, siblings)}`` of distinct rows (id, source, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(*r))):
        groups.setdefault(row[1], []).append(row)
    trees = {s: plain_tree([plain_leaf(*r) for r in members]) for s, members in groups.items()}
    root, above = plain_tree([t[0] for t in trees.values()])
    found = []
    for (source, members), upper in zip(groups.items(), above):
        for row, own in zip(members, trees[source][1]):
            found.append((row[0], plain_leaf(*row), trees[source][0], root, "".join(own + upper)))
    return sorted(found, key=str)


def spark_manifest(spark, rows, **shape):
    table = spark.createDataFrame(rows, "id bigint, source string, text string").repartition(3)
    leaves = table.withColumn("tree", merkle.leaf_digest("id", "source", "text")).withColumn("digest", F.lit("own"))
    return merkle.manifest(leaves, "source", "id", "tree", "digest", shape=merkle.Shape(**shape))


@pytest.mark.parametrize("levels", [6, 1])
def test_manifest_matches_plain_trees(spark, levels):
    rows = [(i, f"s{i % 7 if i % 3 else 0}", f"text {i}\n" * (i % 4)) for i in range(90)]
    rows += [(1, "é", None), (None, None, None), (5, None, ""), (5, None, ""), (7, "alone", "x"), (2, "long", "word " * 200_000)]
    found = spark_manifest(spark, rows, levels=levels)  # with one, blocks of 3 leaves hand digests on through several layers
    assert found.columns == ["id", "digest", "tree", "group_root", "root", "proof"]
    got = found.select("id", "tree", "group_root", "root", merkle.sibling_digests("proof")).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_manifest(rows)
    assert found.filter(merkle.proven_root("tree", "proof") != F.col("root")).isEmpty()
    assert found.filter(merkle.proven_root(F.sha2("tree", 256), "proof") == F.col("root")).isEmpty()


def test_manifest_of_one_group_one_row_and_none(spark):
    rows = [(i, "a", "x") for i in range(4)]
    got = spark_manifest(spark, rows).select("id", "tree", "group_root", "root", merkle.sibling_digests("proof")).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_manifest(rows)
    (one,) = spark_manifest(spark, rows[:1]).collect()
    assert one.tree == one.group_root == one.root and one.proof == ""
    assert spark_manifest(spark, []).count() == 0
