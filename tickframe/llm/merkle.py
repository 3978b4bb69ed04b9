"""A Merkle manifest of a dataset: one digest per row, group and dataset, and for every row a proof that it belongs.

Rows are leaves. Every few consecutive nodes are hashed into a parent until
one is left: first within each group of rows, then over the groups' roots.

The trees are built by time-forward processing. Nodes are numbered so that
children come before their parents, and a node's digest is sent forward to its
parent's turn through a priority queue ordered by these numbers. Spark's sort
is the external part of the queue: it brings the leaves in order and hands
digests from one block of nodes to the next, so a group of any size is spread
over many tasks. A sweep in reverse then delivers to every node how the path
from its parent to the root goes on, which at the leaves is the whole proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store


class Shape(NamedTuple):
    """Children of a node, and the levels that one task goes up from a block of leaves: 729 leaves by default."""

    children: int = 3
    levels: int = 6

    @property
    def block(self) -> int:
        return self.children**self.levels


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256, in hexadecimal, of the fields: each its UTF-8 byte count, ``:`` and value, or ``-`` for a null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proven_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest leads to by a proof of :func:`manifest`; the leaf belongs if it is the dataset's root.

    A proof has a step for each level, parted by ``/``: the digests of the
    siblings before and after the node, with ``.`` in the node's place.
    """
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    up = lambda node, step: F.sha2(F.concat(F.split_part(step, F.lit("."), F.lit(1)), node, F.split_part(step, F.lit("."), F.lit(2))), 256)
    return F.when(proof == "", leaf).otherwise(F.aggregate(F.split(proof, "/"), leaf, up))


def sibling_digests(proof: str | Column) -> Column:
    """The siblings' digests of a proof, joined from leaf to root, left to right."""
    return F.translate(proof, "./", "")


def _sweep_forward(leaves: list[str], size: int, shape: Shape) -> list[list[str]]:
    """The digests of a block, by level: ``leaves`` first, then up to ``shape.levels`` levels or the root.

    ``size`` is the number of nodes of the whole tree on the leaves' level.
    """
    levels = [leaves]
    # Messages to a node: its number (level, then place), the child's place, the child's digest.
    queue = [((1, i // shape.children), i, digest) for i, digest in enumerate(leaves)]
    heapify(queue)
    while queue:
        level, place = queue[0][0]
        if level > shape.levels or size == 1:
            break
        if level == len(levels):
            levels.append([])
        inbox = []
        while queue and queue[0][0] == (level, place):
            inbox.append(heappop(queue)[2])
        digest = sha256("".join(inbox).encode()).hexdigest()
        levels[level].append(digest)
        heappush(queue, ((level + 1, place // shape.children), place, digest))
        if queue[0][0][0] > level:
            size = -(-size // shape.children)
    return levels


def _sweep_back(levels: list[list[str]], onward: str, shape: Shape) -> list[str]:
    """The proof of every leaf of a block, where ``onward`` is the proof of the block's top node."""
    paths = [onward]
    for nodes in reversed(levels[:-1]):
        below = []
        for place in range(len(nodes)):
            first = place - place % shape.children
            step = "".join(nodes[first:place]) + "." + "".join(nodes[place + 1 : first + shape.children])
            above = paths[place // shape.children]
            below.append(f"{step}/{above}" if above else step)
        paths = below
    return paths


def _blocks(nodes: DataFrame, shape: Shape) -> DataFrame:
    """``nodes`` (``tree, place, size, digest`` and others) in blocks of consecutive ones: ``tree, block, size, nodes``.

    A block holds ``shape.block`` nodes at most, however large its tree.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "size")]
    placed = nodes.withColumn("block", F.floor(F.col("place") / shape.block))
    grouped = placed.groupBy("tree", "block", "size").agg(F.sort_array(F.collect_list(F.struct(*rest))).alias("nodes"))
    return store(grouped, "manifest-blocks")


def _tops(blocks: DataFrame, shape: Shape) -> DataFrame:
    """The top node of every block: ``tree, place, digest, size``, with the tree's number of such nodes as ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_sweep_forward(d, n, shape)[-1][0] for n, d in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(found, pa.string())], ["tree", "place", "size", "digest"])

    above = F.ceil(F.col("size") / shape.block).cast("bigint")
    kind = blocks.schema["tree"].dataType.simpleString()
    rows = blocks.select("size", "nodes.digest", "tree", F.col("block").alias("place"), above.alias("above"))
    return rows.mapInArrow(run, f"tree {kind}, place bigint, size bigint, digest string")


def _forward(nodes: DataFrame, shape: Shape) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every layer over ``nodes``, and the roots ``tree, place, size, digest``."""
    layers = [_blocks(nodes, shape)]
    while True:
        tops = store(_tops(layers[-1], shape), "manifest-nodes")
        if tops.filter("size > 1").isEmpty():
            return layers, tops
        layers.append(_blocks(tops, shape))


def _back(layers: list[DataFrame], roots: DataFrame, shape: Shape) -> DataFrame:
    """The lowest layer's nodes with ``tree``, ``root`` and ``proof``, from the trees' stored roots ``tree, place, root, proof``."""
    for blocks in reversed(layers):
        roots = roots if blocks is layers[-1] else store(roots, "manifest-proofs")
        above = broadcast_if_small(roots.withColumnsRenamed({"tree": "tree_", "place": "block_", "proof": "onward"}), 20_000)
        same = blocks["tree"].eqNullSafe(F.col("tree_")) & (blocks["block"] == F.col("block_"))
        roots = _proofs(blocks.join(above, same).drop("tree_", "block_"), shape)
    return roots


def _proofs(blocks: DataFrame, shape: Shape) -> DataFrame:
    """The nodes of ``blocks``, whose top nodes have the proof ``onward``, with their own ``proof``, ``tree`` and ``root``."""
    fields = list(blocks.schema["nodes"].dataType.elementType)
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes = batch.column("nodes")[i].values
                levels = _sweep_forward(nodes.field("digest").to_pylist(), batch.column("size")[i].as_py(), shape)
                proofs = _sweep_back(levels, batch.column("onward")[i].as_py(), shape)
                shared = [pa.repeat(batch.column(c)[i], len(proofs)) for c in ("tree", "root")]
                columns = [*shared, *map(nodes.field, names), pa.array(proofs, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "root", *names, "proof"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    tree = blocks.schema["tree"].dataType.simpleString()
    return blocks.select("size", "onward", "tree", "root", "nodes").mapInArrow(run, f"tree {tree}, root string, {types}, proof string")


def _numbered(leaves: DataFrame, order: str) -> DataFrame:
    """``leaves`` (``tree, digest`` and others) with ``place`` in their tree, from 0, by ``order`` and digest, and its ``size``.

    Every task numbers its own part of the sorted rows; how many of a tree's
    rows the parts before it hold makes the numbers whole.
    """
    rows = store(leaves.orderBy("tree", order, "digest").withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("row", 33)
    parts = rows.groupBy(F.col("tree").alias("tree_"), part.alias("part")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("tree_")
    skipped = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    parts = parts.select("tree_", "part", (skipped - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    parts = broadcast_if_small(parts)
    spread = rows.join(parts, rows["tree"].eqNullSafe(F.col("tree_")) & (part == F.col("part")))
    rest = [c for c in leaves.columns if c != "tree"]
    return spread.select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", *rest)


def manifest(rows: DataFrame, group: str, order: str, leaf: str, *keep: str, shape: Shape = Shape()) -> DataFrame:
    """Merkle trees over ``rows``: the columns ``order``, ``leaf`` and ``keep`` with ``group_root``, ``root`` and ``proof``.

    ``leaf`` holds each row's digest (:func:`leaf_digest`). Within a ``group``
    leaves ascend by ``order`` (equal ones by digest), and groups by their own
    value. A null is a value of its own and comes first. Every three (or ``shape.children``)
    consecutive nodes become the SHA-256 of their joined digests; the last ones
    may be fewer. A single leaf is its group's root, and a single group's root
    the dataset's. Repeated rows are leaves of their own. Without rows there
    are no trees, and no rows come back.
    """
    names = {c: f"c{i}" for i, c in enumerate((order, *keep))}
    kept = [F.col(c).alias(n) for c, n in names.items()]
    # Stored first, as the sort reads its input twice: digests are made once.
    leaves = store(rows.select(F.col(group).alias("tree"), F.col(leaf).alias("digest"), *kept), "leaves")
    layers, group_roots = _forward(_numbered(leaves, "c0"), shape)
    groups = group_roots.select(F.lit(None).cast("string").alias("tree"), "digest", F.col("tree").alias("name"))
    upper, tops = _forward(_numbered(groups, "name"), shape)
    top = tops.first()
    root = F.lit(top.digest if top else None).cast("string")
    proven = _back(upper, tops.select("tree", "place", F.col("digest").alias("root"), F.lit("").alias("proof")), shape)
    roots = proven.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("root"), "proof")
    done = _back(layers, store(roots, "group-proofs"), shape)
    own = [F.col(n).alias(c) for c, n in names.items()]
    return done.select(*own, F.col("digest").alias(leaf), F.col("root").alias("group_root"), root.alias("root"), "proof")
