"""The prefix trie of conversations: which of them begin with the same turns, and how many tokens that saves.

A node is a distinct sequence of first turns, known by a digest. A count-min
sketch over all digests screens them: its estimates are never too low, so an
estimate of one proves that a single conversation goes through a node. Such
nodes, the tails of most conversations, are finished where they are read. Only
prefixes that may be shared are shuffled and grouped exactly. The sketch has a
fixed size; in a corpus with far more turns it proves less, and more prefixes
are grouped for the same result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.text import WORD
from tickframe.storage import store

#: The sketch: one byte a cell, in rows with a hash function each. Counts stop at 2, as only a count of one matters.
SKETCH_ROWS, SKETCH_BITS = 3, 22
#: Cells sent together when the tasks' sketches are added up.
SLAB = 1 << 16
#: Conversation ids that are joined into one row before their digest is taken.
RUN = 4096
NO_IDS = sha256().hexdigest()


def _cells(first: pa.Array, second: pa.Array) -> list[np.ndarray]:
    """The cell of each digest, given as two longs, in every row of the sketch."""
    a, b = (x.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for x in (first, second))
    return [(a + np.uint64(r) * (b | np.uint64(1))) >> np.uint64(64 - SKETCH_BITS) for r in range(SKETCH_ROWS)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sketch, as the compressed slabs that have any count."""
    sketch = np.zeros((SKETCH_ROWS, 1 << SKETCH_BITS), np.uint8)
    for batch in batches:
        for row, cells in zip(sketch, _cells(*batch.columns)):
            cell, n = np.unique(cells, return_counts=True)
            row[cell] = np.minimum(row[cell] + np.minimum(n, 2), 2)
    yield from _slabs(dict(enumerate(sketch.reshape(-1, SLAB))))


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of equal slabs."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = np.frombuffer(zlib.decompress(packed), np.uint8)
            total[at] = np.minimum(total[at] + counts, 2) if at in total else counts
    yield from _slabs(total)


def _slabs(slabs: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at, counts in slabs.items():
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([zlib.compress(counts.tobytes(), 1)])], ["slab", "counts"])


def sketch_of(digests: DataFrame) -> np.ndarray:
    """The count-min sketch of ``digests`` (two longs a row): ``SKETCH_ROWS`` by ``2 ** SKETCH_BITS`` bytes, whatever their number."""
    schema = "slab int, counts binary"
    slabs = digests.mapInArrow(_count, schema).repartition("slab").mapInArrow(_add, schema)
    sketch = np.zeros((SKETCH_ROWS << SKETCH_BITS) // SLAB * SLAB, np.uint8).reshape(-1, SLAB)
    for slab in slabs.toLocalIterator():
        sketch[slab.slab] = np.frombuffer(zlib.decompress(slab.counts), np.uint8)
    return sketch.reshape(SKETCH_ROWS, -1)


def _marked(turns: DataFrame) -> DataFrame:
    """``turns`` with ``shared`` and ``parent_shared``: whether another conversation may go through a turn's node or its parent."""
    packed = turns.sparkSession.sparkContext.broadcast(zlib.compress(sketch_of(turns.select("key.a", "key.b")).tobytes(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.frombuffer(zlib.decompress(packed.value), np.uint8).reshape(SKETCH_ROWS, -1)
        for batch in batches:
            marks = []
            for key in ("key", "parent"):
                estimate = np.min([row[c] for row, c in zip(sketch, _cells(*batch.column(key).flatten()))], axis=0)
                marks.append(pa.array(estimate > 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "shared", "parent_shared"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema)
    return turns.mapInArrow(run, f"{types}, shared boolean, parent_shared boolean")


def _along(rows: DataFrame, cut: DataFrame, order: str, backwards: bool = False, **values: Column) -> DataFrame:
    """``rows`` with running sums of ``values`` along each conversation, a row's own and its equals' included.

    A very long conversation lies in several parts. Each is summed on its own,
    and those in ``cut`` take over what the parts before them hold.
    """
    sort = (lambda c: F.col(c).desc()) if backwards else F.col
    own = Window.partitionBy("conv_id", "part").orderBy(sort(order))
    earlier = Window.partitionBy("conv_id").orderBy(sort("part")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(F.broadcast(cut), "conv_id", "left_semi").groupBy("conv_id", "part").agg(*[F.sum(v).alias(n) for n, v in values.items()])
    carried = sums.select("conv_id", "part", *[F.sum(n).over(earlier).alias(f"{n}_before") for n in values])
    summed = rows.select("*", *[F.sum(v).over(own).alias(f"{n}_own") for n, v in values.items()])
    whole = {n: F.col(f"{n}_own") + F.coalesce(f"{n}_before", F.lit(0)) for n in values}
    joined = summed.join(F.broadcast(carried), ["conv_id", "part"], "left").withColumns(whole)
    return joined.drop(*[f"{n}_{x}" for n in values for x in ("own", "before")])


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """A row for every conversation and number of first turns, with the digests of these and of all but the last.

    Returns ``conv_id, part, depth, key, parent, words, last`` and the few
    conversations that lie in several parts.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    words = F.regexp_count(said[1], F.lit(WORD)).cast("bigint")
    known = turns.filter("conv_id IS NOT NULL")
    rows = known.select(
        "conv_id", F.lit(1).alias("step"), "turn", F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said).alias("h2"), words.alias("words")
    )
    # The root is a turn before the first, so that all conversations share it, even those without turns.
    ids = known.select("conv_id") if conversations is None else known.select("conv_id").union(conversations.select("conv_id").dropna())
    roots = ids.distinct().withColumn("step", F.lit(0))
    rows = store(rows.unionByName(roots, allowMissingColumns=True), "turns")
    row = {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    rows = store(rows.orderBy("conv_id", "step", "turn", "h1", "h2").withColumns(row), "sorted-turns")
    # A conversation lies in several parts only if it is the first or last of each.
    ends = rows.groupBy("part").agg(F.array(F.min("conv_id"), F.max("conv_id")).alias("ends"))
    ends = ends.select("part", F.explode(F.array_distinct("ends")).alias("conv_id"))
    cut = ends.groupBy("conv_id").agg(F.count("*").alias("parts"), F.max("part").alias("last_part"))
    cut = store(cut.filter("parts > 1").select("conv_id", "last_part"), "cut-conversations")

    rows = _along(rows, cut, "row", depth=F.col("step"))
    # Hashes of 32 bits that depend on a turn's place: their sums tell sequences apart, and those of parts can be added up.
    pieces = {f"piece{i}": F.xxhash64(F.lit(i), "depth", "h1", "h2").bitwiseAND(0xFFFFFFFF) for i in range(4)}
    rows = _along(rows.withColumns(pieces), cut, "row", **{f"sum{i}": F.col(f"piece{i}") for i in range(4)})

    def key(depth: Column, sums: list[Column]) -> Column:
        return F.struct(F.xxhash64(F.lit(0), depth, *sums).alias("a"), F.xxhash64(F.lit(1), depth, *sums).alias("b"))

    sums = [F.col(f"sum{i}") for i in range(4)]
    before = [F.col(f"sum{i}") - F.col(f"piece{i}") for i in range(4)]
    final = F.lead("row").over(Window.partitionBy("conv_id", "part").orderBy("row")).isNull()
    rows = rows.withColumn("final", final).join(F.broadcast(cut), "conv_id", "left")
    last = F.col("final") & F.coalesce(F.col("part") == F.col("last_part"), F.lit(True))
    return rows.select(
        "conv_id", "part", "depth", key(F.col("depth"), sums).alias("key"), key(F.col("depth") - 1, before).alias("parent"),
        F.coalesce("words", F.lit(0)).alias("words"), last.alias("last"),
    ), cut


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``a, b, conv_id`` with the ids of a node joined, at most ``RUN`` to a row."""
    for batch in batches:
        a, b, ids = (c.to_pylist() for c in batch.columns)
        rows, start = [], 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or i - start == RUN or (a[i], b[i]) != (a[start], b[start]):
                rows.append((a[start], b[start], ids[start], ",".join(map(str, ids[start:i]))))
                start = i
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), batch.schema[2].type, pa.string()))]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "first", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's comma-joined ids, from rows sorted by node and first id; only one row is held at a time."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        columns = [pa.array([x], t) for x, t in ((node[0], pa.int64()), (node[1], pa.int64()), (digest.hexdigest(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = (a, b), sha256()
            digest.update(ids.encode())
    if node:
        yield done()


def _ends(last_turns: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` of all nodes at which a conversation ends, from ``key, conv_id``.

    A digest needs all ids in order. Tasks first join thousands of them into
    one row each, wherever the sort has put them, so that a node at which a
    large part of all conversations ends is a short stream of such rows.
    """
    kind = last_turns.schema["conv_id"].dataType.simpleString()
    ids = store(last_turns.select("key.a", "key.b", "conv_id"), "last-turns").orderBy("a", "b", "conv_id")
    runs = ids.mapInArrow(_joined_ids, f"a bigint, b bigint, first {kind}, ids string")
    found = runs.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_id_digests, "a bigint, b bigint, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("key"), "ends_sha256")


def _with_parents(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with ``parent_conv_id``, the first conversation of the node ``parent``; null if that isn't in ``nodes``.

    Fewer than a thousand parents can have over a thousandth of all rows as
    children. These are broadcast, so that no task gets all children of one.
    """
    names = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") * 1000 > F.lit(nodes.agg(F.sum("n_children")).first()[0] or 0)
    large = F.broadcast(names.filter(many).drop("n_children"))
    others = rows.join(large, "parent", "left_anti").join(names.filter(~many).drop("n_children"), "parent", "left")
    return rows.join(large, "parent").unionByName(others)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns (role, text) of the conversations in ``turns``, down from the empty one.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name
    further ones, without turns. Returns a row for each node: ``conv_id``, the
    least of its conversations; ``depth``, its number of turns; the
    ``parent_conv_id`` of the node one turn shorter; ``n_convs`` and
    ``n_children``; ``n_leaves``, the nodes without children from here on;
    ``saved_tokens``, the words that need no second reading if each node from
    here on is read once for all its conversations; and ``ends_sha256`` of the
    ids of the conversations that end here, ascending and comma-joined.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of role
    and text. A null role or text is an empty one. Repeated rows are turns of
    their own. Rows without ``conv_id`` belong to no conversation and are left
    out. Without conversations there are no nodes.
    """
    prefixes, cut = _prefixes(turns, conversations)
    rows = store(_marked(store(prefixes, "prefixes")), "marked-prefixes")
    shared, single = rows.filter("shared"), rows.filter("NOT shared")

    nodes = shared.groupBy("key").agg(
        F.min(F.struct("conv_id", "part")).alias("least"), F.count("*").alias("n_convs"), F.any_value("depth").alias("depth"),
        F.any_value("parent").alias("parent"), F.any_value("words").alias("words"),
    )
    nodes = store(nodes.select("key", "least.*", "n_convs", "depth", "parent", "words"), "shared-prefixes")
    # Where a conversation parts from all others, its first turn alone is a child of a shared prefix.
    parted = single.filter("parent_shared")
    children = nodes.select("parent").union(parted.select("parent")).groupBy("parent").agg(F.count("*").alias("n"))
    nodes = nodes.join(children.withColumnRenamed("parent", "key"), "key", "left").withColumn("n_children", F.coalesce("n", F.lit(0)))
    nodes = store(nodes.drop("n"), "counted-prefixes")

    # Each node's share is booked on its least conversation. All prefixes of that one lie above the node, so summing
    # along conversations and then over those of a node covers everything below it. Leaves: one, and one more for
    # every child beyond a node's first.
    saved, more = (F.col("n_convs") - 1) * F.col("words"), F.greatest(F.col("n_children") - 1, F.lit(0))
    shares = nodes.select("conv_id", "part", "depth", saved.alias("saved"), more.alias("more")).filter("saved > 0 OR more > 0")
    booked = shared.select("conv_id", "part", "depth", "key").unionByName(shares, allowMissingColumns=True)
    booked = _along(store(booked, "shares"), cut, "depth", True, **{f"all_{n}": F.coalesce(n, F.lit(0)) for n in ("saved", "more")})
    below = booked.filter("key IS NOT NULL").groupBy("key").agg(F.sum("all_saved").alias("saved_tokens"), (F.sum("all_more") + 1).alias("n_leaves"))

    nodes = nodes.join(below, "key").join(_ends(shared.filter("last")), "key", "left")
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    one = {
        "n_convs": F.lit(1).cast("bigint"), "n_children": F.when(F.col("last"), 0).otherwise(1).cast("bigint"), "n_leaves": F.lit(1).cast("bigint"),
        "saved_tokens": F.lit(0).cast("bigint"), "ends_sha256": F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)),
    }
    met = _with_parents(nodes.select(*columns, "parent").unionByName(parted.withColumns(one).select(*columns, "parent")), nodes)
    tails = single.filter("NOT parent_shared").withColumns(one).select(*columns).withColumn("parent_conv_id", F.lit(None).cast(turns.schema["conv_id"].dataType))
    # A parent that isn't among the shared nodes has this conversation only.
    parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return met.drop("parent").unionByName(tails).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), parent.alias("parent_conv_id"), *columns[2:6],
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
