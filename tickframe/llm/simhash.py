"""Near-duplicate documents by SimHash: fingerprints, links within a few bits, and groups.

Links are found by meeting in the middle. Two fingerprints that differ in at
most ``r`` bits have a common variant within ``r // 2`` changed bits of each.
If ``r`` is odd one bit is left over; masking a block of the fingerprint takes
it up, and as each block is masked in turn, no link is missed. Fingerprints
that share a variant are compared, and a group gives a spanning set of its
links rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text import utf8, words
from tickframe.operators.graph import connected_components
from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store

BITS = 64
SEED = 42
#: Shingles hashed at a time, so that memory doesn't grow with a text's length.
CHUNK = 1 << 16
#: Fingerprints that share a variant and are still compared in one task; larger groups get finer variants.
CROWD = 4096


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, ASCII letters in lower case.

    A bit is set if it is set in over half of the shingles' XXH64 hashes,
    repeats included. A text of fewer words is one shingle; one without words,
    or a null, has fingerprint 0.
    """
    parts = words(text.lower() if text else None)
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(parts)) - 1 :]
    total, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), last[at : at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a long, for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text"))
    return narrow.mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, fp bigint")


def _variants(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """``fp`` under each of its variants: the masked ``block`` and the other bits, some changed, as ``key``."""
    masks, changes = [], []
    for block in range(blocks if max_bits % 2 else 1):
        kept = [b for b in range(BITS) if max_bits % 2 == 0 or b * blocks // BITS != block]
        masks.append(sum(1 << b for b in kept))
        changes.append([sum(1 << b for b in c) for n in range(max_bits // 2 + 1) for c in combinations(kept, n)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            for block, (mask, change) in enumerate(zip(masks, changes)):
                key = (fp & np.uint64(mask))[:, None] ^ np.array(change, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(key.size, block, np.int32)),
                        pa.array(key.ravel().view(np.int64)),
                        pa.array(np.repeat(fp, len(change)).view(np.int64)),
                    ],
                    ["block", "key", "fp"],
                )

    return prints.select("fp").mapInArrow(run, "block int, key bigint, fp bigint")


def _runs(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, bool]]:
    """From rows sorted by block and key: the members of each key that has several.

    A key with more than ``limit`` members comes in pieces, marked ``True``, so that no task holds it whole.
    """
    name, held, crowded = None, np.empty(0, np.int64), False
    for batch in batches:
        if not batch.num_rows:
            continue
        block, key, fp = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1
        bounds = np.concatenate(([0], cuts, [len(fp)]))
        if (block[0], key[0]) != name:
            if crowded or len(held) > 1:
                yield held, crowded
            held, crowded = held[:0], False
        held = np.concatenate((held, fp[: bounds[1]]))
        if len(bounds) > 2:
            if crowded or len(held) > 1:
                yield held, crowded
            for i in np.flatnonzero(np.diff(bounds)[1:-1] > 1) + 1:
                yield fp[bounds[i] : bounds[i + 1]], False
            held, crowded = fp[bounds[-2] :], False
        name = (block[-1], key[-1])
        if len(held) > limit:
            yield held, True
            held, crowded = held[:0], True
    if crowded or len(held) > 1:
        yield held, crowded


def _spanning(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all members within ``max_bits`` of each other, fewer than there are members."""
    links, rest = [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(one ^ rest) <= max_bits
            links += [(int(one), int(other)) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _meet(variants: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """Verified links ``src, dst`` among fingerprints with a common variant; ``dst`` is null for members of crowds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int | None]] = []
        for members, crowded in _runs(batches, crowd):
            members = members.view(np.uint64)
            found += [(int(m), None) for m in members] if crowded else _spanning(members, max_bits)
            if len(found) > CHUNK:
                yield _links(found)
                found = []
        yield _links(found)

    dealt = variants.repartition("block", "key").sortWithinPartitions("block", "key")
    return dealt.mapInArrow(run, "src bigint, dst bigint")


def _links(found: list[tuple[int, int | None]]) -> pa.RecordBatch:
    src, dst = zip(*found) if found else ((), ())
    columns = [pa.array(c, pa.uint64()).view(pa.int64()) for c in (src, dst)]
    return pa.RecordBatch.from_arrays(columns, ["src", "dst"])


def near_groups(prints: DataFrame, max_bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by ``max_bits`` differing bits or fewer.

    ``prints`` has ``doc_id`` and ``fp``; equal fingerprints are searched once,
    however many documents share them. Returns every row with
    ``component_id``, the least ``doc_id`` in its group; null ids never lead a
    group that has others.
    """
    prints = store(prints, "fingerprints")
    distinct = store(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    met = store(_meet(_variants(distinct, max_bits, 2), max_bits, crowd), "fingerprint-links")
    links = met.dropna()
    crowded = met.filter(F.col("dst").isNull()).select(F.col("src").alias("fp")).distinct()
    if not crowded.isEmpty():
        # With single bits masked, at most 2 * (1 + 63) fingerprints share a variant at 3 bits.
        links = links.unionByName(_meet(_variants(crowded, max_bits, BITS), max_bits, BITS**3))
    groups = connected_components(distinct.select(F.col("fp").alias("id")), links)
    member = distinct.join(groups, F.col("fp") == F.col("id")).select("fp", "component", "first")
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document with the least ``doc_id`` stays.

    Rows with one ``doc_id`` are copies of one document, of which one stays; rows without an id all stay.
    """
    spare = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("id")).distinct()
    spare = broadcast_if_small(store(spare, "spare"))
    kept = docs.join(spare, docs["doc_id"] == spare["id"], "left_anti")
    named = groups.filter(F.col("doc_id").isNotNull())
    if named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return kept
    return kept.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).unionByName(kept.filter(F.col("doc_id").isNull()))
