"""Token-id matrices for training: documents packed into rows of equal length.

Documents are packed as they are read, in pools of bounded size, without a
shuffle. Within a pool the longest piece goes first, each into the row whose
free space it fills best; a segment tree over the free spaces finds that row.
Copies of a document are packed apart from each other.
"""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of a document in one pool that never share a matrix; further ones may.
APART = 16
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoding from the content of its file of base64 tokens and ranks."""
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


class FreeSpace:
    """Rows by their free space, in a segment tree whose nodes count the rows below them."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return a row with the smallest free space of at least ``least``, and that space."""
        node = least + self.size
        while not self.count[node]:
            # Go up until there is a right neighbour with rows.
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.size
        self._change(free, -1)
        return self.rows[free].pop(), free


def best_fit_decreasing(lengths: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers; pieces of at most ``length`` go longest first into the fullest row that has room."""
    rows: list[list[int]] = []
    space = FreeSpace(length)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        row, free = space.take(lengths[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        space.add(row, free - lengths[piece])
    return rows


def pack(docs: DataFrame, ranks: bytes, length: int = 2048, height: int = 64, pool_tokens: int = 1 << 22) -> DataFrame:
    """Encode ``docs`` and pack them into matrices of up to ``height`` rows of ``length`` ids.

    Every text ends with the first id above the vocabulary, which also pads rows;
    a null or empty text is that id alone. A document longer than a row is split
    into pieces, none of which is lost. Up to 16 rows of a pool with the same
    ``doc_id`` (or text, if that is null) go to different matrices. Returns for each matrix

    * ``matrix_id``, ``n_rows`` and ``length``;
    * ``ids``, the matrix row by row as little-endian 32-bit integers;
    * ``segment_ends``, 0 and the cumulative lengths of its segments;
    * ``positions``, for each id its place in its segment, as 16-bit integers, or 32-bit for rows over 65,536;
    * ``doc_ids`` and ``doc_offsets``, for each segment its document and where in it the segment begins; padding has
      offset -1 and no document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = np.dtype("<u2" if length <= 1 << 16 else "<u4")

    def matrix(number: int, rows: list[list[int]], pieces: list[np.ndarray], names: list[tuple]) -> dict:
        end = encoding(ranks).n_vocab
        parts, owners = [], []
        for row in rows:
            for i in row:
                parts.append(pieces[i])
                owners.append(names[i])
            if (free := length - sum(len(pieces[i]) for i in row)) > 0:
                parts.append(np.full(free, end, "<i4"))
                owners.append((None, -1))
        return {
            "matrix_id": number,
            "n_rows": len(rows),
            "length": length,
            "ids": np.concatenate(parts).tobytes(),
            "segment_ends": [0, *np.cumsum([len(p) for p in parts]).tolist()],
            "positions": np.concatenate([np.arange(len(p), dtype=place) for p in parts]).tobytes(),
            "doc_ids": [o[0] for o in owners],
            "doc_offsets": [o[1] for o in owners],
        }

    def packed(pool: dict[int, tuple[list[np.ndarray], list[tuple]]], first: int) -> Iterator[dict]:
        for pieces, names in pool.values():
            rows = best_fit_decreasing([len(p) for p in pieces], length)
            for at in range(0, len(rows), height):
                yield matrix(first, rows[at : at + height], pieces, names)
                first += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number = encoding(ranks), TaskContext.get().partitionId() << 33
        # Pieces and their names, by how many copies of the document came before.
        pool, seen, held, schema = defaultdict(lambda: ([], [])), Counter(), 0, None
        for batch in batches:
            schema = pa.schema(
                [
                    *(("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("length", pa.int32()), ("ids", pa.binary())),
                    *(("segment_ends", pa.list_(pa.int32())), ("positions", pa.binary())),
                    *(("doc_ids", pa.list_(batch.schema.field(0).type)), ("doc_offsets", pa.list_(pa.int64()))),
                ]
            )
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(coder.encode_to_numpy(text or "", disallowed_special=()), coder.n_vocab).astype("<i4")
                owner = hash(text) if doc is None else doc
                pieces, names = pool[seen[owner] % APART]
                seen[owner] += 1
                pieces += [ids[at : at + length] for at in range(0, len(ids), length)]
                names += [(doc, at) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= pool_tokens:
                    for row in packed(pool, number):
                        yield pa.RecordBatch.from_pylist([row], schema)
                        number += 1
                    pool.clear()
                    seen.clear()
                    held = 0
        for row in packed(pool, number):
            yield pa.RecordBatch.from_pylist([row], schema)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run,
        "matrix_id bigint, n_rows int, length int, ids binary, segment_ends array<int>, positions binary, "
        f"doc_ids array<{kind}>, doc_offsets array<bigint>",
    )
