"""Token counts by greedy longest match, in one pass over each word.

The vocabulary becomes a trie. Every node also knows where matching goes on
when no child fits (its failure link) and how many tokens are complete by then
(its popped count), so a word is counted without going back in it and without
building its pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "▁"
#: Words whose counts a task remembers; beyond that the memory starts afresh.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 40


class PieceCounter:
    """Counts the pieces of words: longest first from the left, and a character without a piece as its UTF-8 bytes.

    ``pieces`` are strings; those that begin a word begin with ``START``.
    """

    def __init__(self, pieces: Iterable[str]):
        vocabulary = {p for p in pieces if p}
        # Single characters may always stand alone, so matching never has to give up a word.
        price = {c: len(c.encode("utf-8", "surrogatepass")) for p in vocabulary for c in p}
        price = {p: price[p] if len(p) == 1 and p not in vocabulary else 1 for p in vocabulary | price.keys()}
        self.children: list[dict[str, int]] = [{}]
        tokens = [0]
        for piece, cost in price.items():
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    tokens.append(0)
                node = self.children[node][c]
            tokens[node] = cost
        self.fail, self.popped = [0] * len(tokens), [0] * len(tokens)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.children[parent].items():
                queue.append(node)
                if tokens[node]:
                    self.popped[node] = tokens[node]
                else:
                    # The parent's match ends; what is left of it takes in the new character.
                    at, popped = self.fail[parent], self.popped[parent]
                    while c not in self.children[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.children[at][c], popped
        self.known: dict[str, int] = {}

    def match(self, word: str) -> int:
        """Pieces of ``word``, which begins with ``START`` if it begins a word."""
        children, fail, popped = self.children, self.fail, self.popped
        node = count = 0
        for c in word:
            while c not in children[node]:
                if not node:
                    count += len(c.encode("utf-8", "surrogatepass"))
                    break
                count += popped[node]
                node = fail[node]
            else:
                node = children[node][c]
        while node:
            count += popped[node]
            node = fail[node]
        return count

    def word(self, word: str) -> int:
        """Pieces of a word that stands after a blank."""
        count = self.known.get(word)
        if count is None:
            count = self.match(START + word)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = count
        return count


def vocabulary(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file: no control, unknown or single-byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


def token_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row; words stand between blanks and control characters 9 to 13.

    A null or empty text has 0 of both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1).to_pylist():
                parts = [w.decode("utf-8", "replace") for w in text.split()] if text else []
                n_words.append(len(parts))
                n_tokens.append(sum(map(counter.word, parts)))
            counts = [pa.array(n, pa.int64()) for n in (n_words, n_tokens)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    narrow = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_tokens bigint")
