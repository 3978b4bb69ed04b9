"""Scoring of texts by an n-gram model that is walked as a weighted backoff automaton.

A state is a sequence of words that training has met, the last words read. It
has an arc for each word that followed it in training, and a failure arc to the
state without its first word. Both carry log-probabilities; a text's score is
their sum along the one path that its words take from left to right.

No machine holds the whole model. Documents are dealt into blocks of bounded
size. Every block sends each distinct n-gram of its texts once, with its count
in training documents, to the task that adds up this n-gram's counts, and gets
the corpus count back. These are all the states and arcs that the block's own
texts can reach. The n-grams travel as sorted arrays of hashes, so the answer is
just an array of counts in the same order.

With very many blocks, a row for each pair of block and task would hold next to
nothing. The hashes are then split in levels, like the digits of a number: a task
merges what a group of blocks has for one range, and sends that on to the parts of
the range. So the rows grow in proportion to the text.
"""

from __future__ import annotations

import math
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text import utf8, words

#: The mark after the last word, a token like any other. No word contains a line break.
END = b"\n"
#: Part of every known word's count that goes to unknown words, which are one class.
DISCOUNT = 0.7
START_HASH = np.uint64(0)
#: What goes to the tasks that add up n-grams, and what comes back.
SLICES = "shard bigint, sender bigint, grams array<binary>, counts array<binary>"
ANSWERS = "shard bigint, sender bigint, sizes array<bigint>, counts array<binary>, tokens bigint, distinct bigint"


class _Hashes(dict):
    """From a word to its 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


class Block:
    """The n-grams of one block of texts: for each order the hash at every token, and the distinct ones sorted."""

    def __init__(self, texts: list[bytes | None], order: int):
        known, tokens = _Hashes(), []
        for text in texts:
            parts = [*words(text.lower() if text else None), END]
            tokens.append(np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts)))
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        first = np.concatenate(([0], np.cumsum(self.lengths)[:-1])).astype(np.int64)
        token = np.concatenate(tokens) if tokens else np.empty(0, np.uint64)
        place = np.arange(len(token)) - np.repeat(first, self.lengths)
        self.distinct, self.at = [], []
        gram = token
        for n in range(1, order + 1):
            if n > 1:
                # The start of a text is the context of its first word.
                before = np.concatenate(([START_HASH], gram[:-1])).astype(np.uint64)
                before[place == 0] = START_HASH
                gram = (before * np.uint64(0x9E3779B97F4A7C15) ^ before >> np.uint64(31)) + token * np.uint64(2 * n + 1)
            distinct, at = np.unique(gram, return_inverse=True)
            self.distinct.append(distinct)
            self.at.append(at)
        self.place = place

    def training_counts(self, held_out: np.ndarray) -> list[np.ndarray]:
        """For each order, how often each distinct n-gram occurs in texts that aren't held out."""
        learnt = np.repeat(~held_out, self.lengths)
        return [np.bincount(at[learnt], minlength=len(d)).astype(np.int64) for d, at in zip(self.distinct, self.at)]


class Automaton:
    """The states and arcs that a block's texts can reach, from the corpus counts of its n-grams.

    With ``c`` for counts, ``h`` for a context and ``h'`` for ``h`` without its first word,
    ``p(w | h) = (c(h w) + prior * p(w | h')) / (c(h) + prior)``. If ``h w`` is unknown that is
    ``prior / (c(h) + prior)``, the failure arc, times ``p(w | h')``.
    """

    def __init__(self, block: Block, counts: list[np.ndarray], tokens: int, distinct: int, texts: int, prior: float):
        self.block, self.known = block, [c > 0 for c in counts]
        unknown = DISCOUNT * distinct / tokens if tokens else 1.0
        chance = np.where(self.known[0], (counts[0] - DISCOUNT) / max(tokens, 1), unknown)
        self.arcs = [np.log10(chance)]
        self.failures = [np.log10(prior / (c + prior)) for c in counts[:-1]]
        self.start_failure = math.log10(prior / (texts + prior))
        for n in range(1, len(counts)):
            one = np.empty(len(counts[n]), np.int64)  # a token where the n-gram stands
            one[block.at[n]] = np.arange(len(block.at[n]))
            context = np.where(block.place[one] == 0, texts, counts[n - 1][block.at[n - 1][one - 1]])
            chance = (counts[n] + prior * chance[block.at[n - 1][one]]) / (context + prior)
            self.arcs.append(np.log10(chance))

    def walk(self) -> list[float]:
        """The log10-probability of every text of the block."""
        at = [a.tolist() for a in self.block.at]
        known, arcs, failures = ([x.tolist() for x in xs] for xs in (self.known, self.arcs, self.failures))
        longest, scores, begin = len(at) - 1, [], 0
        for length in self.block.lengths.tolist():
            score, state = 0.0, min(1, longest)  # how many words back the state reaches
            for t in range(begin, begin + length):
                while state and not known[state][at[state][t]]:
                    score += failures[state - 1][at[state - 1][t - 1]] if t > begin else self.start_failure
                    state -= 1
                score += arcs[state][at[state][t]]
                if state < longest and known[state][at[state][t]]:
                    state += 1
            scores.append(score)
            begin += length
        return scores


def _packed(counts: np.ndarray) -> bytes:
    """Counts as unsigned integers of the smallest size that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked(packed: bytes, number: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // number}").astype(np.int64) if number else np.empty(0, np.int64)


def _cuts(grams: np.ndarray, shard: int, level: int, fan: int) -> list[int]:
    """Where sorted hashes of one shard are cut into the ``fan`` shards of the next level."""
    edges = [np.uint64(((shard * fan + i) << 64) // fan ** (level + 1)) for i in range(1, fan)]
    return [0, *np.searchsorted(grams, np.array(edges, np.uint64)).tolist(), len(grams)]


def _slices(sender: int, shard: int, level: int, fan: int, grams: list[np.ndarray], counts: list[np.ndarray]) -> pa.Table:
    """One row for each shard of the next level, with the part of every order's n-grams that belongs there."""
    cuts = [_cuts(g, shard, level, fan) for g in grams]
    part = lambda arrays, i: [a[c[i] : c[i + 1]] for a, c in zip(arrays, cuts)]
    return pa.table(
        {
            "shard": pa.array(range(shard * fan, shard * fan + fan), pa.int64()),
            "sender": pa.array([sender] * fan, pa.int64()),
            "grams": pa.array([[p.tobytes() for p in part(grams, i)] for i in range(fan)], pa.list_(pa.binary())),
            "counts": pa.array([[_packed(p) for p in part(counts, i)] for i in range(fan)], pa.list_(pa.binary())),
        }
    )


def _send(order: int, fan: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(table["text"].to_pylist(), order)
        counts = block.training_counts(table["held_out"].to_numpy(zero_copy_only=False))
        return _slices(key[0].as_py(), 0, 0, fan, block.distinct, counts)

    return run


class _Merged:
    """The distinct n-grams of one order from several senders, and where each sender's own ones are among them."""

    def __init__(self, table: pa.Table, n: int):
        own = [np.frombuffer(g[n], np.uint64) for g in table["grams"].to_pylist()]
        self.sizes = [len(g) for g in own]
        self.distinct, self.at = np.unique(np.concatenate(own), return_inverse=True)

    def added(self, table: pa.Table, n: int) -> np.ndarray:
        total = np.zeros(len(self.distinct), np.int64)
        counts = [_unpacked(c[n], size) for c, size in zip(table["counts"].to_pylist(), self.sizes)]
        np.add.at(total, self.at, np.concatenate(counts))
        return total

    def shared_out(self, total: np.ndarray) -> list[np.ndarray]:
        return np.split(total[self.at], np.cumsum(self.sizes)[:-1])


def _orders(table: pa.Table) -> range:
    return range(len(table["grams"][0]))


def _pass_on(level: int, fan: int):
    """Merge what several senders have for a shard, and cut it for the shards of the next level."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        merged = [_Merged(table, n) for n in _orders(table)]
        counts = [m.added(table, n) for n, m in enumerate(merged)]
        return _slices(key[1].as_py(), key[0].as_py(), level, fan, [m.distinct for m in merged], counts)

    return run


def _answers(table: pa.Table, merged: list[_Merged], totals: list[np.ndarray], tokens: int, distinct: int) -> pa.Table:
    parts = list(zip(*(m.shared_out(t) for m, t in zip(merged, totals))))
    return pa.table(
        {
            "shard": table["shard"],
            "sender": table["sender"],
            "sizes": pa.array([[len(p) for p in ps] for ps in parts], pa.list_(pa.int64())),
            "counts": pa.array([[_packed(p) for p in ps] for ps in parts], pa.list_(pa.binary())),
            "tokens": pa.array([tokens] * len(parts), pa.int64()),
            "distinct": pa.array([distinct] * len(parts), pa.int64()),
        }
    )


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    """Replace each sender's counts by those of the corpus; with the training tokens and distinct words of this shard."""
    merged = [_Merged(table, n) for n in _orders(table)]
    totals = [m.added(table, n) for n, m in enumerate(merged)]
    return _answers(table, merged, totals, int(totals[0].sum()), int((totals[0] > 0).sum()))


def _joined(answers: pa.Table) -> tuple[list[np.ndarray], int, int]:
    """The counts of all shards in the order of their n-grams, the training tokens and the distinct words."""
    answers = answers.sort_by("shard")
    parts = list(zip(answers["counts"].to_pylist(), answers["sizes"].to_pylist()))
    counts = [np.concatenate([_unpacked(c[n], sizes[n]) for c, sizes in parts]) for n in range(len(parts[0][1]))]
    return counts, *(int(np.sum(answers[c].to_numpy())) for c in ("tokens", "distinct"))


def _hand_back(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Deal the corpus counts of merged n-grams out to those who sent them."""
    return _answers(table, [_Merged(table, n) for n in _orders(table)], *_joined(answers))


def _routes(blocks: int, most: int) -> tuple[int, int]:
    """Levels of shards between blocks and corpus counts, and the rows that each sender has at a level, ``most`` at most."""
    levels = 1
    while most**levels < blocks:
        levels += 1
    fan = int(blocks ** (1 / levels))
    return levels, fan if fan**levels >= blocks else fan + 1


def _corpus_counts(sent: DataFrame, levels: int, fan: int) -> DataFrame:
    """Answer the rows of all blocks, merging those of up to ``fan`` senders at each level."""
    group = F.floor(F.col("sender") / fan).alias("group")
    passed = [sent]
    for level in range(1, levels):
        passed.append(passed[-1].groupBy("shard", group).applyInArrow(_pass_on(level, fan), SLICES))
    answers = passed.pop().groupBy("shard").applyInArrow(_add_up, ANSWERS)
    while passed:
        back = answers.groupBy(F.floor(F.col("shard") / fan).alias("shard"), F.col("sender").alias("group"))
        answers = passed.pop().groupBy("shard", group).cogroup(back).applyInArrow(_hand_back, ANSWERS)
    return answers


def _score(order: int, prior: float):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts["text"].to_pylist(), order)
        counts, tokens, distinct = _joined(answers)
        end = int(counts[0][np.searchsorted(block.distinct[0], np.uint64(xxhash.xxh64_intdigest(END)))])
        scores = Automaton(block, counts, tokens, distinct, end, prior).walk()
        first = np.cumsum(block.lengths) - block.lengths
        each = counts[0][block.at[0]]
        plain = np.log10((each + 0.5) / (tokens + 0.5 * (distinct + 1)))
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(block.lengths),
                "n_known": pa.array(np.add.reduceat(each > 0, first, dtype=np.int64)),
                "train_tokens": pa.array([tokens] * len(scores), pa.int64()),
                "base_score": pa.array(np.add.reduceat(plain, first)),
                "score": pa.array(scores, pa.float64()),
            }
        )

    return run


def score(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    prior: float = 500.0,
    block_bytes: int = 8 << 20,
    most_rows: int = 4096,
) -> DataFrame:
    """Score every document of ``docs``, learning from those for which ``held_out`` is false or null.

    ``score`` is the text's log10-probability under the automaton with contexts
    of ``order - 1`` words, ``base_score`` that by single words with 0.5 added to
    every count, ``n_tokens`` the words and the end of the text, ``n_known`` those
    that training has met, and ``train_tokens`` the size of the training corpus.
    ASCII letters are read in lower case; a null text is an empty one.
    ``prior`` is how often a context must occur for its own counts to weigh as much
    as the shorter context's.
    ``block_bytes`` of text are held in a task at a time; a longer single text is
    a block of its own size. A block exchanges up to ``most_rows`` rows, however
    many blocks there are: beyond that number, blocks are merged on the way.

    Rows with equal ids are scored one by one. A null id is in no fold of a hash
    of ids, so its text is learnt from. Other columns are left out, and an empty
    table gives an empty result.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    blocks = 1 + size // block_bytes
    dealt = docs.select(
        "doc_id",
        utf8("text").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
    )
    levels, fan = _routes(blocks, most_rows)
    answers = _corpus_counts(dealt.groupBy("block").applyInArrow(_send(order, fan), SLICES), levels, fan)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy(F.col("sender").alias("block")))
        .applyInArrow(
            _score(order, prior),
            f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double",
        )
    )
