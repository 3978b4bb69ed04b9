"""Toxicity of texts by multiple-instance learning.

Labels belong to documents, but a few sentences make a document toxic. Every
sentence gets a probability from the character sequences of its words, and a
document is toxic unless none of its sentences is (noisy-or). Training fits the
sentence model through that rule, so it learns from document labels alone and
can then point at the sentences. Small chances don't add up, so a long text isn't
toxic for its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text import utf8, words

#: A sentence ends at a line break or after a full stop, exclamation or question mark and a blank.
SENTENCE = re.compile(rb"\n|(?<=[.!?])[\x20\t]")
EDGES = b".,;:!?\"'()[]"
#: Word scores remembered in a task; beyond that the memory starts afresh.
REMEMBERED = 500_000
#: Sentences less likely toxic than this don't add up within a document; only the likeliest of them counts.
FAINT = 0.1


def features(word: bytes) -> list[bytes]:
    """The word between marks and its starts of three to six bytes, which inflected and compound words share."""
    word = b"^" + word.strip(EDGES) + b"$"
    return [word, *(word[:n] for n in range(4, min(8, len(word))))]


def sentences(text: bytes | None) -> list[bytes]:
    """The sentences of a UTF-8 text that have a word, in order."""
    return [s for s in SENTENCE.split(text) if s.strip()] if text else []


def _telling(docs: list[list[set[bytes]]], toxic: np.ndarray, size: int, min_docs: int, least: float) -> dict[bytes, int]:
    """Features clearly more frequent in toxic documents, numbered from the clearest."""
    totals = np.maximum(np.bincount(toxic, minlength=2), 1)
    in_words = [Counter(), Counter()]
    for sets, t in zip(docs, toxic):
        in_words[t].update(set().union(*sets))
    found = [Counter(), Counter()]
    for t, counts in enumerate(in_words):
        for word, n in counts.items():
            for f in features(word):
                found[t][f] += n
    clear = {}
    for f, n in found[1].items():
        if n >= min_docs:
            expected = (n + found[0][f]) * totals[1] / totals.sum()
            if (z := (n - expected) / expected**0.5) >= least:
                clear[f] = z
    return {f: i for i, f in enumerate(sorted(clear, key=lambda f: (-clear[f], f))[:size])}


def _fit(texts: list[bytes], toxic: np.ndarray, size: int, min_docs: int, least: float, steps: int, shrink: float, caution: float) -> dict[bytes, float]:
    """Weights of the telling features, with the constant under ``b""``."""
    docs = [[set(words(s.lower())) for s in sentences(t)] for t in texts]
    chosen = _telling(docs, toxic, size, min_docs, least)
    of_word = {w: [f for f in features(w) if f in chosen] for w in {w for d in docs for s in d for w in s}}
    # One entry for each chosen feature of each sentence; sentences without any can't be toxic.
    entries, sentence_doc = [], []
    for i, d in enumerate(docs):
        for s in d:
            if found := {f for w in s for f in of_word[w]}:
                entries += [(len(sentence_doc), chosen[f]) for f in found]
                sentence_doc.append(i)
    row, col = np.array(entries, np.int64).reshape(-1, 2).T
    doc, n = np.array(sentence_doc, np.int64), len(sentence_doc)
    weight, speed = np.zeros(len(chosen)), np.full(len(chosen), 1e-8)
    # The constant of all sentences, and the chance that a document is called toxic for no sentence of it.
    shared, shared_speed = np.array([-5.0, -5.0]), np.full(2, 1e-8)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(shared[0] + np.bincount(row, weight[col], n), -30, 30)))
        other = 1 / (1 + np.exp(-shared[1]))
        none = (1 - other) * np.exp(np.bincount(doc, np.log1p(-p + 1e-15), len(docs)))
        # The slope of the log-likelihood in the logit of a cause p: p * none / (1 - none) if toxic, else -p.
        pull = np.where(toxic > 0, none / np.maximum(1 - none, 1e-12), -caution)
        slope = p * pull[doc]
        step = np.bincount(col, slope[row], len(chosen)) - shrink * weight
        speed += step**2
        weight += 0.5 * step / np.sqrt(speed)
        step = np.array([slope.sum(), other * pull.sum()])
        shared_speed += step**2
        shared += 0.5 * step / np.sqrt(shared_speed)
    return {b"": float(shared[0])} | {f: float(weight[i]) for f, i in chosen.items() if abs(weight[i]) > 1e-3}


def train(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    sample: int = 8_000,
    size: int = 20_000,
    min_docs: int = 5,
    least: float = 5.0,
    steps: int = 150,
    shrink: float = 1.0,
    caution: float = 3.0,
) -> dict[bytes, float]:
    """Fit the sentence model on about ``sample`` labelled documents, drawn by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic``; only rows where ``usable`` holds and
    ``toxic`` isn't null count. One task fits the model, which has at most
    ``size`` features, each met ``min_docs`` times or more in toxic documents and
    ``least`` standard deviations more often than if toxicity didn't matter. Sentences of clean documents weigh ``caution`` times as much
    as those of toxic ones. Without any labels every sentence scores 0.
    """
    rated = labels.filter(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, rated.count()))
    drawn = rated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", utf8("text").alias("text")).join(F.broadcast(drawn), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.binary()), ("toxic", pa.int32())]))
        weights = _fit(table["text"].to_pylist(), table["toxic"].to_numpy(), size, min_docs, least, steps, shrink, caution)
        yield pa.RecordBatch.from_arrays([pa.array(weights, pa.binary()), pa.array(weights.values(), pa.float64())], ["f", "w"])

    one = texts.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(1)
    return {bytes(r.f): r.w for r in one.mapInArrow(run, "f binary, w double").collect()}


class _Hits(dict):
    """From a word to those of its features that have a weight, worked out once for each word."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights

    def __missing__(self, word: bytes) -> tuple[bytes, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = tuple(f for f in features(word) if f in self.weights)
        return found


class SentenceScorer:
    """Scores sentences with a trained model."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights, self.hits = weights, _Hits(weights)

    def sentence(self, sentence: bytes) -> float:
        """Probability that a sentence is toxic; 0 without any telling feature, so that length alone adds nothing."""
        found = {f for hits in map(self.hits.__getitem__, words(sentence.lower())) if hits for f in hits}
        if not found:
            return 0.0
        logit = self.weights.get(b"", 0.0) + sum(self.weights[f] for f in sorted(found))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))

    def document(self, text: bytes | None) -> tuple[float, list[float]]:
        """Probability that a document is toxic, and that of each of its sentences."""
        found = [self.sentence(s) for s in sentences(text)]
        return max(max(found, default=0.0), 1 - math.prod(1 - p for p in found if p >= FAINT)), found


def score(docs: DataFrame, weights: dict[bytes, float], offending: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``sentences``: texts of those that alone reach ``offending``, in order.

    A null or empty text scores 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(weights)
        for batch in batches:
            scores, found = [], []
            for text in batch.column(1).to_pylist():
                total, each = scorer.document(text)
                parts = sentences(text) if total >= offending else []
                scores.append(total)
                found.append([parts[i].decode("utf-8", "replace") for i, p in enumerate(each) if parts and p >= offending])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "score", "sentences"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double, sentences array<string>"
    )
