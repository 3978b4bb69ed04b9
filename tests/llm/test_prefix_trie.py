"""The prefix trie against a plain version over small conversations, made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tickframe.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn int, role string, text string"


def plain_trie(rows, others=()):
    talks = {c: [] for c in others}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.append((ids[0], len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def check(spark, rows, others=()):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    more = spark.createDataFrame([(c,) for c in others], "conv_id bigint")
    found = trie.prefix_trie(turns, more)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == plain_trie(rows, others)


def test_matches_a_plain_trie(spark):
    rng = random.Random(4)
    rows = []
    for c in range(60):
        for turn in range(rng.choice([1, 2, 3, 5])):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["yes", "no no", "tell me more"]) if turn < 3 else f"{c} said"))
    rows += [(100, t, "user", f"turn {t}") for t in range(1500)] + [(101, t, "user", f"turn {t}") for t in range(1400)]  # long ones, cut between tasks
    check(spark, rows, others=[5, 200, 201])


def test_odd_conversations(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", ""), (2, None, "", ""), (2, 0, "user", None), (2, 1, "user", "long " * 100_000),
        (None, 0, "user", "nobody's"), (3, 0, "a", "same"), (3, 0, "a", "same"), (4, 0, "a", "same"), (-5, 0, "b", "漢字 x"),
    ]
    check(spark, rows)
    check(spark, rows[:2])
    check(spark, [])


def test_prefixes_the_sketch_cannot_tell_apart_are_grouped_exactly(spark, monkeypatch):
    monkeypatch.setattr(trie, "sketch_of", lambda digests: trie.np.full((trie.SKETCH_ROWS, 1 << trie.SKETCH_BITS), 2, trie.np.uint8))
    check(spark, [(c, t, "user", f"{c % 3 if t == 0 else c} {t}") for c in range(9) for t in range(3)])


@pytest.mark.parametrize("n", [1, 3 * trie.RUN + 1])
def test_ids_of_a_crowded_node(spark, n):
    ids = spark.range(n).selectExpr("named_struct('a', 1L, 'b', 2L) AS key", "id AS conv_id").repartition(5)
    (row,) = trie._ends(ids).collect()
    assert row.ends_sha256 == hashlib.sha256(",".join(map(str, range(n))).encode()).hexdigest()
