"""License notices: rules on known wordings, phrases against plain counting, and odd rows."""

import random
import re

import pytest

from tickframe.llm import licenses
from tickframe.llm.licenses import Rule, resolve
from tickframe.llm.queries import LICENSE_PHRASES


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0 (the 'License')", ["apache-2"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
        ("GNU Lesser General Public License v3 or BSD 3-Clause", ["bsd-3-clause", "lgpl-3"]),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("licensed under the Example Company License", ["unknown"]),
        ("unter der Brücke mit den Limits, permit and commit; the apache tribe", []),
    ],
)
def test_known_notices(spark, text, labels):
    (row,) = licenses.scan(spark.createDataFrame([(1, text)], "doc_id int, text string"), {}).collect()
    assert row.labels == ",".join(labels) and (row.score > 0) == bool(labels)


def test_there_are_hundreds_of_rules_and_each_keyword_can_let_its_rule_run():
    rules = {r for pairs in licenses.signature_rules().values() for _, r in pairs}
    assert len(rules) > 200
    assert all(k == b" ".join(k.split()) for r in rules for k in r.keywords)


def test_overlaps_match_a_comparison_of_all_pairs():
    rng = random.Random(1)
    rules = [Rule(f"r{i}", i, 1.0, (), re.compile(b"x")) for i in range(3)]
    for _ in range(300):
        finds = list({(a, a + rng.randrange(1, 9)): (a, 0, rules[rng.randrange(3)]) for a in (rng.randrange(20) for _ in range(8))}.items())
        finds = [(a, b, r) for (a, b), (_, _, r) in finds]
        inside = lambda f, g: g[0] <= f[0] and f[1] <= g[1] and f is not g
        stay = []
        for rank in range(3):
            peers = [f for f in finds if f[2].rank == rank]
            stay += [f for f in peers if not any(inside(f, g) for g in peers + stay) and not any(inside(g, f) for g in stay if g[2].rank < rank)]
        assert resolve(finds) == sorted(stay, key=lambda f: f[:2])


def test_phrases_match_plain_counting(spark):
    rng = random.Random(2)
    bits = ["under the", "MIT", "License,", "Apache", "license", "version", "2.", "cc-by", "NC", "é", "\n", "cc by nc"]
    texts = [" ".join(rng.choices(bits, k=40)) for _ in range(60)]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), LICENSE_PHRASES)
    for row in found.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        places = [(i, l) for p, l in LICENSE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_phrases) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.phrase_labels == ",".join(sorted({l for _, l in places}))
        assert set(row.phrase_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert all(" ".join(words[f.first_word : f.first_word + f.n_words]) for f in row.finds)


def test_odd_rows(odd_docs, no_docs):
    rows = licenses.scan(odd_docs, LICENSE_PHRASES).collect()
    assert len(rows) == odd_docs.count()
    empty = next(r for r in rows if r.doc_id == 2)
    assert (empty.n_words, empty.n_phrases, empty.first_word, empty.phrase_labels, empty.labels, empty.score) == (0, 0, None, "", "", 0.0)
    assert licenses.scan(no_docs, LICENSE_PHRASES).count() == 0
