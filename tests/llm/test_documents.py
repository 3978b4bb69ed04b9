"""Operations on documents against plain Python over small rows, and their bearing on odd and missing rows."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickframe.llm import decontamination, language_model, mixing, packing, quality, simhash, toxicity, wordpiece
from tickframe.llm.queries import token_ranks
from tickframe.llm.text import fold

LEVELS = {"language": "lang", "origin": "source"}


def frame(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")


def random_text(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_fingerprint_follows_its_definition():
    text = "A b C d e a b c"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % (1 << 64) == want
    assert simhash.fingerprint(b"One two") % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowd", [4096, 3])
def test_near_groups_match_all_pairs(spark, crowd):
    rng = random.Random(2)
    prints = []
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 6])):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
            prints.append(base)
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "doc_id bigint, fp bigint")
    found = {r.doc_id: r.component_id for r in simhash.near_groups(rows, 3, crowd).collect()}
    assert found == dict(enumerate(group))


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one(odd_docs, simhash.near_groups(simhash.fingerprints(odd_docs)))
    assert kept.columns == odd_docs.columns
    # Texts without words are alike: document 2 leads them. Rows without an id stay.
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "6", "7", "None", "None"]
    assert simhash.keep_one(no_docs, simhash.near_groups(simhash.fingerprints(no_docs))).count() == 0


def test_language_model_base_score_and_probabilities(spark):
    rng = random.Random(4)
    texts = [*(random_text(rng, 30, 20) for _ in range(60)), None, ""]
    rows = language_model.score(frame(spark, texts), fold("doc_id", 5) == 1, block_bytes=2000).collect()
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 == 1}
    words = [[*(t or "").split(), "\n"] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i not in held for w in ws)
    total = sum(counts.values())
    for r in rows:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.held_out == (r.doc_id in held)
        assert r.n_tokens == len(words[r.doc_id]) and r.n_known == sum(counts[w] > 0 for w in words[r.doc_id])


def test_language_model_walk_sums_to_one(spark):
    """After one context, the probabilities of all known words, the end and an unknown word add up to 1."""
    learnt = ["a b a b c", "a c b", "b b"]
    probes = [f"a {w}" for w in ("a", "b", "c", "unknown")]
    docs = frame(spark, [*learnt, *probes, "a"])
    got = {r.doc_id: r.score for r in language_model.score(docs, F.col("doc_id") >= 3, prior=2.0).collect()}
    one = {r.doc_id: r.score for r in language_model.score(docs, F.col("doc_id") >= 3, order=1).collect()}
    assert len(got) == 8 and all(s < 0 for s in got.values())
    counts, total = {"a": 3, "b": 5, "c": 2, "\n": 3}, 13
    plain = {w: (c - 0.7) / total for w, c in counts.items()} | {"unknown": 0.7 * 4 / total}
    assert sum(plain.values()) == pytest.approx(1)
    assert one[7] == pytest.approx(math.log10(plain["a"] * plain["\n"]))
    start = (2 + 2 * plain["a"]) / (3 + 2)
    after_a = {w: (c + 2 * plain[w]) / (3 + 2) for w, c in {"a": 0, "b": 2, "c": 1, "\n": 0, "unknown": 0}.items()}
    assert sum(after_a.values()) == pytest.approx(1)
    assert got[7] == pytest.approx(math.log10(start * after_a["\n"]))


def test_language_model_merges_blocks_on_the_way(spark, odd_docs, no_docs):
    rng = random.Random(8)
    docs = frame(spark, [*(random_text(rng, 30, 50) for _ in range(80)), None, ""])
    score = lambda **sizes: {r.doc_id: r for r in language_model.score(docs, fold("doc_id", 5) == 1, order=3, **sizes).collect()}
    whole, merged = score(), score(block_bytes=500, most_rows=4)
    assert len(whole) == len(merged) == 82
    for i, r in whole.items():
        assert merged[i][:5] == r[:5] and merged[i][5:] == pytest.approx(r[5:])
    clashing = odd_docs.withColumns({"block": F.lit("x"), "held_out": F.lit(None), "shard": F.lit(1)})
    assert language_model.score(clashing, fold("doc_id", 5) == 1).count() == odd_docs.count()
    assert language_model.score(no_docs, fold("doc_id", 5) == 1).count() == 0


@pytest.mark.parametrize("blocks", [1, 5, 4096, 4097, 10**6, 10**7, 10**9])
def test_rows_of_a_block_stay_bounded(blocks):
    levels, fan = language_model._routes(blocks, 4096)
    assert fan <= 4096 and fan**levels >= blocks and levels <= 3


def test_text_counts():
    text = "a b c d e x a b c d e\n#1 é|\nsame line\n\nsame line".encode()
    assert quality.describe(text)[:5] == (17, 31, 2, 1, 10)
    assert quality.describe(None) == (0,) * 8


def test_quality_rejects_junk_and_keeps_clean_texts(spark, odd_docs, no_docs):
    rng = random.Random(5)
    clean = [random_text(rng, rng.randrange(30, 200), 5000) + "." for _ in range(300)]
    junk = [" ".join(w + "$%#" for w in random_text(rng, 60, 5000).split()) for _ in range(20)]
    judged = {r.doc_id: r.kept for r in quality.judge(frame(spark, clean + junk + ["too short", "again and " * 50])).collect()}
    assert all(judged[i] for i in range(300)) and not any(judged[i] for i in range(300, 322))
    assert quality.judge(odd_docs).count() == odd_docs.count() and quality.judge(no_docs).count() == 0
    assert quality.passing(odd_docs).columns == odd_docs.columns


def test_small_groups_are_judged_by_the_documents_of_large_ones(spark):
    rng = random.Random(6)
    clean = [random_text(rng, rng.randrange(30, 200), 5000) + "." for _ in range(302)]
    junk = " ".join(w + "$%#" for w in random_text(rng, 60, 5000).split())
    place = {300: ("en", "small"), 301: ("rare", "small"), 302: ("en", "small"), 303: ("rare", "small")}
    rows = [(i, t, *place.get(i, ("en", "large"))) for i, t in enumerate([*clean, junk, junk])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge(docs).collect() if not r.kept} == {302, 303}


def test_packing_loses_nothing(odd_docs, no_docs):
    ranks = token_ranks()
    pieces = {}
    for m in packing.pack(odd_docs, ranks, length=64, height=4, pool_tokens=5000).collect():
        ids, places, ends = np.frombuffer(m.ids, "<i4"), np.frombuffer(m.positions, "<u2"), m.segment_ends
        assert len(ids) == len(places) == m.n_rows * 64 == ends[-1]
        for a, b, doc, offset in zip(ends, ends[1:], m.doc_ids, m.doc_offsets):
            assert a // 64 == (b - 1) // 64 and places[a:b].tolist() == list(range(b - a))
            if offset >= 0:
                pieces.setdefault(doc, []).append((offset, ids[a:b].tolist()))
    coder = packing.encoding(ranks)
    text = {r.doc_id: r.text for r in odd_docs.collect()}
    for doc in (2, 3, 5, 6, 7):
        ids = [i for _, part in sorted(pieces[doc]) for i in part]
        assert ids[-1] == coder.n_vocab and coder.decode(ids[:-1]) == (text[doc] or "")
    assert packing.pack(no_docs, ranks).count() == 0


def test_best_fit_decreasing_matches_a_plain_search():
    rng = random.Random(6)
    lengths = [rng.randrange(1, 33) for _ in range(300)]
    free = []
    for n in sorted(lengths, reverse=True):
        room = [i for i, f in enumerate(free) if f >= n]
        best = min(room, key=lambda i: free[i]) if room else len(free)
        if not room:
            free.append(32)
        free[best] -= n
    rows = packing.best_fit_decreasing(lengths, 32)
    assert sorted(32 - sum(lengths[i] for i in r) for r in rows) == sorted(free)
    assert sorted(i for r in rows for i in r) == list(range(300))


def _plain_distances(x, chars):
    """Squared distances by concentration steps in NumPy, from the same starts."""
    floors, size = np.array(quality.FLOORS), x.shape[1]
    spread = (np.quantile(x, 0.75, axis=0, method="inverted_cdf") - np.quantile(x, 0.25, axis=0, method="inverted_cdf")) / 1.35
    far = lambda centre, precision: np.einsum("ni,ij,nj->n", x - centre, precision, x - centre)
    ends = []
    for guess in (np.ones(size), floors, np.hypot(spread, floors)):
        centre, precision, before = np.quantile(x, 0.5, axis=0, method="inverted_cdf"), np.diag(guess**-2.0), np.inf
        for _ in range(50):
            d = far(centre, precision)
            core = x[d <= np.quantile(d, 0.75, method="inverted_cdf")]
            centre, cov = core.mean(axis=0), np.cov(core.T, bias=True) + np.diag(floors**2)
            precision, now = np.linalg.inv(cov), np.linalg.slogdet(cov)[1]
            if now >= before - 1e-9:
                break
            before = now
        ends.append((now, centre, precision))
    d = far(*min(ends, key=lambda e: e[0])[1:])
    return d / max(1.0, np.quantile(d, 0.5, method="inverted_cdf") / quality._chi_square(0.0)) * chars / (chars + quality.CHANCE)


def test_each_source_sets_its_own_limits(spark):
    rng = np.random.default_rng(8)
    rows = []
    for source, spread in (("even", 0.02), ("varied", 0.5)):
        for _ in range(300):
            marks = int(60 * np.exp(spread * rng.normal()))
            rows.append((len(rows), "en", source, int(rng.integers(380, 420)), 2000, 3, 0, 0, 20, marks, int(rng.integers(38, 43))))
        rows.append((len(rows), "en", source, 400, 2000, 3, 0, 0, 20, 150, 40))  # the same document in both
    counts = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    judged = {r.doc_id: r for r in quality.outliers(counts, settled=1e-9).collect()}
    assert judged[300].outlier and not judged[601].outlier
    for start in (0, 301):
        part = np.array([r[3:] for r in rows[start : start + 301]], float)
        column = dict(zip(quality.COUNTS, part.T))
        x = np.array([np.log1p(100 * column[a] / (column[b] + quality.DAMPING)) for a, b, _ in quality.RATIOS] + [np.log(part[:, 1] / part[:, 0])]).T
        assert [judged[start + i].distance for i in range(301)] == pytest.approx(_plain_distances(x, part[:, 1]), rel=1e-6)


def test_leaks_with_replaced_words(spark, odd_docs, no_docs):
    rng = random.Random(7)
    item = random_text(rng, 15, 10**6).split()
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "short one"), (7, None)], "item_id bigint, text string")
    texts = []
    for _ in range(30):
        changed = [w if i not in picked else "other" for picked in [rng.sample(range(15), 2)] for i, w in enumerate(item)]
        texts.append(" ".join([random_text(rng, 20), *changed, random_text(rng, 20)]))
    half = " ".join([*item[:6], random_text(rng, 40)])
    leaks = decontamination.leaks(frame(spark, [*texts, half, random_text(rng, 500)]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(i, 9) for i in range(30)}
    kept = decontamination.without_leaks(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert decontamination.leaks(no_docs, benchmark).count() == 0


def test_leaks_wherever_a_fifth_of_the_words_is_replaced(spark):
    rng = random.Random(12)
    items = {n: random_text(rng, n, 10**6).split() for n in (15, 20, 25, 40)}
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in items.items()], "item_id bigint, text string")
    texts, want = [], {}
    for n, item in items.items():
        for length, replaced in ((13, 2), (15, 3), (20, 4), (25, 5), (13, 3)):
            for _ in range(25 if length <= n else 0):
                at, picked = rng.randrange(n - length + 1), rng.sample(range(length), replaced)
                part = ["other" if i in picked else w for i, w in enumerate(item[at : at + length])]
                if replaced / length <= 0.2:
                    want[len(texts)] = n
                texts.append(" ".join([random_text(rng, 20), *part, random_text(rng, 20)]))
    found = decontamination.leaks(frame(spark, texts), benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == want
    whole = frame(spark, [" ".join(items[40]), " ".join(["a", "b", *items[40][9:]])])
    assert [(r.position, r.agreeing) for r in decontamination.leaks(whole, benchmark).sort("doc_id").collect()] == [(0, 1), (2, 1)]


def test_short_items_are_found_as_a_whole(spark):
    items = ["alpha beta gamma", "one two three four five six", "alpha", "red green blue black white grey brown"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = ["so alpha Beta gamma said", "alpha gamma beta", "x one two three four five six", "one two three four six", "red green blue black white grey brown"]
    found = decontamination.leaks(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.position) for r in found) == [(0, 0, 1), (2, 1, 1), (4, 3, 0)]


def test_mix_hands_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("x", "p", 10.0), ("x", "q", 1000.0), ("y", "p", 20.0), ("y", "q", 30.0), ("z", "p", 900.0)],
        "top string, sub string, capacity double",
    )
    rows = mixing.budgets(leaves, ["top", "sub"], {("z",): 2.0}, 400.0).collect()
    # y lacks 50 of its 100; x and z share them as 1 to 2. Within x, q takes what p lacks.
    want = {"xp": 10, "xq": 350 / 3 - 10, "yp": 20, "yq": 30, "zp": 700 / 3}
    assert {r.top + r.sub: r.budget for r in rows} == pytest.approx(want)


def test_mix_takes_budgets_in_epochs(spark, odd_docs, no_docs):
    rng = random.Random(8)
    docs = frame(spark, [random_text(rng, 10) for _ in range(400)]).withColumn("source", F.when(F.col("doc_id") < 300, "big").otherwise("small"))
    taken = mixing.mix(docs, LEVELS, {("en", "small"): 3.0}).collect()
    words = Counter()
    for r in taken:
        words[r.origin] += r.n_tokens * r.times
    assert words == {"big": 1000, "small": 3000} and len({r.times for r in taken if r.origin == "small"}) == 1
    whole = mixing.mixed_documents(docs, LEVELS, {("en", "small"): 3.0})
    assert whole.count() == 400 and whole.columns == docs.columns
    assert mixing.mixed_documents(odd_docs, LEVELS, {}).columns == odd_docs.columns
    assert mixing.mix(no_docs, LEVELS, {}).count() == 0


def test_mix_ends_within_a_document_where_the_budget_does(spark):
    rng = random.Random(4)
    texts = [random_text(rng, rng.choice([1, 30, 3000])).replace(" ", " \n", 3) for _ in range(120)]
    docs = frame(spark, texts).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    weights, total = {("en", "s0"): 2.0}, 20_003
    taken = mixing.mix(docs, LEVELS, weights, total).collect()
    assert all(0 <= r.part < r.n_tokens for r in taken) and sum(r.part > 0 for r in taken) <= 3
    for leaf, share in (("s0", 0.5), ("s1", 0.25), ("s2", 0.25)):
        assert 0 <= total * share - sum(r.n_tokens * r.times + r.part for r in taken if r.origin == leaf) < 1
    copies = mixing.mixed_documents(docs, LEVELS, weights, total).collect()
    want = Counter({(r.doc_id, texts[r.doc_id]): r.times for r in taken}) + Counter((r.doc_id, r.part) for r in taken if r.part)
    got = Counter((r.doc_id, r.text if r.text == texts[r.doc_id] else len(r.text.split())) for r in copies)
    assert got == want and all(texts[r.doc_id].startswith(r.text) for r in copies)


def test_toxicity_learns_from_document_labels(spark, odd_docs, no_docs):
    rng = random.Random(9)
    texts = []
    for i in range(600):
        lines = [random_text(rng, 8, 3000) + "." for _ in range(6)]
        if i % 4 == 0:
            lines[rng.randrange(6)] = f"{random_text(rng, 4, 3000)} Nastyword{rng.choice(['', 's', 'ish'])} {random_text(rng, 3)}."  # made up for the test
        texts.append("\n".join(lines))
    docs = frame(spark, texts)
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(600)), (3, None)], "doc_id bigint, toxic int")
    weights = toxicity.train(docs, labels, F.col("doc_id") < 400)
    rows = toxicity.score(docs, weights).filter("doc_id >= 400").collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in rows) >= 195
    assert all("Nastyword" in s for r in rows if r.doc_id % 4 == 0 for s in r.sentences)
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd_docs, weights).collect())
    assert toxicity.score(no_docs, toxicity.train(no_docs, labels, F.lit(True))).count() == 0


def test_long_clean_texts_are_not_toxic_for_their_length():
    """Weak signs in many sentences don't add up; one clear sentence is still found."""
    scorer = toxicity.SentenceScorer({b"": -6.0, b"^faint$": 1.5, b"^nastyword$": 9.0})  # made up for the test
    clean = ["some plain words here.", "a faint sign."] * 1000
    score, _ = scorer.document("\n".join(clean).encode())
    assert 0 < score < 0.3 and scorer.document(b"plain words")[0] == scorer.document(None)[0] == 0
    clean[700] = "that nastyword again."
    score, each = scorer.document("\n".join(clean).encode())
    assert score > 0.9 and int(np.argmax(each)) == 700


def test_word_pieces_match_a_plain_longest_match(odd_docs, no_docs):
    rng = random.Random(10)

    def plain(word, pieces):
        word, i, n = "▁" + word, 0, 0
        while i < len(word):
            j = next((j for j in range(len(word), i, -1) if word[i:j] in pieces), None)
            n, i = (n + 1, j) if j else (n + len(word[i].encode()), i + 1)
        return n

    for _ in range(200):
        pieces = {"".join(rng.choices("▁abé", k=rng.randrange(1, 5))) for _ in range(12)}
        counter = wordpiece.PieceCounter(pieces)
        for _ in range(40):
            word = "".join(rng.choices("abéd漢", k=rng.randrange(10)))
            assert counter.word(word) == plain(word, pieces), (word, pieces)
    pieces = wordpiece.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in wordpiece.token_counts(odd_docs, pieces).collect()}
    assert (rows[2].n_words, rows[2].n_tokens, rows[5].n_words) == (0, 0, 0) and rows[6].n_words > 15000
    assert wordpiece.token_counts(no_docs, pieces).count() == 0
