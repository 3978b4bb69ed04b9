from collections import Counter

from pyspark.sql import functions as F

from tickframe.operators.sketches import heavy_hitters
from tickframe.plans.text_queries import approx_distinct_words, approx_heavy_words, notice_lines_table


def _exact_tokens(spark, sf001):
    rows = notice_lines_table(spark, sf001).select("value").collect()
    counts = Counter()
    for r in rows:
        line = r.value[:-1] if r.value.endswith("\r") else r.value
        counts.update(line.split(" "))
    return counts


def test_heavy_words_meet_their_bounds(spark, sf001):
    exact = _exact_tokens(spark, sf001)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in approx_heavy_words(spark, sf001).collect()}
    for word, c in exact.items():
        if c >= 0.01 * n:
            assert word in got
        if c < 0.005 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.001 * n


def test_heavy_hitters_with_few_counters_still_bound_the_error(spark):
    # made-up skewed stream: one word is a third of all tokens
    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.est_count for r in heavy_hitters(df, support=0.05, k=50).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= len(words) / 51


def test_distinct_words_exact_for_small_bulletins(spark, sf001):
    rows = notice_lines_table(spark, sf001).select("doc_name", "value").collect()
    exact = {}
    for r in rows:
        line = r.value[:-1] if r.value.endswith("\r") else r.value
        exact.setdefault(r.doc_name, set()).update(line.split(" "))
    got = {r.doc_name: r.approx_distinct for r in approx_distinct_words(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for doc, words in exact.items():
        if len(words) <= 100:
            assert got[doc] == len(words)
        else:
            assert abs(got[doc] - len(words)) <= 0.05 * len(words)


def test_clusters_match_union_find(spark, sf001):
    from tickframe.operators.correlation import align_pairs, pair_correlation
    from tickframe.operators.bars import close_bars
    from tickframe.plans.trade_queries import correlation_clusters, trade_ticks

    ticks = trade_ticks(spark, sf001)
    bars = close_bars(ticks, (10_000,))
    shifted = bars.select("symbol", "width_ms", F.lit(0).alias("shift"), "bar_start",
                          F.col("bar_start").alias("shifted_start"), "close")
    links = pair_correlation(align_pairs(bars, shifted, (1000, 1800))).filter(F.abs("corr") >= 0.5)
    parent = {r.symbol: r.symbol for r in ticks.select("symbol").distinct().collect()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links.collect():
        a, b = find(r.sec1), find(r.sec2)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for s in parent:
        members.setdefault(find(s), []).append(s)
    want = {s: min(group) for group in members.values() for s in group}
    got = {r.symbol: r.cluster for r in correlation_clusters(spark, sf001).collect()}
    assert got == want
