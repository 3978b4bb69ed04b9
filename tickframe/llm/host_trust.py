"""Allow or block URLs: by rules for hosts and paths, else by what the host links to and who links to it.

Trust spreads from hosts that rules allow along their links (personalised
PageRank). Distrust spreads from hosts that rules block against the links, to
those that link to them. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Addresses of other hosts: with a scheme, or without one, from ``//`` on.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'>\s]*)"""


def host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, with ASCII letters in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, CAPITALS.lower()), F.lit(""))


def path(url: str | Column) -> Column:
    """What stands between the host and the first ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """``src`` and ``dst`` for every two different hosts of which one has a page with a link to the other, once."""
    url = F.explode(F.regexp_extract_all("html", F.lit(LINK), 1))
    links = pages.select(host("url").alias("src"), url.alias("url"))
    links = links.select("src", host(F.regexp_replace("url", "^//", "://")).alias("dst"))
    return links.filter((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != "")).distinct()


def spread(links: DataFrame, seeds: DataFrame, follow: float = 0.85, least: float = 1e-3) -> DataFrame:
    """Personalised PageRank of hosts: ``host`` and ``rank``, where a seed itself brings 1.

    ``links`` has ``src`` and ``dst``, ``seeds`` has ``host``. In every step a
    host hands the part ``follow`` of what it has just got on to the hosts it
    links to, in equal shares. Ends when no more than ``least`` is under way for
    every seed, also where links form cycles: each step leaves ``follow`` of it
    at most, so with these defaults there are never more than 43.
    """
    ways = links.groupBy("src").agg(F.count("*").alias("ways"))
    links = store(links.join(ways, "src"), "host-links")
    under_way = store(seeds.select("host").distinct().withColumn("rank", F.lit(1.0)), "ranks")
    ranks, brought = [under_way], under_way.count()
    while (under_way.agg(F.sum("rank")).first()[0] or 0.0) > least * brought:
        given = links.join(under_way, links["src"] == under_way["host"])
        handed = given.groupBy("dst").agg(F.sum(follow * F.col("rank") / F.col("ways")).alias("rank"))
        under_way = store(handed.select(F.col("dst").alias("host"), "rank"), "ranks")
        ranks.append(under_way)
    total = ranks[0]
    for rank in ranks[1:]:
        total = total.unionByName(rank)
    return total.groupBy("host").agg(F.sum("rank").alias("rank"))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) and the ``rule`` and ``ruling`` of the longest rule that fits; else null.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the page's path starts with the rule's. Of equally long rules
    one that blocks wins.
    """
    parts = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = pages.select("host").distinct().select("host", F.explode(ends).alias("end"))
    text = F.concat(rules["host"], rules["path"])
    rule = F.struct(
        F.length(text).alias("length"), (F.col("verdict") == "block").alias("blocks"), "path", text.alias("rule"), "verdict"
    )
    named = hosts.join(rules.select(F.col("host").alias("end"), rule.alias("option")), "end")
    options = broadcast_if_small(store(named.groupBy("host").agg(F.collect_set("option").alias("options")), "host-rules"))
    best = F.array_max(F.filter("options", lambda o: F.startswith(F.col("path"), o["path"])))
    judged = pages.join(options, "host", "left").withColumn("best", best)
    return judged.select(*pages.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruling"))


def judge(pages: DataFrame, rules: DataFrame, threshold: float = 0.1) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust`` for every page.

    Where no rule fits, a page is blocked if its host's distrust is above both
    ``threshold`` and its trust. A host is a seed if rules allow, or block, over
    half of its pages. A null URL has an empty host and path and is allowed.
    """
    placed = pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
    ruled = store(apply_rules(placed, rules), "ruled-pages")
    part = lambda ruling: F.avg(F.when(F.col("ruling") == ruling, 1.0).otherwise(0.0))
    hosts = store(ruled.groupBy("host").agg(part("allow").alias("allowed"), part("block").alias("blocked")), "hosts")
    links = store(host_links(pages), "links")
    trust = spread(links, hosts.filter("allowed > 0.5"))
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    distrust = spread(back, hosts.filter("blocked > 0.5"))
    known = (
        hosts.select("host")
        .join(trust.withColumnRenamed("rank", "trust"), "host", "left")
        .join(distrust.withColumnRenamed("rank", "distrust"), "host", "left")
        .na.fill(0.0, ["trust", "distrust"])
    )
    bad = (F.col("distrust") > threshold) & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("ruling", F.when(bad, "block").otherwise("allow"))
    judged = ruled.join(broadcast_if_small(store(known, "host-trust")), "host")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
