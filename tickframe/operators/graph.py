"""Connected components of a graph given as vertex and edge DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.storage import store


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex reachable from it.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` and is treated as
    undirected; edges with a null end are ignored. In each round every vertex
    hooks on to its first neighbour in an order by hash, takes over that
    neighbour's own hook, and the graph is contracted accordingly, until no
    edge is left. As the order is random, hooks form short chains, and the
    number of rounds grows with the logarithm of the graph's size, also for long
    chains of links. Returns ``id, component``.
    """
    hooks = []
    links = _contracted(edges.select(_ranked("src").alias("src"), _ranked("dst").alias("dst")).dropna())
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hook = both.groupBy("src").agg(F.min("dst").alias("first")).select("src", F.least("src", "first").alias("to"))
        onward = hook.select(F.col("src").alias("to"), F.col("to").alias("next"))
        hook = store(hook.join(onward, "to").select("src", F.col("next").alias("to")), "hooks")
        hooks.append(hook)
        end = hook.select(F.col("src").alias("dst"), F.col("to").alias("b"))
        moved = links.join(hook, "src").join(end, "dst")
        links = _contracted(moved.select(F.col("to").alias("src"), F.col("b").alias("dst")))
    ids = vertices.select("id").distinct()
    if not hooks:
        return ids.select("id", F.col("id").alias("component"))
    labels = hooks[0].select(F.col("src.id").alias("id"), F.col("to").alias("label"))
    for hook in hooks[1:]:
        moved = hook.select(F.col("src").alias("label"), "to")
        labels = labels.join(moved, "label", "left").select("id", F.coalesce("to", "label").alias("label"))
    labels = store(labels, "labels")
    least = labels.groupBy("label").agg(F.min("id").alias("least"))
    labels = labels.join(least, "label").select("id", "least")
    return ids.join(labels, "id", "left").select("id", F.coalesce("least", "id").alias("component"))


def _ranked(vertex: str) -> Column:
    """The vertex behind its hash, which orders vertices at random; null for null."""
    ranked = F.struct(F.xxhash64(vertex).alias("rank"), F.col(vertex).alias("id"))
    return F.when(F.col(vertex).isNotNull(), ranked)


def _contracted(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, without loops."""
    ends = edges.filter(F.col("src") != F.col("dst"))
    return store(ends.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
