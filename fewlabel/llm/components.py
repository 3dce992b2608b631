"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) from links ``a``, ``b`` of long ids.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which connect every node to the least one around it, until nothing changes.
    Each round is stored. Only nodes with a link to another node are returned.
    """
    edges = stored(_down(links).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Every larger neighbour moves to the least node around.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _down(large).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        # Every smaller neighbour, and the node itself, does so too.
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_down(small.unionByName(least.select("a", F.col("least").alias("b")))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def merged_components(known: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``known`` after further ``links``, whose nodes may be new.

    Only links between components are searched, which are far fewer than those inside.
    """
    for end in ("a", "b"):
        at = known.select(F.col("node").alias(end), F.col("component").alias("_at"))
        links = links.join(at, end, "left").withColumn(end, F.coalesce("_at", end)).drop("_at")
    upper = connected_components(links)
    moved = upper.select(F.col("node").alias("component"), F.col("component").alias("_to"))
    old = known.join(moved, "component", "left").select("node", F.coalesce("_to", "component").alias("component"))
    return old.unionByName(upper.join(known.select("node"), "node", "left_anti"))


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the links, equal only if they are the same."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
