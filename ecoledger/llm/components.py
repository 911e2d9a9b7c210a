"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node with a link.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the graph's size. Every
    round is stored, and minima are combined before the shuffle, so a node
    with a large share of all links does not burden one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")),
                     "lowest")
        larger = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .distinct(), "links")
        low = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
