"""Connected components of a link table, by alternating star contraction.

Each round hooks every node's neighbours to its smallest neighbour, first the
larger ones and then the smaller ones, until every component is a star around
its smallest node. Rounds grow with the logarithm of a component's size, a
node's neighbours are never gathered in one place, and each round's links are
a table in the shared work folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.store import materialize


def _hook(pairs: DataFrame) -> DataFrame:
    """(node, to) pairs, each with the node's smallest neighbour or itself as ``low``."""
    low = pairs.groupBy("node").agg(F.min("to").alias("low"))
    return pairs.join(low.select("node", F.least("node", "low").alias("low")), "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
    return _hook(both).where("to > node").select(F.col("to").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    hooked = _hook(down)
    moved = hooked.where("to != low").select(F.col("to").alias("a"), F.col("low").alias("b"))
    return moved.union(hooked.select("node", "low")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; component is the
    smallest node that it reaches. Loops and repeated links change nothing;
    links with a null end are ignored; without links the result is empty."""
    current = materialize(links.select(links[a].alias("a"), links[b].alias("b")).where("a != b").distinct())
    state = None
    while True:
        # Equal count and checksum of two rounds: all components are stars.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        current = materialize(_small_star(_large_star(current)))
    stars = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
