"""Connected components of a link table, by alternating large-star and small-star rounds.

Each round moves links towards the smallest neighbour with one aggregate and one join on the node, so
a node with very many links is combined before the shuffle and its join partition can be split. Links
are stored after each round, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widerow.sources.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns ``a``, ``b``); the component is its smallest node.

    Links may repeat, run in either direction or join a node to itself. No links give no rows.
    """
    links = links.select("a", "b")
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _fingerprint(stars)
    while state[0]:
        stars = stored(_small_star(_large_star(stars)), "links")
        last, state = state, _fingerprint(stars)
        if state == last:
            break
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component")).unionByName(loops).groupBy("node").agg(
        F.min("component").alias("component")
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. In ``links``, ``a`` is the larger end."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
