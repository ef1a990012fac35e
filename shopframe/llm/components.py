"""Connected components of a link table, by alternating stars.

Each round points every node's larger neighbours, and then its smaller ones,
at the smallest node it can see.  The graph shrinks to one star per component
in a number of rounds that grows with the logarithm of the longest chain.
All steps are joins and grouped minima over the links, which are written
after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.corpus import Workspace


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _point_at_least(sides: DataFrame) -> DataFrame:
    """Rows (a, b, least): b a neighbour of a, least the smallest of a and its neighbours."""
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return sides.join(least, "a")


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(id, component_id) for every node of ``links`` (columns a, b of one ordered type).

    ``component_id`` is the smallest node of the component.  Links of a node
    to itself are dropped; an empty table gives an empty result.
    """
    links = work.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct())
    before = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if size == before or size[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")) \
                .union(links.select("b", "b").distinct())
        before = size
        large = _point_at_least(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _point_at_least(large.distinct())
        links = work.keep(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .union(small.select("a", "least")).where("a <> b").distinct())
