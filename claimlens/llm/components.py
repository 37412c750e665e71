"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.runtime import cut_lineage


def _linked_to_least(links: DataFrame) -> DataFrame:
    """For each node its neighbours and, as ``least``, the smallest of them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``links`` has two columns of one orderable type, whatever their names; the result has ``node`` and
    ``root``.  Links to itself, repeated links and links with a null are allowed and change nothing; a
    node that has no other link is not returned.

    Neighbourhoods are turned into stars around their smallest node, by larger and by smaller
    neighbours in turn, until every component is one star.  No neighbourhood is gathered anywhere: each
    step is a minimum and a join, and the rounds grow with the logarithm of a component's diameter.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        larger = _linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _linked_to_least(larger)
        stars = smaller.select("b", "least").where("b <> least").toDF("a", "b").union(smaller.select("a", "least"))
        links = cut_lineage(stars.distinct())
