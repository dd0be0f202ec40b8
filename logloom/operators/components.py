"""Connected components of a link table, for chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.runtime import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    links: two columns of one orderable type.  Rows with a null end and links
    of a node to itself say nothing and are left out, so only nodes with a
    link to another node appear.

    Alternates large-star steps (each node sends its larger neighbours to its
    smallest one) with small-star steps (it does so with the smaller ones)
    until every node points straight at its component's smallest node.  The
    number of rounds grows with the logarithm of the longest chain.  Each
    step is a grouped minimum, which Spark combines before the shuffle, and a
    join that adaptive execution splits where one node has very many links."""
    a, b = links.columns
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = stored(links, "links")
    before = _signature(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal for equal link sets."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
