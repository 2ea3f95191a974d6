"""Connected components of a graph given by its links, by alternating star operations.

A large-star step links every larger neighbour of a node to the smallest
node near it; a small-star step does so for the smaller neighbours. Repeated
until nothing changes, every node points to the smallest of its component.
The number of passes grows with the logarithm of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star(links: DataFrame) -> DataFrame:
    """Links (node, near) rewired to the smallest neighbour of ``node``, itself included."""
    lowest = links.groupBy("node").agg(F.min("near").alias("low"))
    return links.join(lowest.withColumn("low", F.least("low", "node")), "node")


def large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return star(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))


def small_star(links: DataFrame) -> DataFrame:
    wired = star(links)
    others = wired.where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
    return others.union(wired.select("node", F.col("low").alias("near"))).distinct()


def fingerprint(links: DataFrame) -> tuple:
    """Changes when the set of links changes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node that has a link.

    ``links`` has two columns of the same ordered type; links of a node to
    itself, repeats and nulls don't count.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    pairs = pairs.distinct().checkpoint()
    seen = fingerprint(pairs)
    while True:
        pairs = small_star(large_star(pairs)).checkpoint()
        now = fingerprint(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("near").alias("node")).distinct()
    return pairs.select("node", F.col("near").alias("component")).union(roots.select("node", F.col("node").alias("component")))
