"""Connected components of a graph by alternating star joins.

Every round points each node at its smallest neighbour, first among larger nodes and
then among smaller ones, until all nodes of a component point at its smallest node. Both
steps are aggregates and joins, so a node with very many neighbours is pre-aggregated
and its rows can be split. Rounds are written out, and only one sum of hashes per round
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.sources.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the pairs ``a``, ``b``."""
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars, before = staged(stars, "links"), None
    while before != (state := _state(stars)):
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = staged(smaller.unionByName(smallest.withColumnRenamed("low", "b")).distinct(), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
