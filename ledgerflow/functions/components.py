"""Connected components of records, in a number of rounds that grows with the logarithm of the longest chain.

Each round turns links into stars, first around the smallest neighbour of each
node among larger ones, then among smaller ones. Neighbourhoods are only ever
reduced to their minimum, so a node that a third of all records link to is
neither collected nor handled by one task, and no pairs are produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.session import shared_folder


def _with_smallest(links: DataFrame, total: int) -> DataFrame:
    """Adds to ``(u, v)`` the smallest of u and all its v, as ``m``."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    return join_heavy_keys(links, smallest.withColumn("m", F.least("u", "m")), "u", "n", total)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node in links ``(a, b)``: the smallest node that links lead to.

    Links with a null end are ignored; a node linked only to itself is its own component.
    """
    shared_folder(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    stars = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before, now = None, _state(stars)
    while now != before:
        both = stars.union(stars.select("v", "u").where("u != v")).checkpoint()
        large = _with_smallest(both, 2 * now[0]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(stars.where("u = v")).distinct().checkpoint()
        small = _with_smallest(large, now[0])
        stars = small.select("u", F.col("m").alias("v")).union(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
        stars = stars.distinct().checkpoint()
        before, now = now, _state(stars)
    return stars.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def shared_value_components(records: DataFrame, node: str, value: str) -> DataFrame:
    """``(node, component)``: component is the smallest node reachable through shared values.

    ``records`` holds ``(node, value)`` pairs; nodes without a value are not
    included (callers add singletons). Every node links to the smallest one
    with the same value.
    """
    shared_folder(records.sparkSession)
    pairs = records.select(F.col(node).alias("n"), F.col(value).alias("v")).where("n is not null and v is not null").distinct().checkpoint()
    first = pairs.groupBy("v").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("often"))
    links = join_heavy_keys(pairs, first, "v", "often", pairs.count())
    return link_components(links, "n", "first").withColumnRenamed("node", node)
