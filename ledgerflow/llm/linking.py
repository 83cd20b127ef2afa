"""Turns signature buckets into classes of similar items, comparing far fewer pairs than a bucket holds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.components import link_components
from ledgerflow.functions.prefilter import with_probable_partner
from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.session import shared_folder

#: Members of a bucket up to which all its open pairs are compared, and members of a larger group that one task pairs with as many others.
SMALL, BLOCK = 9, 1000


def nodes_in_common(keys: DataFrame) -> DataFrame:
    """``(key, node)`` of all keys that several nodes have, each row once.

    Of keys with the very same nodes only one stays: it brings the same pairs together.
    ``keys`` is read twice, since reading it again costs less than keeping it.
    """
    often = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("key").checkpoint()
    near = with_probable_partner(keys, often, "key").distinct().checkpoint()
    nodes = [F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("all")]
    one = near.groupBy("key").agg(*nodes).where("n > 1").groupBy("low", "high", "n", "all").agg(F.min("key").alias("key")).select("key", "n").checkpoint()
    return join_heavy_keys(near, one, "key", "n", near.count()).select("key", "node").checkpoint()


def _pairs_of_small(held: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs of different classes in buckets of up to ``SMALL`` members."""
    by = Window.partitionBy("key").orderBy("node")
    others = F.array(*[F.lead(F.struct("node", "component"), k).over(by) for k in range(1, SMALL)])
    pairs = held.where(F.col("size") <= SMALL).withColumn("others", others).select("node", "component", F.explode("others").alias("o"))
    return pairs.where("o.component != component").select(F.col("node").alias("a"), F.col("o.node").alias("b"))


def _pairs_by_rare_parts(nodes: DataFrame, parts: DataFrame, least: float) -> DataFrame:
    """``(a, b)``: pairs of different classes that may have a Jaccard similarity of ``least``, none left out.

    Two such sets of parts always share one of the rarest ``1 - least`` of
    either's parts, or the next one. What many nodes have in common is not rare,
    so a common passage alone brings few of them together.
    """
    each = parts.select("node", F.size("parts").alias("size"), F.explode("parts").alias("part")).withColumn("part", F.xxhash64("part")).checkpoint()
    often = each.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("often", F.col("n"))
    known = join_heavy_keys(each, often, "part", "n", each.count())
    known = known.groupBy("node", "size").agg(F.array_sort(F.collect_list(F.struct("often", "part"))).alias("known"))
    # Parts that no other node has are the rarest of all.
    wanted = F.floor(F.col("size") * (1 - least) + 1e-6) + 1 - (F.col("size") - F.size("known"))
    rare = known.withColumn("wanted", wanted.cast("int")).where("wanted > 0").select("node", "size", F.size("known").alias("left"), F.posexplode(F.slice("known", F.lit(1), F.col("wanted"))).alias("place", "k"))
    rare = rare.select("node", "size", (F.col("left") - F.col("place")).alias("left"), F.col("k.part").alias("part")).join(nodes, "node").checkpoint()
    groups = rare.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).where("low != high")
    groups = groups.select("part", "n", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    met = join_heavy_keys(rare, groups, "part", "n", rare.count()).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).checkpoint()
    a = met.select("part", F.col("own").alias("x"), F.col("other").alias("y"), F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("left").alias("left_a"), F.col("component").alias("class_a"))
    b = met.select("part", F.col("other").alias("x"), F.col("own").alias("y"), F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("left").alias("left_b"), F.col("component").alias("class_b"))
    # From the rarest part that two nodes share on, both must have as many parts left as they need to share.
    near = F.least("left_a", "left_b") * (1 + least) >= (F.col("size_a") + F.col("size_b")) * least - 1e-6
    return a.join(b, ["part", "x", "y"]).where(F.expr("a < b and class_a != class_b") & near).select("a", "b")


def similar_classes(members: DataFrame, similar: Callable[[DataFrame], DataFrame], parts: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """``(node, component)`` of all nodes that are linked to another one.

    ``members`` holds ``(key, node)``: nodes with a common key may be similar.
    ``similar`` keeps the pairs ``(a, b)`` that are. ``parts`` adds to a table of
    nodes the array ``parts`` of distinct values, in which similar nodes have a
    Jaccard similarity of at least ``least``.

    First every member is compared with its bucket's smallest. Buckets that
    then still hold more than one class have open pairs: small ones compare them
    all, and members of larger ones meet all others that share one of their
    rarest parts. No similar pair of a bucket stays unlinked.
    """
    shared_folder(members.sparkSession)
    members = members.distinct().checkpoint()
    sizes = members.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).withColumn("size", F.col("n")).where("n > 1")
    shared = join_heavy_keys(members, sizes, "key", "n", members.count()).checkpoint()
    found = similar(shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()).checkpoint()
    classes = link_components(found, "a", "b").checkpoint()
    now = shared.join(classes, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("component")).checkpoint()
    unsettled = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).where("low != high")
    held = join_heavy_keys(now, unsettled, "key", "n", shared.count()).select("key", "node", "size", "component").checkpoint()
    pairs = _pairs_of_small(held)
    crowded = held.where(F.col("size") > SMALL).select("node", "component").distinct().checkpoint()
    if not crowded.isEmpty():
        pairs = pairs.unionByName(_pairs_by_rare_parts(crowded, parts(crowded.select("node")), least))
    found = similar(pairs.distinct()).checkpoint()
    if found.isEmpty():
        return classes
    known = classes.select(F.col("component").alias("a"), F.col("node").alias("b"))  # one link for each node is enough
    return link_components(known.unionByName(found), "a", "b")
