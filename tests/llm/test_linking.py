"""Classes of similar items in crowded buckets."""

from pyspark.sql import functions as F

from ledgerflow.llm.linking import nodes_in_common, similar_classes


def test_one_linked_pair_in_a_crowded_bucket(spark):
    """3,000 items share a key and half of their parts; only two of them are similar."""
    sets = {i: [*range(20), *range(1000 * i + 1000, 1000 * i + 1020)] for i in range(3000)}
    sets[2500] = sets[1200][:-1] + [-1]
    table = spark.createDataFrame(list(sets.items()), "node long, parts array<long>").checkpoint()
    left, right = (table.select(F.col("node").alias(x), F.col("parts").alias(f"parts_{x}")) for x in "ab")
    compared = []

    def similar(pairs):
        compared.append(pairs.count())
        shared = F.size(F.array_intersect("parts_a", "parts_b"))
        return pairs.join(left, "a").join(right, "b").where(shared >= 0.8 * F.size(F.array_union("parts_a", "parts_b"))).select("a", "b")

    found = similar_classes(table.select(F.lit(1).alias("key"), "node"), similar, lambda nodes: table.join(nodes, "node"), 0.8)
    assert {tuple(r) for r in found.collect()} == {(1200, 1200), (2500, 1200)}
    assert sum(compared) < 10 * len(sets)


def test_keys_with_the_same_nodes_count_once(spark):
    keys = [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12), (4, 13), (5, 10), (5, 10)]
    found = nodes_in_common(spark.createDataFrame(keys, "key long, node long"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 10), (1, 11), (3, 10), (3, 12)]
