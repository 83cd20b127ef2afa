"""Stored pages: they join to the whole sorted extract, and one is read without the others."""

import random

from pyspark.sql import functions as F

from ledgerflow.functions.tables import clamp_page
from ledgerflow.sources import page_store as P


def test_pages_join_to_the_sorted_extract(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "a", "a", "a", "b", "é"]), rng.choice([None, 1, 2, 3])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, name string, n int").repartition(5)
    order = [F.col("n").desc(), F.col("name"), F.col("id")]
    root = str(tmp_path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # several files, though there are few rows
    P.store_pages(spark, root, "v1", {"own": (df, order), "none": (df.limit(0), order)}, 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    want = sorted(rows, key=lambda r: (-(r[2] or 0), r[1] is not None, (r[1] or "").encode(), r[0]))
    got = sorted(P.all_pages(spark, root, "v1", "own").collect(), key=lambda r: r.position)
    assert [tuple(r)[:3] for r in got] == want
    assert [r.position for r in got] == list(range(1, 3001)) and all(r.page == (r.position + 99) // 100 for r in got)

    deep = P.fetch_page(spark, root, "v1", "own", clamp_page(29, 100))
    assert [tuple(r)[:3] for r in deep.collect()] == want[2800:2900]
    assert len(deep.inputFiles()) <= 2 < len(P.all_pages(spark, root, "v1", "own").inputFiles())
    assert P.fetch_page(spark, root, "v1", "own", clamp_page(31, 100)).count() == 0
    assert P.fetch_page(spark, root, "v1", "own", clamp_page(10**9, 100)).count() == 0
    assert P.fetch_page(spark, root, "v1", "none", clamp_page(1, 100)).count() == 0


def test_later_version_leaves_earlier_pages(spark, tmp_path):
    root, order = str(tmp_path), [F.col("id")]
    P.store_pages(spark, root, "v1", {"own": (spark.range(30), order)}, 10)
    P.store_pages(spark, root, "v2", {"own": (spark.range(100, 125), order)}, 10)
    ids = lambda version, page: [r.id for r in P.fetch_page(spark, root, version, "own", clamp_page(page, 10)).collect()]
    assert ids("v1", 3) == list(range(20, 30)) and ids("v2", 3) == list(range(120, 125))
