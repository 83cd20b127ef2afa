"""Finds lines that nearly repeat another line of the corpus, with DataFrame functions only.

A line's shingles are all its runs of five characters, so every character counts.
MinHash signatures are taken from its runs of five bytes, which are faster to cut
and at least as alike, and combined into bands; lines that agree on a band are
compared by the exact Jaccard similarity of their shingles, and of every class
of linked lines only the first stays.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.prefilter import with_probable_partner
from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.llm.linking import nodes_in_common, similar_classes
from ledgerflow.session import shared_folder

#: Characters of a shingle, similarity that makes lines repeats, and characters besides white space that a line needs to be compared at all.
SHINGLE, SIMILARITY, LEAST_CHARACTERS = 5, 0.8, 10
#: Minima of a signature lie in a grid. A band takes one of each column, going down by its slope, so that two bands share one at most.
#: Lines with the similarity asked for agree on some band with a probability of 0.993.
GRID_ROWS, BAND_ROWS, SLOPES = 8, 5, (0, 1)
#: Equal minima that a pair needs before its texts are compared. At the similarity asked for 32 of the 40 are expected, and fewer than 18 have a probability below one in a million.
LEAST_EQUAL = 18

_LINES = "\n"
_MASK = (1 << 31) - 1


def _shingles(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{SHINGLE}}}))."), F.lit(1))


def _lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, n, node, line)`` of all lines long enough; equal lines (but for case and outer spaces) are one node."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", _LINES)).alias("n", "line"))
    lines = lines.where(F.col("line").rlike(rf"(?:\S\s*){{{LEAST_CHARACTERS}}}"))
    return lines.select("doc_id", "n", F.lower(F.trim("line")).alias("line")).select("doc_id", "n", F.xxhash64("line").alias("node"), "line")


def _signatures(lines: DataFrame) -> DataFrame:
    """``(node, minima)`` of each distinct line."""
    texts = lines.select("node", "line").dropDuplicates(["node"]).select("node", F.encode("line", "UTF-8").alias("bytes"))
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("bytes") - SHINGLE + 1, F.lit(1)))
    runs = texts.select("node", "bytes", F.explode(starts).alias("start")).select("node", F.hash(F.substring("bytes", F.col("start"), SHINGLE)).alias("run"))
    runs = runs.select("node", F.col("run").cast("long").bitwiseAND(_MASK).alias("run"))
    # Multiplied by different odd numbers, the same hashes come in different orders.
    rng = random.Random(0)
    minima = [F.min((F.col("run") * rng.randrange(1, _MASK, 2)).bitwiseAND(_MASK)).cast("int") for _ in range(GRID_ROWS * BAND_ROWS)]
    return runs.groupBy("node").agg(F.array(*minima).alias("minima"))


def _band_keys(minima: Column) -> Column:
    """One key per band of a signature."""
    bands = [[(top + slope * r) % GRID_ROWS * BAND_ROWS + r for r in range(BAND_ROWS)] for slope in SLOPES for top in range(GRID_ROWS)]
    keys = [F.xxhash64(F.lit(b), *[minima[i] for i in band]) for b, band in enumerate(bands)]
    return F.array(*keys)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, lines)``: the numbers (from 0) of lines that repeat an earlier one, for documents that have any.

    A line repeats another if their shingles' Jaccard similarity is at least
    0.8, directly or over other lines; the first by ``doc_id`` and place stays.
    Lines of fewer than ten characters besides white space never count. ``doc_id`` must be unique.
    """
    shared_folder(documents.sparkSession)
    lines = _lines(documents)
    signatures = _signatures(lines).checkpoint()
    distinct = signatures.count()
    members = nodes_in_common(signatures.select("node", F.explode(_band_keys(F.col("minima"))).alias("key")))
    wanted = members.select("node").distinct().checkpoint()
    texts = with_probable_partner(lines.select("node", "line"), wanted, "node").dropDuplicates(["node"]).join(wanted, "node")
    texts = texts.withColumn("size", F.size(F.array_distinct(_shingles(F.col("line"))))).checkpoint()

    # Seven bits of each minimum tell nearly as much and move with far fewer bytes; equal minima stay equal.
    short = F.transform("minima", lambda m: m.bitwiseAND(127).cast("tinyint"))
    signatures = signatures.join(wanted, "node").select("node", short.alias("minima")).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(signatures.select(F.col("node").alias(x), F.col("minima").alias(f"minima_{x}")), x)
        equal = F.filter(F.zip_with("minima_a", "minima_b", lambda a, b: a == b), lambda same: same)
        pairs = pairs.where(F.size(equal) >= LEAST_EQUAL).select("a", "b")
        a, b = (texts.select(F.col("node").alias(x), F.col("line").alias(f"line_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
        both = pairs.join(a, "a").join(b, "b").where(F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b") - 1e-6)
        shared = F.size(F.array_intersect(_shingles(F.col("line_a")), _shingles(F.col("line_b"))))
        return both.where(shared * (1 + SIMILARITY) >= SIMILARITY * (F.col("size_a") + F.col("size_b")) - 1e-6).select("a", "b")

    def parts(nodes: DataFrame) -> DataFrame:
        return texts.join(nodes, "node").select("node", F.array_distinct(_shingles(F.col("line"))).alias("parts"))

    classes = similar_classes(members, similar, parts, SIMILARITY)
    places = lines.select("doc_id", "n", "node").checkpoint()
    firsts = places.groupBy("node").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count(F.lit(1)).alias("often"))
    firsts = firsts.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"), F.sum("often").alias("lines"), F.count(F.lit(1)).alias("nodes")).where("lines > 1")
    again = join_heavy_keys(firsts.select("node", "often", "component"), kept, "component", "nodes", distinct).checkpoint()
    found = join_heavy_keys(places, again.select("node", "often", "kept"), "node", "often", places.count())
    return found.where("struct(doc_id, n) != kept").groupBy("doc_id").agg(F.array_sort(F.collect_list("n")).alias("lines"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents with all their columns, without the repeated lines of their texts.

    A null text stays null; a text of which every line goes becomes empty.
    """
    found = repeated_lines(documents).select("doc_id", F.col("lines").alias("_repeated"))
    kept = F.filter(F.split("text", _LINES), lambda line, n: ~F.array_contains("_repeated", n))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, _LINES))
    return documents.join(found, "doc_id", "left").withColumn("text", text).select(*documents.columns)


def line_counts(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_repeated, repeated)`` of every document; a null text has no lines."""
    counts = documents.select("doc_id", F.coalesce(F.size(F.split("text", _LINES)), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    joined = counts.join(repeated_lines(documents), "doc_id", "left").withColumn("repeated", F.coalesce("lines", none))
    return joined.select("doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.size("repeated").alias("n_repeated"), "repeated")
