"""Finds passages of benchmark items in training documents with a positional inverted index.

The index holds postings (term, document, position) of training tokens. A
window of an item is found from the rarest terms up: postings of a window's
rarest term, shifted by its place in the item, say where the item could lie;
there the postings of all other terms are intersected at their own offsets.

Items are taken in blocks of bounded size, so what a task must hold of them
never grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import ALPHANUMERIC, chunks, split_words
from ledgerflow.session import shared_folder

WINDOW = 13
#: Text of the items that are searched together.
BLOCK_BYTES = 16_000_000

_INDEX = "doc_id long, n_words long, terms array<long>, positions array<int>"


def item_terms(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item, item_id, n, place, term)``: the words of every item by position; ``n`` is its window length.

    ``item`` tells rows apart that share an ``item_id``; equal rows count once.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            w = split_words(part.column("text"), ALPHANUMERIC, lower=True)
            rows = part.take(pa.array(w.row))
            length = np.minimum(np.diff(w.first), window)[w.row]
            place = np.arange(len(w.row)) - w.first[w.row]
            yield pa.RecordBatch.from_arrays(
                [rows.column("item"), rows.column("item_id"), pa.array(length.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(w.hash.view(np.int64))],
                ["item", "item_id", "n", "place", "term"],
            )

    keyed = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    keyed = keyed.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    return keyed.mapInArrow(split, "item long, item_id string, n int, place int, term long")


def build_index(documents: DataFrame, terms: np.ndarray | None = None, run: np.ndarray | None = None) -> DataFrame:
    """Postings by document: ``(doc_id, n_words, terms, positions)``, one row per document.

    Without ``terms`` the index holds every token. With sorted ``terms`` it
    holds only these, and of them only those in an unbroken run of at least
    ``run`` such tokens (given per term): a phrase made of these terms can lie
    nowhere else.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            w = split_words(part.column("text"), ALPHANUMERIC, lower=True)
            term = w.hash.view(np.int64)
            keep = np.ones(len(term), bool)
            if terms is not None:
                slot = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
                known = terms[slot] == term if len(terms) else np.zeros(len(term), bool)
                new = np.ones(len(term), bool)
                new[1:] = (known[1:] != known[:-1]) | (w.row[1:] != w.row[:-1])
                head = np.flatnonzero(new)
                length = np.repeat(np.diff(np.append(head, len(term))), np.diff(np.append(head, len(term))))
                keep = known & (length >= run[slot]) if len(terms) else known
            cuts = pa.array(np.append(0, np.cumsum(keep))[w.first].astype(np.int32))
            place = (np.arange(len(term)) - w.first[w.row])[keep].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(w.first)), pa.ListArray.from_arrays(cuts, pa.array(term[keep])), pa.ListArray.from_arrays(cuts, pa.array(place))],
                ["doc_id", "n_words", "terms", "positions"],
            )

    return documents.select("doc_id", "text").mapInArrow(post, _INDEX)


def postings(index: DataFrame) -> DataFrame:
    """``(term, doc_id, position)`` of an index."""
    pairs = index.where(F.size("terms") > 0).select("doc_id", F.explode(F.arrays_zip("terms", "positions")).alias("p"))
    return pairs.select(F.col("p.terms").alias("term"), "doc_id", F.col("p.positions").alias("position"))


def _rarest(places: DataFrame, posts: DataFrame, window: int) -> DataFrame:
    """For each window, its rarest term: ``(item, place, term)``; none if a term has no posting."""
    often = posts.groupBy("term").agg(F.count(F.lit(1)).alias("often"))
    ranked = places.join(often, "term", "left").select("item", "n", "place", "term", F.coalesce("often", F.lit(0)).alias("often"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    best = ranked.select(
        "n", "item", F.min(F.struct("often", "place", "term")).over(ahead).alias("r"), F.count(F.lit(1)).over(ahead).alias("left")
    )
    return best.where("left >= n and r.often > 0").select("item", "r.place", "r.term").distinct()


def phrase_matches(posts: DataFrame, places: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, item_id, position)``: every document word inside an occurrence of a window of an item.

    ``places`` is a block of ``item_terms``.
    """
    rarest = _rarest(places, posts, window)
    where = posts.join(F.broadcast(rarest), "term").select("doc_id", "item", (F.col("position") - F.col("place")).alias("shift")).distinct()
    wanted = where.join(F.broadcast(places), "item").select("doc_id", "item", "item_id", "n", "shift", "place", "term", (F.col("shift") + F.col("place")).alias("position"))
    found = wanted.join(posts, ["doc_id", "position", "term"], "left_semi")
    lie = ["doc_id", "item", "shift"]
    runs = found.withColumn("run", F.col("place") - F.row_number().over(Window.partitionBy(*lie).orderBy("place")))
    whole = runs.withColumn("length", F.count(F.lit(1)).over(Window.partitionBy(*lie, "run"))).where("length >= n")
    return whole.select("doc_id", "item_id", "position")


def proximity_matches(posts: DataFrame, places: DataFrame, within: int) -> DataFrame:
    """``(doc_id, item_id, start)``: where all distinct terms of an item lie within ``within`` words, in any order.

    Needs the postings of every token of the items. Looks only around the
    postings of each item's rarest term; ``start`` is that term's position.
    """
    terms = places.select("item", "item_id", "term").distinct()
    often = posts.groupBy("term").agg(F.count(F.lit(1)).alias("often"))
    ranked = terms.join(often, "term", "left").groupBy("item", "item_id").agg(
        F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "term")).alias("r"), F.count(F.lit(1)).alias("n_terms")
    )
    anchors = posts.join(F.broadcast(ranked.select("item", "item_id", "n_terms", "r.term")), "term")
    begins = anchors.select("doc_id", "item", "item_id", "n_terms", F.col("position").alias("start"), F.explode(F.sequence(F.col("position") - within + 1, F.col("position"))).alias("low"))
    near = begins.join(F.broadcast(terms.drop("item_id")), "item").withColumn("position", F.explode(F.sequence("low", F.col("low") + within - 1)))
    met = near.join(posts, ["doc_id", "position", "term"], "left_semi")
    spans = met.groupBy("doc_id", "item", "item_id", "n_terms", "start", "low").agg(F.count_distinct("term").alias("met"))
    return spans.where("met = n_terms").select("doc_id", "item_id", "start").distinct()


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)``: how much of each document comes from benchmark items.

    Texts are lower-cased (A-Z) and split into words of ASCII letters, digits
    and non-ASCII characters. A window is ``window`` consecutive words of an
    item, or a shorter item as a whole. ``n_hit`` counts the document's words
    inside any occurrence of a window; ``items`` lists the items found, sorted
    as strings (an item without an id counts as a hit but is not listed).
    ``doc_id`` must be unique; null and empty texts have no words and no hits.
    """
    shared_folder(documents.sparkSession)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    places = item_terms(items, window).withColumn("block", F.pmod("item", F.lit(blocks))).checkpoint()
    counts, hits = None, []
    for block in range(blocks):
        own = places.where(F.col("block") == block).drop("block")
        needs = own.groupBy("term").agg(F.min("n").alias("run")).toPandas().sort_values("term")  # at most a block's words
        index = build_index(documents, needs["term"].to_numpy(np.int64), needs["run"].to_numpy(np.int64)).checkpoint()
        counts = counts or index.select("doc_id", "n_words")
        hits.append(phrase_matches(postings(index), own, window))
    found = reduce(DataFrame.unionByName, hits).groupBy("doc_id", "position").agg(F.collect_set("item_id").alias("ids"))
    per_doc = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    return counts.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated(n_hit="n_hit", n_words="n_words"):
    """At least a twentieth of a document's words come from the benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def digest(found: DataFrame) -> DataFrame:
    """Counts and a digest of the items found, with the verdict per document."""
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
