"""Finds documents that are nearly the same text in nearly the same order, by order MinHash.

A document's word runs are labelled with their occurrence number. Each sketch
takes the four labelled runs with the smallest hashes and keeps the order in
which they stand in the text, so texts agree on it if they share most runs and
their order. Texts that agree on any sketch are compared by aligning their runs
within a band as wide as the similarity asked for allows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.prefilter import with_probable_partner
from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.llm.linking import nodes_in_common, similar_classes
from ledgerflow.llm.words import SPACED, Words, chunks, mix, run_hash, run_starts, split_words
from ledgerflow.session import shared_folder

#: Words of a run, and the part of all runs that aligned ones must make up.
RUN, SIMILARITY = 5, 0.8
#: Sketches of a document, and runs in each. Texts just similar enough miss all with a probability of (1 - 0.8**4)**16 = 0.0002.
SKETCHES, SAMPLED = 16, 4

_SALTS = np.random.default_rng(11).integers(1, 2**63, SKETCHES, dtype=np.uint64)
_NONE = np.uint64(2**64 - 1)


def labelled_runs(w: Words, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of every row, equal ones told apart by occurrence, and where each row's begin.

    A row with fewer words than a run has one run of them all.
    """
    n = np.diff(w.first)
    short = np.flatnonzero((n > 0) & (n < run))
    at = run_starts(w.first, run)
    whole = run_hash(w.hash, run)[at] if len(at) else np.empty(0, np.uint64)
    row = w.row[at]
    if len(short):
        own = mix(np.array([np.bitwise_xor.reduce(w.hash[a:b] * (np.arange(b - a, dtype=np.uint64) * np.uint64(2) + np.uint64(3))) for a, b in zip(w.first[short], w.first[short + 1])], np.uint64))
        row, whole = np.append(row, short), np.append(whole, own)
        by = np.argsort(row, kind="stable")
        row, whole = row[by], whole[by]
    key = mix(whole + row.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    by = np.argsort(key, kind="stable")
    new = np.ones(len(by), bool)
    new[1:] = key[by][1:] != key[by][:-1]
    place = np.arange(len(by))
    again = np.empty(len(by), np.uint64)
    again[by] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(whole + again * np.uint64(0xD6E8FEB86659FD93)), np.searchsorted(row, np.arange(len(n) + 1))


def sketches(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``[row, sketch]`` for rows that have runs; others get 0."""
    out = np.zeros((len(first) - 1, SKETCHES), np.int64)
    size = np.diff(first)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    begin = first[full]
    for k, salt in enumerate(_SALTS):
        h, held = mix(runs ^ salt), []
        for _ in range(SAMPLED):
            low = np.minimum.reduceat(h, begin)
            at = np.flatnonzero(h == np.repeat(low, size[full]))
            at = at[np.searchsorted(at, begin)]  # the first, should all runs be used up
            held.append(at)
            h[at] = _NONE
        sketch = np.full(len(full), salt)
        for at in np.sort(held, axis=0):
            sketch = mix(sketch * np.uint64(3) + runs[at])
        out[full, k] = sketch.view(np.int64)
    return out


def alignment(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that two texts share in the same order, as a part of all their runs; 0 if below ``least``."""
    total = len(a) + len(b)
    need = total * least / (1 + least)
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = np.abs(i - j) <= total - 2 * need + 1e-9  # runs further apart cannot both be aligned
    i, j = i[near], j[near]
    if len(i) < need - 1e-9:
        return 0.0
    j = j[np.argsort(i)]
    if (np.diff(j) > 0).all():
        shared = len(j)
    else:
        ends: list[int] = []  # smallest end of an ordered chain of each length
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        shared = len(ends)
    return shared / (total - shared) if shared >= need - 1e-9 else 0.0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text", 4_000_000):
        w = split_words(part.column("text"), SPACED, lower=True)
        runs, first = labelled_runs(w)
        place = np.arange(len(w.hash)) - w.first[w.row]
        sums = np.append(np.uint64(0), np.cumsum(mix(w.hash + place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), dtype=np.uint64))
        own = pa.FixedSizeListArray.from_arrays(pa.array(sketches(runs, first).reshape(-1)), SKETCHES).cast(pa.list_(pa.int64()))
        text = (sums[w.first[1:]] - sums[w.first[:-1]]).view(np.int64)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text), pa.array(np.diff(w.first)), own], ["doc_id", "same", "n_words", "sketches"])


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        runs, first = labelled_runs(split_words(part.column("text"), SPACED, lower=True))
        yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array((runs >> np.uint64(33)).astype(np.int32)))], ["node", "runs"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        left, right = part.column("left"), part.column("right")
        good = [alignment(left[i].values.to_numpy(), right[i].values.to_numpy()) > 0 for i in range(part.num_rows)]
        yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def near_copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, class_id, class_size)``: documents in classes of exact and near copies.

    ``class_id`` is the smallest ``doc_id`` of the class. Texts are compared as
    lower-cased (A-Z) words; two are near copies if at least 0.8 of all their
    runs of five words are aligned. Null and wordless texts are copies of
    nothing. ``doc_id`` must be unique and not null.
    """
    shared_folder(documents.sparkSession)
    rows = documents.select("doc_id", "text").mapInArrow(_sketch, "doc_id long, same long, n_words long, sketches array<long>").checkpoint()
    rows = rows.withColumn("same", F.xxhash64("same", "n_words"))
    texts = rows.where("n_words > 0").groupBy("same").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n"), F.first("sketches").alias("sketches")).checkpoint()
    keys = texts.select("node", F.posexplode("sketches").alias("k", "sketch")).select(F.xxhash64("k", "sketch").alias("key"), "node")
    members = nodes_in_common(keys)
    wanted = members.select("node").distinct().checkpoint()
    found = with_probable_partner(documents.select(F.col("doc_id").alias("node"), "text"), wanted, "node").join(wanted, "node")
    runs = found.mapInArrow(_runs_of, "node long, runs array<int>").checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        left, right = runs.select(F.col("node").alias("a"), F.col("runs").alias("left")), runs.select(F.col("node").alias("b"), F.col("runs").alias("right"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_aligned, "a long, b long")

    def parts(nodes: DataFrame) -> DataFrame:
        return runs.join(nodes, "node").select("node", F.array_distinct("runs").alias("parts"))

    classes = similar_classes(members, similar, parts, SIMILARITY)
    placed = texts.select("same", "n", "node").join(classes, "node", "left").select("same", "n", F.coalesce("component", "node").alias("class_id"))
    sizes = placed.groupBy("class_id").agg(F.sum("n").alias("class_size"), F.count(F.lit(1)).alias("texts"))
    placed = join_heavy_keys(placed, sizes, "class_id", "texts", texts.count()).checkpoint()
    worded = join_heavy_keys(rows.where("n_words > 0").select("doc_id", "same"), placed, "same", "n", rows.count())
    alone = rows.where("n_words = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return worded.select("doc_id", "class_id", "class_size").unionByName(alone)
