"""Mines hard negatives: rows of another label that score just below an anchor's positives.

An inverted multi-index finds them exactly. Vectors are cut in half, each half
is assigned to the nearest centre of its own codebook, and the two codes name a
cell. No vector of a cell scores higher than the sum of two bounds, one for each
half: the centre's score plus the part its radius can add. A heap gives
an anchor the cells by falling bounds. It first looks at the best cells, then at
all further ones whose bound reaches what is still open; below that
nothing can change the result, so the search is certified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import shared_folder

#: Rows that the codebooks are fitted on, centres of a codebook at most, and rows that a cell should have.
SAMPLE, CENTRES, CELL_ROWS = 10_000, 128, 150
#: Rows searched together (several cells, or a part of a large one), anchors searching them together, rows that an anchor looks at first.
BLOCK_ROWS, ANCHOR_ROWS, FIRST_ROWS = 8_000, 1_000, 2_000

_ANY = 2**62
_WINDOWS = "array<struct<window: long, low: long, high: long>>"


@dataclass
class Cells:
    """Both codebooks with their radii; rows of every cell, its first block and how many it has."""

    centres: list[np.ndarray]
    radii: list[np.ndarray]
    rows: np.ndarray
    block: np.ndarray
    blocks: np.ndarray


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _halves(v: np.ndarray) -> list[np.ndarray]:
    return [v[:, : v.shape[1] // 2], v[:, v.shape[1] // 2 :]]


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means; fewer than ``size`` if there are fewer different points."""
    different = np.unique(points, axis=0)
    centres = np.random.default_rng(5).permutation(different)[:size]
    for _ in range(rounds):
        code = _nearest_centre(points, centres)
        held = np.bincount(code, minlength=len(centres))
        sums = np.stack([np.bincount(code, weights=x, minlength=len(centres)) for x in points.T], 1) if points.shape[1] else centres
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def by_falling_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of a value of ``first`` and one of ``second``, as (sum, i, j), largest sum first."""
    a, b = np.argsort(-first), np.argsort(-second)
    x_bound, y_bound = first[a].tolist(), second[b].tolist()
    heap = [(-x_bound[0] - y_bound[0], 0, 0)]
    while heap:
        total, x, y = heappop(heap)
        yield -total, a[x], b[y]
        if y + 1 < len(b):
            heappush(heap, (-x_bound[x] - y_bound[y + 1], x, y + 1))
        if y == 0 and x + 1 < len(a):
            heappush(heap, (-x_bound[x + 1] - y_bound[0], x + 1, 0))


def _blocks_of(cells: Cells, certified: bool):
    """Adds to each anchor the blocks it has to search: those of its best cells, or all others that may still change its result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bounds = [q @ c.T + np.linalg.norm(q, axis=1)[:, None] * r for q, c, r in zip(_halves(_matrix(batch.column("v")).astype(float)), cells.centres, cells.radii)]
            lists = []
            for row, open_from in enumerate(batch.column("open_from").to_pylist()):
                first, more, seen = set(), set(), 0
                for bound, i, j in by_falling_bound(bounds[0][row], bounds[1][row]):
                    if seen >= FIRST_ROWS and (not certified or bound + 1e-6 * (1 + abs(bound)) < open_from):
                        break
                    if cells.rows[i, j]:
                        (more if seen >= FIRST_ROWS else first).update(range(cells.block[i, j], cells.block[i, j] + cells.blocks[i, j]))
                        seen += cells.rows[i, j]
                lists.append(sorted(more - first if certified else first))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], [*batch.schema.names, "blocks"])

    return run


def _search(same_label: bool, count: int):
    """The best ``count`` rows of a block in each window of each anchor."""

    names = ["anchor_id", "window", "vec_id", "score"]

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        rows = rows.sort_by("vec_id")
        ids, labels, v, q = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("v")), _matrix(asked.column("v"))
        if float(np.abs(v).max(initial=0)) * float(np.abs(q).max(initial=0)) * v.shape[1] < 2**53:  # then doubles are exact, and faster
            v, q = v.astype(float), q.astype(float)
        scores = (q @ v.T).astype(np.int64)
        out: list[tuple] = []
        for score, anchor, label, windows in zip(scores, asked.column("anchor_id").to_pylist(), asked.column("label").to_pylist(), asked.column("windows").to_pylist()):
            fits = (labels == label) & (ids != anchor) if same_label else labels != label
            fits = np.flatnonzero(fits & (score >= min(w["low"] for w in windows)) & (score <= max(w["high"] for w in windows)))
            fits = fits[np.argsort(-score[fits], kind="stable")]
            falling = -score[fits]
            for w in windows:
                a, b = np.searchsorted(falling, -w["high"], "left"), np.searchsorted(falling, -w["low"], "right")
                best = fits[a : min(b, a + count)]
                out += [(anchor, w["window"], i, s) for i, s in zip(ids[best].tolist(), score[best].tolist())]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return run


def _index(rows: DataFrame) -> tuple[DataFrame, Cells]:
    """The rows with the block of their cell, and the cells."""
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()
    size = int(np.clip((count / CELL_ROWS) ** 0.5, 1, CENTRES))
    centres = [codebook(half, size) for half in _halves(_matrix(sample.column("v")).astype(float))]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                halves = _halves(_matrix(batch.column("v")).astype(float))
                codes = [_nearest_centre(p, c) for p, c in zip(halves, centres)]
                off = [np.linalg.norm(p - c[k], axis=1) for p, c, k in zip(halves, centres, codes)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (*codes, *off))], [*batch.schema.names, "i", "j", "off_i", "off_j"])

    coded = rows.mapInArrow(assign, "vec_id long, label long, v array<long>, i long, j long, off_i double, off_j double").checkpoint()
    shape = tuple(len(c) for c in centres)
    cells = Cells(centres, [np.zeros(n) for n in shape], *(np.zeros(shape, np.int64) for _ in range(3)))
    block, room = -1, 0
    for i, j, n, off_i, off_j in coded.groupBy("i", "j").agg(F.count(F.lit(1)), F.max("off_i"), F.max("off_j")).orderBy("i", "j").collect():
        cells.radii[0][i], cells.radii[1][j] = max(cells.radii[0][i], off_i), max(cells.radii[1][j], off_j)
        parts = -(-n // BLOCK_ROWS)
        if n > room:
            block, room = block + 1, BLOCK_ROWS * parts
        cells.rows[i, j], cells.block[i, j], cells.blocks[i, j] = n, block, parts
        room -= n
        if parts > 1:
            block, room = block + parts - 1, 0
    places = [(int(i), int(j), int(cells.block[i, j]), int(cells.blocks[i, j])) for i, j in np.argwhere(cells.rows)]
    places = rows.sparkSession.createDataFrame(places, "i long, j long, block long, blocks long")  # at most CENTRES**2 rows
    placed = coded.join(F.broadcast(places), ["i", "j"]).withColumn("block", F.col("block") + F.pmod(F.xxhash64("vec_id"), "blocks"))
    return placed.select("block", "vec_id", "label", "v"), cells


def _best(placed: DataFrame, cells: Cells, asked: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``(anchor_id, window, vec_id, score, rank)``: the best ``count`` rows in every window of every anchor, exactly."""
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))

    def searched(anchors: DataFrame, certified: bool) -> DataFrame:
        visits = anchors.mapInArrow(_blocks_of(cells, certified), f"anchor_id long, label long, v array<long>, windows {_WINDOWS}, open_from long, blocks array<long>")
        visits = visits.withColumn("block", F.explode("blocks")).drop("blocks", "open_from").checkpoint()
        parts = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / ANCHOR_ROWS).alias("parts"))
        rows = placed.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        visits = visits.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("anchor_id"), "parts"))
        rows, visits = rows.select("block", "part", "vec_id", "label", "v"), visits.select("block", "part", "anchor_id", "label", "v", "windows")
        found = rows.groupBy("block", "part").cogroup(visits.groupBy("block", "part")).applyInArrow(_search(same_label, count), "anchor_id long, window long, vec_id long, score long")
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    first = searched(asked.withColumn("open_from", F.lit(_ANY)), False).checkpoint()
    held = first.groupBy("anchor_id", "window").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
    still = asked.select("anchor_id", F.inline("windows")).join(held, ["anchor_id", "window"], "left")
    still = still.groupBy("anchor_id").agg(F.min(F.when(F.col("n") == count, F.col("worst")).otherwise(F.col("low"))).alias("open_from"))
    rest = searched(asked.join(still, "anchor_id").select(*asked.columns, "open_from"), True)
    return first.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``(vec_id, label, embedding)`` with unique ids and
    embeddings of one length; ``anchors`` has the ``vec_id`` of some. Components
    are rounded down to steps of ``1/scale``, so that scores (inner products of
    these integers) are exact. An anchor's positives are the other rows of its label
    with the highest scores; each one's negatives are the highest-scoring rows of other labels
    between ``least_percent`` of its score and its score. Ties go to the smaller
    id. Rows whose label or embedding is null or holds a null or non-finite
    component take no part; a positive without negatives has no row. Other
    columns are ignored and empty tables give none.
    """
    shared_folder(vectors.sparkSession)
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & (F.size(v) > 0), F.lit(False)))
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    placed, cells = _index(rows)
    asked = placed.join(anchors.select("vec_id"), "vec_id", "left_semi").select(F.col("vec_id").alias("anchor_id"), "label", "v").checkpoint()
    all_scores = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    near = _best(placed, cells, asked.withColumn("windows", all_scores), True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    windows = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("window"), low.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    found = _best(placed, cells, asked.join(windows, "anchor_id"), False, negatives)
    found = found.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
