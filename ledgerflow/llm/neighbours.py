"""Nearest neighbours by inner product, with a vantage-point tree per shard of vectors.

Every vector gets one more component that makes all lengths equal, so that the
largest inner product is the smallest Euclidean distance and the triangle
inequality can prune. A subtree is skipped when its lower bound, multiplied by
``relax``, is beyond the worst neighbour held so far: 1 keeps the search exact,
more prunes more. Scores are inner products of the original vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import shared_folder

#: Vectors of one tree, queries that walk it together, vectors of a leaf.
TREE_ROWS, QUERY_ROWS, LEAF = 16_000, 2_000, 256


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` as doubles, without vectors that are null, zero or hold null or non-finite components."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)))


def _packed(rows: DataFrame, part: str) -> DataFrame:
    """One row per ``part``: ids (ascending) and vectors as bytes."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        flat = table.column("v").combine_chunks().flatten().to_numpy()
        ids = table.column("vec_id").to_numpy()
        return pa.table({part: table.column(part)[:1], "ids": [ids.astype(np.int64).tobytes()], "data": [flat.tobytes()]})

    return rows.groupBy(part).applyInArrow(pack, f"{part} long, ids binary, data binary")


def build_tree(points: np.ndarray, members: np.ndarray):
    """A leaf (its members) or (vantage point, [(lowest, highest distance, subtree), ...])."""
    if len(members) <= LEAF:
        return np.sort(members)
    spread = np.linalg.norm(points[members] - points[members[0]], axis=1)
    vantage = points[members[np.argmax(spread)]]  # a point at the edge parts the others best
    distance = np.linalg.norm(points[members] - vantage, axis=1)
    by = np.argsort(distance, kind="stable")
    halves = [by[: len(by) // 2], by[len(by) // 2 :]]  # also parts members at equal distances
    return vantage, [(distance[h[0]], distance[h[-1]], build_tree(points, members[h])) for h in halves]


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, each summed in the same order, so that equal vectors tie exactly."""
    return np.einsum("qd,nd->qn", queries, vectors, optimize=False)


class _Search:
    def __init__(self, ids, vectors, points, query_ids, queries, query_points, k, relax):
        self.__dict__.update({name: value for name, value in locals().items() if name != "self"})
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.reach = (query_points**2).sum(1) + (points[0] ** 2).sum()  # squared distance = reach - 2 * score

    def leaf(self, members: np.ndarray, at: np.ndarray) -> None:
        score = _scores(self.queries[at], self.vectors[members])
        ids = self.ids[members]
        score[ids[None, :] == self.query_ids[at][:, None]] = -np.inf
        better = score.max(1) >= self.best[at, -1]
        at, score = at[better], score[better]
        top = np.argsort(-score, axis=1, kind="stable")[:, : self.k]  # members ascend by id
        score = np.concatenate([self.best[at], np.take_along_axis(score, top, 1)], 1)
        ids = np.concatenate([self.found[at], np.where(np.isneginf(score[:, self.k :]), np.iinfo(np.int64).max, ids[top])], 1)
        order = np.lexsort((ids, -score), axis=1)[:, : self.k]
        self.best[at], self.found[at] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)

    def walk(self, node, at: np.ndarray) -> None:
        if not len(at):
            return
        if isinstance(node, np.ndarray):
            return self.leaf(node, at)
        vantage, halves = node
        distance = np.linalg.norm(self.query_points[at] - vantage, axis=1)
        inner = distance <= (halves[0][1] + halves[1][0]) / 2
        for side, order in ((inner, halves), (~inner, halves[::-1])):
            for low, high, below in order:  # the half that a query lies in comes first
                own, d = at[side], distance[side]
                gap = np.maximum(np.maximum(low - d, d - high), 0) * self.relax
                worst = self.reach[own] - 2 * self.best[own, -1]
                self.walk(below, own[gap**2 <= worst * (1 + 1e-9) + 1e-9])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product with each query.

    Both inputs have ``(vec_id, embedding)``, with unique ids and vectors of
    one length; other columns are ignored. Ties go to the smaller id, a query
    never finds its own id, and with fewer than ``k`` candidates all are
    returned. Unusable vectors (see ``usable``) take no part. Each block of
    queries visits each tree; only the best ``k`` of a visit are passed on.
    """
    shared_folder(vectors.sparkSession)
    rows, asked = usable(vectors), usable(queries)
    count, longest = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    trees, blocks = 1 + count // TREE_ROWS, 1 + asked.count() // QUERY_ROWS
    longest = longest or 0.0

    def lifted(v: np.ndarray) -> np.ndarray:
        return np.column_stack([v, np.sqrt(np.maximum(longest - (v**2).sum(1), 0))])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["ids"]) // 8
                points = lifted(np.frombuffer(row["data"]).reshape(n, -1))
                row["tree"] = pickle.dumps(build_tree(points, np.arange(n)))
                yield pa.RecordBatch.from_pylist([row])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, asked_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                v, q = np.frombuffer(row["data"]).reshape(len(ids), -1), np.frombuffer(row["query_data"]).reshape(len(asked_ids), -1)
                s = _Search(ids, v, lifted(v), asked_ids, q, np.column_stack([q, np.zeros(len(q))]), k, relax)
                s.walk(pickle.loads(row["tree"]), np.arange(len(q)))
                held = ~np.isneginf(s.best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked_ids, held.sum(1))), pa.array(s.found[held]), pa.array(s.best[held])], ["query_id", "vec_id", "score"]
                )

    forest = _packed(rows.withColumn("tree_no", F.pmod(F.xxhash64("vec_id"), F.lit(trees))), "tree_no")
    forest = forest.mapInArrow(plant, "tree_no long, ids binary, data binary, tree binary").checkpoint()
    asked = _packed(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "block")
    asked = asked.select("block", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    visits = asked.withColumn("tree_no", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).join(forest, "tree_no")
    visits = visits.repartition(trees * blocks, "tree_no", "block").select("ids", "data", "tree", "query_ids", "query_data")
    found = visits.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
