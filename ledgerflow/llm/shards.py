"""Deals documents to shards of near equal bytes, keeping equal texts together.

Groups of equal texts are dealt by differencing: of all partial partitions, the
two with the largest spread between their fullest and emptiest shard are joined
with their shards in opposite order, again and again until one is left. The few
large groups are dealt first. All others are dealt in buckets, side by side;
every bucket starts from its share of what the large groups put on each shard.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.session import shared_folder

SHARDS = 16
#: Groups with more than this part of all bytes are dealt first; there are never more than its inverse.
LARGE_PART = 1 / 1000
#: Groups that one task deals.
TASK_PIECES = 20_000
#: Rows that one task numbers.
TASK_ROWS = 100_000


def difference(pieces: list[tuple[int, ...]], shards: int) -> tuple[list[int], list[list[int]]]:
    """Joins partial partitions (byte sums, any order) into one.

    Returns the sums per shard and, for each piece, the shard that each of its
    sums went to. Ties are broken by the order of ``pieces``.
    """
    heap = []
    for i, sums in enumerate(pieces):
        full = sorted([*((s, (i, k)) for k, s in enumerate(sums)), *((0, None) for _ in range(shards - len(sums)))], key=lambda x: -x[0])
        heap.append((full[-1][0] - full[0][0], i, full))
    heapq.heapify(heap)
    turn = len(pieces)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        both = [(x + y, p if q is None else q if p is None else (p, q, None)) for (x, p), (y, q) in zip(a, reversed(b))]
        both.sort(key=lambda x: -x[0])
        turn += 1
        heapq.heappush(heap, (both[-1][0] - both[0][0], turn, both))
    places: list[list[int]] = [[0] * len(p) for p in pieces]
    for shard, (_, held) in enumerate(heap[0][2]):
        stack = [held] if held is not None else []
        while stack:
            x = stack.pop()
            if len(x) == 3:
                stack += x[:2]
            else:
                places[x[0]][x[1]] = shard
    return [s for s, _ in heap[0][2]], places


def _deal(groups: DataFrame, shards: int) -> DataFrame:
    """``(piece, shard)`` for groups ``(piece, bytes)``."""
    count, total = groups.agg(F.count(F.lit(1)), F.sum("bytes")).first()
    if not count:
        return groups.select("piece", F.lit(0).alias("shard"))
    large = groups.where(F.col("bytes") > total * LARGE_PART)
    held = sorted((r.piece, r.bytes) for r in large.select("piece", "bytes").collect())
    load, places = difference([(0,), *((size,) for _, size in held)], shards)
    first = groups.sparkSession.createDataFrame([(i, p[0]) for (i, _), p in zip(held, places[1:])], "piece long, shard int")
    buckets = 1 + count // TASK_PIECES

    def join(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("piece")
        turn = int(part["bucket"].iloc[0]) % shards  # ties fall on another shard in every bucket
        own = [load[(k + turn) % shards] // buckets for k in range(shards)]
        _, places = difference([tuple(own), *((int(size),) for size in part["bytes"])], shards)
        shard = {place: (k + turn) % shards for k, place in enumerate(places[0])}
        return pd.DataFrame({"piece": part["piece"], "shard": [shard[p[0]] for p in places[1:]]})

    rest = groups.where(F.col("bytes") <= total * LARGE_PART).withColumn("bucket", F.pmod(F.xxhash64("piece"), F.lit(buckets)))
    return rest.select("bucket", "piece", "bytes").groupBy("bucket").applyInPandas(join, "piece long, shard int").unionByName(first)


def balanced_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: byte-balanced shards of documents, equal texts together.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text counts as empty).
    ``slot`` numbers a shard's documents from 0 without gaps. ``doc_id`` must
    be unique. One group larger than a fair share fills its shard alone.
    """
    shared_folder(documents.sparkSession)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long").alias("piece"),
    ).checkpoint()
    # A group's number is 60 bits of its digest; texts that share them stay together too, which is allowed.
    groups = rows.groupBy("piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).checkpoint()
    dealt = _deal(groups, shards)
    total = rows.count()
    placed = join_heavy_keys(rows, groups.select("piece", "n").join(dealt, "piece").checkpoint(), "piece", "n", total)
    parts = 1 + total // (TASK_ROWS * shards)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).checkpoint()
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")))
    return ranked.join(counts, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot"))


def digest(placed: DataFrame) -> DataFrame:
    """Adds the law that the sharding keeps."""
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
