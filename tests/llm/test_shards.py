"""Byte-balanced shards on small made-up texts."""

import random
import zlib
from collections import defaultdict

from ledgerflow.llm import shards


def test_shards_keep_equal_texts_together_and_balance_bytes(spark, monkeypatch):
    monkeypatch.setattr(shards, "TASK_PIECES", 150)
    monkeypatch.setattr(shards, "TASK_ROWS", 10)
    rng = random.Random(2)
    rows = [(i, "ü" * rng.randint(1, 400) + str(rng.randint(0, 5)), 0) for i in range(900)]
    rows += [(1000 + i, "copy" * 9, 0) for i in range(300)] + [(2000, None, 0), (2001, "", 0)]
    got = shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)).collect()
    text = {i: (t or "").encode() for i, t, _ in rows}
    size, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        assert (r.size, r.text_crc32) == (len(text[r.doc_id]) + 1, zlib.crc32(text[r.doc_id]))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[text[r.doc_id]].add(r.shard)
    assert len(got) == len(rows) and set(size) == set(range(16)) and all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 500


def test_differencing_beats_the_largest_first_rule():
    sums, places = shards.difference([(8,), (7,), (6,), (5,), (4,)], 2)
    assert sorted(sums) == [14, 16] and len(places) == 5
    assert shards.difference([(3, 1), (2, 2)], 2)[0] == [5, 3]


def test_empty_table(spark):
    assert shards.balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
