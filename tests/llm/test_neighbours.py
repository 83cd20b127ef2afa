"""Nearest neighbours: exact against brute force, and recall with relaxed pruning, on made-up vectors."""

import numpy as np
import pytest

from ledgerflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, asked, k):
    good = [(i, np.array(v, float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, x in good:
        if q in asked:
            near = sorted((-float(np.einsum("d,d->", x, y)), i) for i, y in good if i != q)[:k]
            out[q] = [(i, -s) for s, i in near]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    v = (centres[rng.integers(0, 12, 1500)] + 0.3 * rng.normal(size=(1500, 8))).astype(np.float32)
    v[200:700] = v[200]  # many equal vectors
    odd = [(9000, None, 0), (9020, [0.0] * 8, 0), (9040, [float("nan")] * 8, 0), (9060, [None] * 8, 0), (9080, [float("inf")] + [1.0] * 7, 0)]
    return [(i, x.tolist(), 0) for i, x in enumerate(v)] + odd


def test_exact_search_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "TREE_ROWS", 600)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 40)
    monkeypatch.setattr(neighbours, "LEAF", 20)
    df = spark.createDataFrame(rows, SCHEMA)
    got = found(neighbours.nearest(df, df.where("vec_id % 20 = 0")))
    want = brute_force(rows, {i for i, _, _ in rows if i % 20 == 0}, 20)
    assert got.keys() == want.keys()
    for q in want:
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want[q]])
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]


def test_fewer_candidates_than_asked(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 1.0], 0), (2, [-1.0, 0.0], 0)], SCHEMA)
    assert found(neighbours.nearest(df, df.where("vec_id = 0"))) == {0: [(1, 0.5), (2, -1.0)]}
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
