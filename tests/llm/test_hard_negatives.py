"""Hard negatives: compared with a search over all rows on small made-up vectors."""

import math

import numpy as np
import pytest

from ledgerflow.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score int, block int"


def by_search_over_all(rows, anchors):
    good = {i: ([math.floor(256 * x) for x in v], lab) for i, v, lab, *_ in rows if v and lab is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted(anchors & good.keys()):
        q, own = good[a]
        ranked = sorted((-sum(x * y for x, y in zip(q, v)), i, lab) for i, (v, lab) in good.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == own][:5]:
            fits = [(n, t) for t, n, lab in ranked if lab != own and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(a, p, k + 1, n, -s, -t) for k, (n, t) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 6))
    v = (centres[rng.integers(0, 15, 1200)] + 0.2 * rng.normal(size=(1200, 6))).astype(np.float32)
    v[300:600] = v[300]  # many equal vectors with several labels
    labels = rng.integers(0, 4, 1200).tolist()
    odd = [(9000, None, 1), (9020, [float("nan")] * 6, 1), (9040, [None] * 6, 1), (9060, [1.0] * 6, None), (9080, [0.0] * 6, 2), (9100, [float("inf")] + [1.0] * 5, 0)]
    return [(i, x, lab, 0, 0) for i, x, lab in [*zip(range(1200), v.tolist(), labels), *odd]]


def test_equals_search_over_all_rows(spark, rows, monkeypatch):
    for name, value in {"CELL_ROWS": 20, "BLOCK_ROWS": 100, "ANCHOR_ROWS": 10, "FIRST_ROWS": 30, "SAMPLE": 500}.items():
        monkeypatch.setattr(H, name, value)
    df = spark.createDataFrame(rows, SCHEMA)
    got = H.hard_negatives(df, df.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, got)) == by_search_over_all(rows, {r[0] for r in rows if r[0] % 20 == 0})


def test_cells_come_by_falling_bound():
    a, b = np.array([3.0, 9.0, 1.0]), np.array([0.5, 7.0])
    got = list(H.by_falling_bound(a, b))
    assert sorted(got, reverse=True) == got and len({(i, j) for _, i, j in got}) == 6
    assert all(s == a[i] + b[j] for s, i, j in got)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0, 0, 0), (1, [0.5, 1.0], 0, 0, 0), (2, [0.45, 0.0], 1, 0, 0)], SCHEMA)
    assert [tuple(r) for r in H.hard_negatives(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 256 * 128, 256 * 115)]
    assert H.hard_negatives(df.limit(0), df.limit(0)).count() == 0
