"""Near copies: classes against comparing all pairs, on small made-up texts."""

import random

import numpy as np
import pytest

from ledgerflow.llm.near_copies import alignment, near_copies

SCHEMA = "doc_id long, text string, class_id string"


def runs(text):
    words, seen, out = text.lower().split(), {}, []
    for i in range(max(len(words) - 4, 1)):
        run = tuple(words[i : i + 5])
        seen[run] = seen.get(run, 0) + 1
        out.append((run, seen[run]))
    return out


def by_all_pairs(rows):
    texts = {i: runs(t) for i, t, _ in rows if t and t.split()}
    parent = {i: i for i, _, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            shared = len(set(texts[a]) & set(texts[b]))
            if a < b and shared >= 0.8 * (len(texts[a]) + len(texts[b]) - shared):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: top(i) for i in parent}


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    rows = []
    for base in range(25):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([120, 300]))]
        for _ in range(rng.choice([1, 2, 6, 15])):
            own = list(words)
            for _ in range(rng.randint(0, 4)):
                k = rng.randrange(len(own))
                own[k : k + rng.randint(0, 1)] = [f"x{rng.randint(0, 99)}"]
            rows.append((len(rows), rng.choice([" ", "\n"]).join(own), None))
    rows += [(1000, rows[0][1].upper(), None), (1001, None, None), (1002, "", None), (1003, " \n", None), (1004, "a b", None), (1005, "a  b", None), (1006, "b a", None), (1007, "same " * 20_000, None)]
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    want = by_all_pairs(rows)
    sizes = list(want.values())
    assert got == {i: (c, sizes.count(c)) for i, c in want.items()}


def test_alignment_minds_order():
    a = np.arange(100)
    assert alignment(a, a) == 1 and alignment(a, a[::-1]) == 0
    assert alignment(a, np.delete(a, 5)) == pytest.approx(0.99)
    assert alignment(a, np.concatenate([a[50:], a[:50]])) == 0


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
