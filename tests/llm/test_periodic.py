"""Periodic runs: compared with a search over all periods on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerflow.llm import periodic

SCHEMA = "doc_id long, text string, runs int"


def by_all_periods(text, least=12):
    """Runs by trying every period at every place, and the words that stay."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(w), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and w[j] == w[j + q]:
                j += 1
            if j - i >= q and j - i + q >= least:
                runs.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = max(j, i) + 1
    gone = {k for (s, length), q in runs.items() for k in range(s + q, s + length)}
    return n, sorted((s, length, q) for (s, length), q in runs.items()), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [None, "", " \n\t", "a " * 40, "a " * 11, "a b " * 6, "ä ö " * 3000, "a b c d e f g h i j k l"]
    for letters in (2, 2, 3, 30):
        for _ in range(60):
            w = rng.choices([f"w{k}" for k in range(letters)], k=rng.randint(0, 90))
            for _ in range(rng.randint(0, 3)):
                a, p = rng.randrange(len(w) + 1), rng.randint(1, 12)
                w[a:a] = (w[a : a + p] * rng.randint(1, 9))[: rng.randint(1, 60)]
            out.append(rng.choice([" ", "\n", "  "]).join(w))
    return out


def test_matches_search_over_all_periods(spark, texts):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic.collapse_runs(df).collect()}
    assert got == {i: by_all_periods(t) for i, t in enumerate(texts)}


def test_lyndon_lengths_by_definition():
    rng = np.random.default_rng(2)
    for _ in range(200):
        strings = [rng.integers(0, 3, rng.integers(1, 12)).tolist() for _ in range(3)]
        heads = np.cumsum([0, *map(len, strings)])[:-1]
        _, letters = np.unique(np.concatenate(strings).astype(np.int64), return_inverse=True)
        want = []
        for s in strings:
            for i in range(len(s)):
                smaller = [j for j in range(i + 1, len(s)) if s[j:] < s[i:]]
                want.append((smaller[0] if smaller else len(s)) - i)
        assert periodic.lyndon_lengths(letters, heads).tolist() == want


def test_digest(spark):
    rows = [(1, "x " + "a b c " * 5 + "y " + "d " * 15, 0), (2, None, 0)]
    got = {r.doc_id: r for r in periodic.digest(periodic.collapse_runs(spark.createDataFrame(rows, SCHEMA))).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1]) == (1, 2, 1, 15, 3, 5000, sha("1,15,3\n17,15,1\n"), sha("x a b c y d"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert periodic.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
