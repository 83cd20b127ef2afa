"""The n-gram model on small made-up texts: base scores by hand, probabilities that sum to one, held-out gain."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import interpolation

SCHEMA = "doc_id long, text string, train string"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    after = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    out = []
    for i in range(400):
        words = [rng.choice("abcdefghij")]
        for _ in range(rng.randint(0, 40)):
            words.append(rng.choice(after[words[-1]]))
        out.append((i, " ".join(words).upper() if i % 3 else "\n".join(words), None))
    return [*out, (1000, None, None), (1001, "", None), (1002, "Ünseen ünseen a", None)]


def test_base_score_and_gain(spark, rows, monkeypatch):
    monkeypatch.setattr(interpolation, "BUCKET_BYTES", 2_000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: r for r in interpolation.score_texts(df, F.col("doc_id") % 5 != 1).collect()}
    counts = Counter(t for i, text, _ in rows if i % 5 != 1 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    assert got.keys() == {r[0] for r in rows}
    for i, text, _ in rows:
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own))
    held = [r for r in got.values() if r.doc_id % 5 == 1 and r.doc_id < 1000]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_word_order_counts(spark, rows):
    text = rows[3][1] + " " + rows[6][1]
    df = spark.createDataFrame([*rows, (5000, text, None), (5001, " ".join(sorted(text.split())), None)], SCHEMA)
    got = {r.doc_id: r for r in interpolation.score_texts(df, F.col("doc_id") < 5000).collect()}
    assert got[5000].base_score == pytest.approx(got[5001].base_score) and got[5000].score > got[5001].score


def test_weights_add_up():
    import pandas as pd

    cells = pd.DataFrame({"bucket": [0, 3, 3], "after": [0.0, 0.5, 0.0], "alone": [0.1, 0.1, 0.0], "even": [0.01] * 3, "n": [5, 90, 10]})
    weights = interpolation.learn_weights(cells)
    assert weights.sum(1) == pytest.approx(1) and (weights[:, 2] > 0).all() and weights[3, 0] > weights[3, 1]


def test_empty_table(spark):
    assert interpolation.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
