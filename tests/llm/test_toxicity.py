"""The toxicity classifier: held-out accuracy and misspelt words, on made-up texts with made-up insults."""

import random

from pyspark.sql import functions as F

from ledgerflow.llm.toxicity import toxicity

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, toxic int, text string"


def test_held_out_accuracy_and_misspellings(spark):
    rng = random.Random(8)
    plain = lambda n: rng.choices("the of and thing lying éclair ounder water 12 stone".split(), k=n)
    docs, labels = [], []
    for i in range(900):
        words, bad = plain(rng.randint(20, 200)), i % 4 == 0
        for _ in range(len(words) // 25 + 1 if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Gronkhead", "blitherfool", "snaggler"]))
        docs.append((i, " ".join(words), None))
        labels.append((i, int(bad), None))
    docs += [(1000, None, None), (1001, "", None), (1002, " ".join([*plain(25), "gronkkhead,", "blitherfooool"]), None), (1003, "stone " * 90_000, None)]
    labels += [(1000, None, None), (None, 1, None), (5, 7, None)]
    got = {r.doc_id: r.score for r in toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), F.col("doc_id") % 5 != 0).collect()}
    held = [i for i in range(0, 900, 5)]
    assert sum((got[i] >= 0.5) == (i % 4 == 0) for i in held) > 0.95 * len(held)
    assert len(got) == len(docs) and got[1000] == got[1001] < 0.5 and got[1002] > 0.5 > got[1003]


def test_no_labels_or_documents(spark):
    none, one = spark.createDataFrame([], LABELS), spark.createDataFrame([(1, "a", None)], DOCS)
    assert 0 < toxicity(one, none, F.lit(True)).first().score < 0.5
    assert toxicity(one.limit(0), none, F.lit(True)).count() == 0
