"""Repeated passages: compared with a dictionary of windows on small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from ledgerflow.llm import repeats
from ledgerflow.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, start int"


def by_dictionary(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    first, out = {}, {}
    for i in sorted(words):
        covered = set()
        for s in range(len(words[i]) - window + 1):
            if first.setdefault(tuple(words[i][s : s + window]), (i, s)) != (i, s):
                covered.update(range(s, s + window))
        out[i] = (len(words[i]), len(covered), " ".join(x for k, x in enumerate(words[i]) if k not in covered))
    return out


def test_matches_dictionary(spark):
    rng = random.Random(3)
    passage = [" ".join(rng.choices(["ä", "of", "the", "x1", "-"], k=30)) for _ in range(4)]
    rows = [(i, rng.choice(["", "\n", " \t"]).join(rng.choices([*passage, "lone words ", "é b "], k=rng.randint(0, 7))), 1) for i in range(150)]
    rows += [(900, None, None), (901, "", 1), (902, "same " * 3000, 1), (903, "same " * 25, 1), (-5, passage[0], 1)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == by_dictionary(rows, 20)


def test_common_phrase_is_spread(spark, monkeypatch):
    """A phrase shorter than a window, in other surroundings each time, does not fill one bucket."""
    rng = random.Random(4)
    own = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    rows = [(i, f"{own(16)} as the terms of this licence say in their first and second part {own(16)}", 1) for i in range(2000)]
    rows += [(5000 + i, rows[i][1], 1) for i in range(0, 2000, 50)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    monkeypatch.setattr(repeats._dealt, "__defaults__", (3000, 500))
    most = repeats._dealt(df, 20).groupBy("bucket").agg((F.sum(F.length("docs")) / 8).alias("n")).agg(F.max("n")).first()[0]
    assert most < 3000
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(df).collect()}
    assert got == by_dictionary(rows, 20)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
