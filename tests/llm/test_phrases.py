"""Benchmark passages in documents: compared with a direct search on small made-up texts."""

import random
import re

from ledgerflow.llm.phrases import build_index, contamination, item_terms, postings, proximity_matches

DOCS, ITEMS = "doc_id long, text string, item_id long", "item_id long, text string, doc_id long"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs, items):
    out = {}
    for i, text, _ in docs:
        have, hit, ids = words(text), set(), set()
        for item, t, _ in items:
            want = words(t)
            n = min(13, len(want))
            for k in range(len(want) - n + 1) if n else ():
                for s in range(len(have) - n + 1):
                    if have[s : s + n] == want[k : k + n]:
                        hit.update(range(s, s + n))
                        ids |= {str(item)} if item is not None else set()
        out[i] = (len(have), len(hit), sorted(ids))
    return out


def test_matches_search(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices("the of Ärger tion-x ing 7 b c d e f g h".split(), k=n))
    items = [(i, text(rng.choice([5, 13, 20, 40])), 0) for i in range(12)]
    items += [items[3], (3, text(15), 0), (50, None, 0), (51, "..", 0), (None, text(20), 0), (52, "once", 0), (53, "the the", 0)]
    docs = [(i, f"{text(9)}, {rng.choice(items)[1] or ''}! {text(4)}" if i % 2 else text(60), 0) for i in range(60)]
    docs += [(90, None, 0), (91, "", 0), (92, "it is Once", 0), (93, items[5][1].upper() * 200, 0)]
    got = contamination(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == by_search(docs, items)


def test_terms_close_together_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red x blue y green", 0), (2, "green blue red", 0), (3, "red blue", 0), (4, "red a b c d blue green", 0)], DOCS)
    places = item_terms(spark.createDataFrame([(7, "red blue green", 0)], ITEMS))
    got = proximity_matches(postings(build_index(docs)), places, within=5)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, "7"), (2, "7")}


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "a b", 0)], DOCS)
    assert [tuple(r) for r in contamination(one, none).collect()] == [(1, 2, 0, [])]
    assert contamination(one.limit(0), none).count() == 0
