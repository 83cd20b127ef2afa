"""Repeated lines against comparing all pairs of lines, on small made-up texts."""

import random

from ledgerflow.llm.near_lines import drop_repeated_lines, line_counts

SCHEMA = "doc_id long, text string, lines string"


def shingles(line):
    return {line[k : k + 5] for k in range(len(line) - 4)}


def by_all_pairs(rows):
    lines = [(i, n, x.strip(" ").lower()) for i, t, _ in sorted(rows, key=lambda r: r[0]) for n, x in enumerate((t or "").split("\n")) if len("".join(x.split())) >= 10]
    sets = [shingles(x) for _, _, x in lines]
    top = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and top[a] != top[b]:
                low, high = sorted((top[a], top[b]))
                top = [low if t == high else t for t in top]
    out = {i: [] for i, _, _ in rows}
    for k, (i, n, _) in enumerate(lines):
        if top[k] != k:
            out[i].append(n)
    return out


def test_repeats_equal_those_of_all_pairs(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdéfghij", k=rng.randint(2, 9)))
    base = [[word() for _ in range(rng.randint(30, 60))] for _ in range(20)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            own = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = word()
            lines += [" ".join(own), rng.choice(["", "short one", " ".join(word() for _ in range(12))])]
        rows.append((i, "\n".join(lines), None))
    rows += [(100, None, None), (101, "", None), (102, "Yes.\nYes.\nYes.", None), (103, "one two three four five\n" * 3000, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = by_all_pairs([r for r in rows if r[0] < 103]) | {103: list(range(1, 3000))}
    got = {r.doc_id: r for r in line_counts(df).collect()}
    assert {i: r.repeated for i, r in got.items()} == want
    assert got[100].n_lines == 0 and got[103].n_lines == 3001
    cleaned = {r.doc_id: r for r in drop_repeated_lines(df).collect()}
    for i, text, _ in rows:
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in want[i])
        assert cleaned[i].text == kept and cleaned[i].lines is None


def test_every_character_counts(spark):
    """Made-up lines: addresses that differ at their ends, a changed letter, and lines without spaces or of few words."""
    start = "download the full report here: https://example.com/files/"
    prose = "the committee will publish its findings before the end of this year"
    texts = [f"{start}2021/budget", f"{start}1998/weather-map-of-the-north", prose, prose.replace("publish", "publich")]
    texts += ["保留所有权利未经许可不得转载本文内容"] * 2 + ["All rights reserved."] * 2 + ["Yes."] * 2
    got = {r.doc_id: r.n_repeated for r in line_counts(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [i for i, n in sorted(got.items()) if n] == [3, 5, 7]


def test_empty_table(spark):
    assert line_counts(spark.createDataFrame([], SCHEMA)).count() == 0
