"""Credential spans. All credentials here are made up for the test."""

import random
import re

from ledgerflow.llm.secrets import endpoints, scan_secrets

BARE = "aB3/" * 10


def test_strong_and_linked_spans(spark):
    texts = {
        1: 'é "Password" : "hunter22", token=abc',
        2: f"id AKIA{'Q1' * 10} key {BARE}",
        3: f"lone {BARE} and http://host.example/x",
        4: f"user: eve\n{BARE}\nhttps://host.example:99/y",
        5: f"user: eve\n\n{BARE}",
        6: "0123456789abcdef" * 2,
        7: None,
        8: "",
        9: "x" * 500_000 + " api_key=1234567",
    }
    rows = [(i, t, "s") for i, t in texts.items()]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert got[1].spans == got[1].strong == "assign:3:24" and got[1].n_assign == 1
    assert got[2].strong == "access:3:27" and got[2].spans == "access:3:27,bare_key:32:72"
    assert got[3].spans == got[5].spans == got[7].spans == got[8].spans == ""
    assert got[4].strong == "" and got[4].spans == "user:0:9,bare_key:10:50,endpoint:51:76"
    assert got[6].spans == "hex:0:32" and got[9].spans == "assign:500001:500016"
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_endpoints_equal_those_of_one_pattern():
    pattern = re.compile(r"[a-z][a-z0-9+.-]*://[^\s\"'<>]+")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["://", ":", "/", "a", "http", "1", "+", " ", "'", "É", "Z"], k=rng.randint(0, 14)))
        assert [s[:2] for s in endpoints(text)] == [m.span() for m in pattern.finditer(text)]


def test_long_runs_of_letters_beside_an_address(spark):
    text = f"{'z1' * 500_000} user=eve {BARE} https://host.example/x {'://' * 200_000}"
    got = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [x.split(":")[0] for x in got.spans.split(",")] == ["user", "bare_key", "endpoint"]
