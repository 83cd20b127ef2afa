"""Reusable operators checked against brute-force versions on small rows, odd rows included."""

import datetime as dt
import random

from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow.functions.components import link_components, shared_value_components
from ledgerflow.functions.tables import clamp_page
from ledgerflow.operators import extracts as E
from ledgerflow.schemas import TABLES


def test_components_of_a_long_chain_and_a_hot_node(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(5, i) for i in range(2000, 5000)]
    df = spark.createDataFrame(chain + star + [(7, 7), (8, None)], "a long, b long")
    got = {r.node: r.component for r in link_components(df, "a", "b").collect()}
    want = {i: 1000 for i in range(1000, 1301)} | {i: 5 for i in [5, *range(2000, 5000)]} | {7: 7}
    assert got == want


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(n, f"v{rng.randint(0, 60)}") for n in range(200) for _ in range(rng.randint(0, 2))]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for n, v in links:
        a, b = find(("n", n)), find(("v", v))
        if a != b:
            parent[a] = b
    groups = {}
    for n, _ in links:
        groups.setdefault(find(("n", n)), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(links, "node bigint, value string")
    got = {r.node: r.component for r in shared_value_components(df, "node", "value").collect()}
    assert got == want


def test_pages_concatenate_to_whole_extract(spark):
    rows = [(k, f"V{k % 7}", None if k % 11 == 0 else f"name {k % 5}", "CO", None) for k in range(1, 58)]
    vendors = spark.createDataFrame(rows, TABLES["ap_vendors"])
    whole = [r.vendor_key for r in E.extract_vendors(vendors).orderBy(
        F.col("vendor_name").asc_nulls_first(), F.col("vendor_id").asc_nulls_first(), "vendor_key").collect()]
    pages = []
    for p in range(1, 5):
        pages += [r.vendor_key for r in E.vendors_page(vendors, clamp_page(p, 20)).orderBy("position").collect()]
    assert pages == whole
    assert clamp_page("x", "0") == clamp_page(1, 100)
    assert clamp_page(-3, 9999).size == 500
    assert clamp_page(1, 10, offset=25).page == 3


def test_gl_versions_and_current_active(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        (1, "CO", "100", "old active", 1, t1), (2, "co ", "100", "new inactive", 2, t2),
        (3, "CO", "200", "tie low", 1, t1), (4, "CO", "200", "tie high", 1, t1),
        (5, "CO", "300", "undated active", 1, None), (6, "CO", "300", "dated active", 1, t1),
        (7, None, "400", "no company", 1, t1),
    ]
    gl = spark.createDataFrame(rows, TABLES["gl_accounts"])
    assert sorted(r.gl_account_key for r in E.extract_gl_accounts(gl).collect()) == [4, 5, 6, 7]
    v = {r.gl_account_key: (r.is_current, r.versions, r.version_rank) for r in E.gl_account_versions(gl).collect()}
    assert v[1] == (False, 2, 2) and v[2] == (True, 2, 1) and v[3] == (False, 2, 2) and v[5] == (True, 1, 1)
    page = E.gl_accounts_page(gl, clamp_page(1, 2, 500, 1000)).collect()
    assert len(page) == 2 and page[0].total_count == 4 and page[0].total_pages == 2


def test_invoice_lines_repeat_per_distribution(spark):
    vouchers = spark.createDataFrame(
        [(1, "CO", 1, "INV-1 ", "INV-1", 401, None, None, None, None, None, None, None, D(5), 2, None, None, None)], TABLES["vouchers"]
    )
    vendors = spark.createDataFrame([(1, "V1", "Vendor", "CO", None)], TABLES["ap_vendors"])
    def d(k, g):
        return (k, g, D(1), D(1), D(1), D(0), D(0), D(0))

    po_lines = spark.createDataFrame([(10, 100, 1, 7, "x", D(0), D(5), [d(1, 50), d(2, 51)])], TABLES["po_lines"])
    vl = spark.createDataFrame(
        [(1000, 1, 1, 10, None, 7, "a", None, D(0), D(0), None, D(5), None, 2, None, "CO"),
         (1001, 1, 2, None, None, None, "freight", None, D(2), D(2), None, D(4), None, 1, None, "CO")],
        TABLES["voucher_lines"],
    )
    gl = spark.createDataFrame([(50, "CO", "6000", " Supplies ", 1, None)], TABLES["gl_accounts"])
    rows = E.extract_invoice_lines(vouchers, vendors, vl, po_lines, gl).collect()
    got = sorted((r.voucher_line_key, r.dist_key, r.gl_account_number, r.calculated_invoice_quantity) for r in rows)
    assert [g[:3] for g in got] == [(1000, 1, "6000"), (1000, 2, None), (1001, None, None)]
    assert got[0][3] is None and float(got[2][3]) == 2.0
    nested = E.extract_invoices_with_lines(
        vouchers, vendors, vl, po_lines, spark.createDataFrame([], TABLES["purchase_orders"]),
        spark.createDataFrame([], TABLES["receipts"]), gl,
    ).collect()[0]
    assert [ln.voucher_line_key for ln in nested.lines] == [1000, 1000, 1001]


def test_resend_chain_positions(spark):
    from ledgerflow.operators.identity import invoice_resend_chains

    # Made-up payloads: one invoice resent many times with a changing vendor key, one pair, one single.
    rows = []
    for pid in range(10, 70, 3):
        rows.append((pid, f'{{"invoiceNumber": " inv-7 ", "vendorId": "V", "vendorKey": {pid}}}'))
    rows += [(100, '{"invoiceNumber": "X", "vendorKey": 1}'), (5, '{"invoiceNumber": "x", "vendorKey": 1}'), (7, '{"invoiceNumber": "solo", "vendorId": "Q"}')]
    df = spark.createDataFrame(rows, "payload_id bigint, raw string").select(
        "payload_id", F.lit("2024-01-01").cast("timestamp_ntz").alias("received_at"), F.lit("f").alias("source_file"), "raw")
    got = {r.payload_id: (r.chain_id, r.chain_size, r.position) for r in invoice_resend_chains(df).collect()}
    big = sorted(range(10, 70, 3))
    for i, pid in enumerate(big, 1):
        assert got[pid] == (10, len(big), i)
    assert got[5] == (5, 2, 1) and got[100] == (5, 2, 2) and 7 not in got


def test_latest_per_key_equals_anti_join_with_hot_key(spark):
    from ledgerflow.functions.tables import latest_per_key

    rng = random.Random(11)
    rows = []
    for k in range(600):
        company = "HOT" if k % 3 == 0 else rng.choice(["A", "b ", "B", None])
        number = "1" if k % 3 == 0 else rng.choice(["10", "11", "12 ", None])
        when = None if k % 17 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 5))
        rows.append((k, company, number, "d", 1, when))
    gl = spark.createDataFrame(rows, TABLES["gl_accounts"])
    got = {r.gl_account_key for r in latest_per_key(gl, E.gl_version_keys(), "updated_at", "gl_account_key").collect()}

    def key(r):
        return None if r[1] is None or r[2] is None else (r[1].rstrip().upper(), r[2].rstrip().upper())

    want = set()
    for r in rows:
        if key(r) is None or r[5] is None:
            want.add(r[0])
            continue
        beaten = any(
            key(o) == key(r) and o[5] is not None and (o[5] > r[5] or (o[5] == r[5] and o[0] > r[0])) for o in rows
        )
        if not beaten:
            want.add(r[0])
    assert got == want


def test_vendor_clusters_equal_union_find(spark, data_dir):
    import re
    import unicodedata

    from ledgerflow.operators.identity import vendor_identity_clusters
    from ledgerflow.sources.tables import read_table

    vendors = read_table(spark, f"{data_dir}/odd", "ap_vendors")
    rows = vendors.collect()
    ws = r"[\s   -     　﻿]+"

    def nid(v):
        t = re.sub(f"^{ws}|{ws}$", "", v or "")
        return t.upper() or None

    def nname(v):
        if v is None:
            return None
        t = re.sub(ws, " ", unicodedata.normalize("NFKC", v.lower())).strip(" ")
        return t or None

    parent = {r.vendor_key: r.vendor_key for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for r in rows:
        for value in (("I", nid(r.vendor_id)), ("N", nname(r.vendor_name))):
            if value[1] is None:
                continue
            if value in first:
                a, b = find(first[value]), find(r.vendor_key)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[value] = r.vendor_key
    members = {}
    for k in parent:
        members.setdefault(find(k), []).append(k)
    want = {k: (min(m), len(m)) for m in members.values() for k in m}
    got = {r.vendor_key: (r.cluster_id, r.cluster_size) for r in vendor_identity_clusters(vendors).collect()}
    assert got == want


def test_prefilter_keeps_every_partner(spark):
    from ledgerflow.functions.prefilter import with_probable_partner

    rows = spark.range(20_000).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    keys = spark.range(0, 20_000, 50).withColumnRenamed("id", "k")
    got = with_probable_partner(rows, keys, "k")
    assert got.columns == ["k", "v"] and got.join(keys, "k").count() == 400 and got.count() < 500
