"""Checks before payment on vouchers and orders made up for these tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerflow.operators import matching as M
from ledgerflow.schemas import TABLES


def voucher(key, vendor, number, day, amount, time="00:00:00"):
    date = datetime.fromisoformat(f"2026-01-01 {time}") + timedelta(days=day)
    return {"voucher_key": key, "vendor_key": vendor, "tran_id": number, "tran_date": date, "tran_amt": Decimal(amount), "balance": Decimal(1)}


def frame(spark, rows, table):
    names = TABLES[table].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLES[table])


def by_pairs(tables, max_days=14):
    every = [(s, v, v["tran_id"].strip(" ").upper(), v["tran_date"].date()) for s, rows in tables.items() for v in rows if v["tran_amt"] > 0]
    out = {}
    for s, v, number, day in every:
        twins = [(abs((d - day).days), w["voucher_key"], t) for t, w, n, d in every if (w["vendor_key"], w["tran_amt"]) == (v["vendor_key"], v["tran_amt"]) and n != number and abs((d - day).days) <= max_days]
        if twins:
            _, key, source = min(twins)
            out[s, v["voucher_key"]] = (len(twins), source, key)
    return out


def risks(spark, tables):
    df = M.duplicate_payment_risk(frame(spark, tables["vouchers"], "vouchers"), frame(spark, tables["manual_vouchers"], "manual_vouchers"))
    return {(r.source, r.voucher_key): (r.twins, r.nearest_source, r.nearest_key) for r in df.collect()}


def test_twins_by_hand(spark):
    tables = {
        "vouchers": [voucher(1, 1, "A1", 0, 5, "23:59:59"), voucher(2, 1, " a1 ", 1, 5), voucher(3, 1, "B", 14, 5), voucher(4, 2, "C", 0, 5), voucher(5, 1, "D", 0, -5), voucher(6, 1, "E", 0, -5)],
        "manual_vouchers": [voucher(3, 1, "A1-2", 14, 5)],
    }
    assert risks(spark, tables) == {
        ("vouchers", 1): (2, "manual_vouchers", 3),
        ("vouchers", 2): (2, "manual_vouchers", 3),
        ("vouchers", 3): (3, "manual_vouchers", 3),
        ("manual_vouchers", 3): (3, "vouchers", 3),
    }


def test_standing_charges_equal_a_search_over_pairs(spark):
    rng = random.Random(2)
    make = lambda keys: [voucher(k, rng.choice([1, 1, 1, 2]), f"N{rng.randrange(60)}{rng.choice(['', ' '])}", rng.randrange(90), rng.choice([100, 100, 7])) for k in keys]
    tables = {"vouchers": make(range(400)), "manual_vouchers": make(range(300, 420))}
    assert risks(spark, tables) == by_pairs(tables)


def test_three_way_match_by_hand(spark):
    line = lambda i, po, receipt, quantity, cost=2, amount=1: {"line_id": i, "line_type": "PO_MATCHED", "po_line_key": po, "rcvr_line_key": receipt, "quantity": quantity, "unit_cost": cost, "line_amount": amount}
    lines = [line(1, 10, 100, 3), line(2, 10, 100, 4), line(3, 10, 100, 5, amount=-1), line(4, 11, 100, 1, cost=3), line(5, None, 100, 1), line(6, 99, None, 1), line(7, 12, None, None, cost=None)]
    invoices = [
        {"staging_id": 1, "vendor_key": 1, "status": "READY", "lines": lines},
        {"staging_id": 2, "vendor_key": 2, "status": "PUSHED", "lines": [line(8, 12, 101, 0)]},
        {"staging_id": 3, "vendor_key": 1, "status": "IMPORTED", "lines": [line(9, 10, 100, 99)]},
    ]

    def typed(value, kind):
        if kind.typeName() == "array":
            return [typed(v, kind.elementType) for v in value]
        if kind.typeName() == "struct":
            return tuple(typed(value.get(f.name), f.dataType) for f in kind)
        return Decimal(value) if value is not None and kind.typeName() == "decimal" else value

    table = lambda rows, name: spark.createDataFrame([typed(r, TABLES[name]) for r in rows], TABLES[name])
    dist = lambda received, invoiced: {"qty_received": received, "qty_invoiced": invoiced}
    po_lines = [{"po_line_key": 10, "po_key": 1, "unit_cost": 2, "dists": [dist(2, None), dist(1, 1)]}, {"po_line_key": 11, "po_key": 1, "unit_cost": 2, "dists": [dist(1, 0)]}, {"po_line_key": 12, "po_key": 5, "unit_cost": None, "dists": []}]
    receipts = [{"receipt_key": 1, "lines": [{"receipt_line_key": 100, "po_line_key": 10}, {"receipt_line_key": 101, "po_line_key": 12}]}]
    df = M.three_way_match(table(invoices, "staged_invoices"), table(po_lines, "po_lines"), table([{"po_key": 1, "vendor_key": 1}], "purchase_orders"), table(receipts, "receipts"))
    got = {r.line_id: (r.billed_qty, r.open_qty, r.issues) for r in df.collect()}
    assert got == {1: (2, 2, []), 2: (2, 2, []), 3: (2, 2, []), 4: (1, 1, ["no_receipt", "price"]), 5: (None, None, ["no_po_line"]), 6: (None, None, ["no_po_line"]), 7: (0, 0, ["no_receipt"]), 8: (0, 0, [])}


def test_swapped_extracts_swap_old_and_new(spark):
    schema = "vendor_key long, vendor_id string, vendor_name string, company_id string"
    a = spark.createDataFrame([(1, "V1 ", "Ä", "C"), (2, "v2", "B", "C"), (3, "X", "X", "X")], schema)
    b = spark.createDataFrame([(1, "V1", " Ä", "C"), (2, "V2", "B", "D"), (4, "X", "X", "X")], schema)
    assert [tuple(r) for r in M.vendor_master_changes(a, b).collect()] == [(2, ["vendor_id", "company_id"], "v2", "V2", "B", "B", "C", "D")]
    assert [tuple(r) for r in M.vendor_master_changes(b, a).collect()] == [(2, ["vendor_id", "company_id"], "V2", "v2", "B", "B", "D", "C")]
