"""Intake rules on small hand-made payloads (all invoices here are made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import intake as I
from ledgerflow.schemas import TABLES

TS = "2024-03-01 10:00:00"


def payloads(spark, items):
    """items: list of (payload_id, raw text or dict)."""
    rows = [(pid, raw if isinstance(raw, str) else json.dumps(raw)) for pid, raw in items]
    df = spark.createDataFrame(rows, "payload_id bigint, raw string")
    return df.select("payload_id", F.lit(TS).cast("timestamp_ntz").alias("received_at"), F.lit("inbox/t.json").alias("source_file"), "raw")


def empty_store(spark):
    return spark.createDataFrame([], TABLES["staged_invoices"])


def po_invoice(**over):
    inv = {
        "invoiceType": "PO_MATCHED", "invoiceNumber": "INV-1", "vendorId": "V1", "companyId": "CO1",
        "invoiceDate": "2024-02-01", "dueDate": "2024-03-01", "totalAmount": 175,
        "lines": [
            {"lineType": "PO_MATCHED", "quantity": 4, "unitCost": 25, "lineAmount": 100, "glAccountKey": 7, "poLineKey": 11, "rcvrLineKey": 21},
            {"lineType": "ADDITIONAL_CHARGE", "lineAmount": 75, "glAccountKey": 8},
        ],
    }
    inv.update(over)
    return inv


def errors_of(spark, items):
    out = I.validate_invoices(payloads(spark, items)).collect()
    return {r.payload_id: list(r.errors) for r in out}


def test_po_invoice_is_valid(spark):
    assert errors_of(spark, [(1, po_invoice())]) == {1: []}


def test_two_way_single_charge_is_valid(spark):
    inv = {"invoiceType": "TWO_WAY", "invoiceNumber": "A-2", "vendorKey": 5, "invoiceDate": "2024-02-01",
           "dueDate": "2024-03-01", "totalAmount": 125, "lines": [{"lineAmount": 125, "glAccountKey": 3}]}
    assert errors_of(spark, [(1, inv)]) == {1: []}


def test_shapes(spark):
    items = [
        (1, json.dumps([po_invoice()])), (2, "[]"), (3, json.dumps([po_invoice(), po_invoice()])),
        (4, '{"a": 1, "a": 2}'), (5, "42"), (6, '{"invoiceNumber": "x"'), (7, "[5]"), (8, json.dumps(po_invoice())),
    ]
    got = {r.payload_id: (r.shape, r.accepted) for r in I.parse_invoices(payloads(spark, items)).collect()}
    assert got == {
        1: ("wrapped", True), 2: ("bad_array", False), 3: ("bad_array", False), 4: ("malformed", False),
        5: ("not_object", False), 6: ("malformed", False), 7: ("bad_array", False), 8: ("object", True),
    }


def test_invoice_type_aliases(spark):
    items = [(i, po_invoice(invoiceType=t)) for i, t in enumerate([" 2 way", "non-po", "3-way", "", "Three Way", "weird-type"], 1)]
    got = {r.payload_id: r.invoice_type for r in I.normalize_invoices(payloads(spark, items)).collect()}
    assert got == {1: "TWO_WAY", 2: "TWO_WAY", 3: "PO_MATCHED", 4: "PO_MATCHED", 5: "PO_MATCHED", 6: "WEIRD_TYPE"}


def test_tariff_line_is_not_an_alias(spark):
    inv = po_invoice(lines=[{"lineType": "TARIFF", "lineAmount": 175, "glAccountKey": 1}])
    assert errors_of(spark, [(1, inv)])[1] == ["line[0].line_type"]


def test_untyped_po_line_needs_quantity_cost_and_receipt(spark):
    inv = po_invoice(totalAmount=10, lines=[{"lineAmount": 10, "glAccountKey": 1, "poLineKey": 5}])
    assert errors_of(spark, [(1, inv)])[1] == ["line[0].quantity", "line[0].unit_cost", "line[0].rcvr_line_key"]
    lines = I.classify_lines(payloads(spark, [(1, inv)])).collect()
    assert lines[0].line_type == "PO_MATCHED"
    assert lines[0].description == "Invoice line for invoice INV-1"


def test_classifying_lines_reads_each_payload_once(spark):
    """Lines of every shape are classified, and the plan has one parser, whatever it filters on."""
    lines = [{"lineType": " misc-charge ", "description": " own "}, {"lineType": "Tariff"}, {"rcvrLineKey": 3}, 7, None, {"lineType": ""}]
    items = [(1, po_invoice(memo=None, lines=lines)), (2, po_invoice(memo=" m ", lines=[{}])), (3, po_invoice(lines=[])), (4, po_invoice(lines="x")), (5, [1])]
    out = I.classify_lines(payloads(spark, items))
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 0, "ADDITIONAL_CHARGE", "own"),
        (1, 1, "TARIFF", "Tariff for invoice INV-1"),
        (1, 2, "PO_MATCHED", "Invoice line for invoice INV-1"),
        *[(1, i, "ADDITIONAL_CHARGE", "Invoice line for invoice INV-1") for i in (3, 4, 5)],
        (2, 0, "ADDITIONAL_CHARGE", "m"),
    ]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def test_each_required_field(spark):
    cases = {
        1: ("invoiceNumber", "invoice_number"), 2: ("invoiceDate", "invoice_date"), 3: ("dueDate", "due_date"),
        4: ("totalAmount", "total"), 5: ("lines", "lines"),
    }
    items = []
    for pid, (field, _) in cases.items():
        inv = po_invoice()
        del inv[field]
        items.append((pid, inv))
    inv = po_invoice()
    del inv["vendorId"]
    items.append((6, inv))
    items.append((7, po_invoice(exportDate="03/01/2024")))
    got = errors_of(spark, items)
    for pid, (_, code) in cases.items():
        assert code in got[pid], (pid, got[pid])
    assert got[4] == ["total", "total_mismatch"]
    assert got[5] == ["lines"]
    assert got[6] == ["vendor"]
    assert got[7] == ["export_date"]


def test_empty_lines_and_total(spark):
    assert errors_of(spark, [(1, po_invoice(lines=[], totalAmount=10))])[1] == ["lines", "total_mismatch"]


def test_one_cent_tolerance_is_exact(spark):
    def inv(amount):
        return po_invoice(totalAmount=100.00, lines=[{"lineType": "NON_PO", "lineAmount": amount, "glAccountKey": 1}])

    got = errors_of(spark, [(1, inv(100.01)), (2, inv(100.02))])
    assert got == {1: [], 2: ["total_mismatch"]}
    tot = {r.payload_id: r.mismatch for r in I.reconcile_totals(payloads(spark, [(1, inv(100.01)), (2, inv(100.02))])).collect()}
    assert tot == {1: False, 2: True}


def test_numeric_strings_count_as_numbers(spark):
    inv = po_invoice(totalAmount="175.00")
    inv["lines"][0]["quantity"] = "4"
    assert errors_of(spark, [(1, inv)]) == {1: []}


def verdicts(spark, items, store=None):
    v = I.intake_verdicts(payloads(spark, items), store if store is not None else empty_store(spark))
    return {r.payload_id: r for r in v.select(*I.VERDICT_COLUMNS).collect()}


def test_same_key_invalid_valid_invalid(spark):
    bad = po_invoice(totalAmount=1)
    got = verdicts(spark, [(1, bad), (2, po_invoice()), (3, bad)])
    assert [got[i].verdict for i in (1, 2, 3)] == ["invalid", "received", "duplicate"]
    assert got[2].staging_id == 1 and got[2].line_count == 2


def test_vendor_key_only_never_duplicates(spark):
    inv = po_invoice(vendorKey=9)
    del inv["vendorId"]
    got = verdicts(spark, [(1, inv), (2, inv)])
    assert [got[1].verdict, got[2].verdict] == ["received", "received"]
    assert sorted([got[1].staging_id, got[2].staging_id]) == [1, 2]


def test_blank_number_is_unstorable(spark):
    got = verdicts(spark, [(1, po_invoice(invoiceNumber="   "))])
    assert got[1].verdict == "unstorable" and got[1].line_count == 0


def test_duplicate_of_store_and_ids_above_store(spark):
    store = spark.createDataFrame(
        [(40, "PO_MATCHED", " inv-1 ", None, "v1", "co1", "READY")],
        "staging_id bigint, invoice_type string, invoice_number string, vendor_key bigint, vendor_id string, company_id string, status string",
    )
    full = store
    for f in TABLES["staged_invoices"].fields:
        if f.name not in store.columns:
            full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    full = full.select(*TABLES["staged_invoices"].fieldNames())
    got = verdicts(spark, [(1, po_invoice()), (2, po_invoice(invoiceNumber="INV-2"))], full)
    assert got[1].verdict == "duplicate" and got[1].duplicate_of == 40
    assert got[2].verdict == "received" and got[2].staging_id == 41


def test_repeated_rows_count_once(spark):
    got = verdicts(spark, [(1, po_invoice()), (1, po_invoice())])
    assert len(got) == 1 and got[1].verdict == "received"


@pytest.mark.parametrize("ws", [" ", "﻿", "　", " \t"])
def test_unicode_white_space_is_trimmed(spark, ws):
    got = I.normalize_invoices(payloads(spark, [(1, po_invoice(invoiceNumber=f"{ws}INV-9{ws}"))])).collect()
    assert got[0].invoice_number == "INV-9"


def test_mixed_line_array_reads_object_elements(spark):
    inv = po_invoice(totalAmount=10, lines=[5, {"lineType": "NON_PO", "lineAmount": 10, "glAccountKey": 1}])
    got = errors_of(spark, [(1, inv)])[1]
    assert got == ["line[0].line_amount", "line[0].gl_account_key"]


def test_verdicts_equal_one_at_a_time_model(spark):
    import random

    rng = random.Random(21)
    items = []
    kinds = {}
    for pid in range(1, 121):
        kind = rng.choice(["ok", "ok", "ok", "invalid", "unstorable", "vendor_key_only"])
        num = f"N-{rng.randint(1, 12)}"
        inv = po_invoice(invoiceNumber=rng.choice([num, f" {num.lower()} "]))
        if kind == "invalid":
            inv["totalAmount"] = 1
        elif kind == "unstorable":
            inv["invoiceNumber"] = "   "
        elif kind == "vendor_key_only":
            del inv["vendorId"]
            inv["vendorKey"] = 4
        items.append((pid, inv))
        kinds[pid] = (kind, num.upper())
    got = verdicts(spark, items)
    # One-at-a-time model: arrival order, a key received once stays taken.
    taken = set()
    for pid in sorted(kinds):
        kind, key = kinds[pid]
        has_key = kind in ("ok", "invalid")
        if has_key and key in taken:
            want = "duplicate"
        elif kind == "invalid":
            want = "invalid"
        elif kind == "unstorable":
            want = "unstorable"
        else:
            want = "received"
            if has_key:
                taken.add(key)
        assert got[pid].verdict == want, (pid, kind, got[pid].verdict, want)
    received = sorted(p for p in kinds if got[p].verdict == "received")
    assert [got[p].staging_id for p in received] == list(range(1, len(received) + 1))
