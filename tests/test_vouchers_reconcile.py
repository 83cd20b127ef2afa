"""Voucher mapping, batching, reconciliation and status rules on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import reconcile as R
from ledgerflow.operators import vouchers as Vo
from ledgerflow.schemas import TABLES


def staged_rows(spark, rows, lines=None):
    """rows: dicts of staged header values; lines: {staging_id: [line dicts]}."""
    schema = TABLES["staged_invoices"]
    line_fields = schema["lines"].dataType.elementType.fieldNames()
    data = []
    for r in rows:
        d = {f: r.get(f) for f in schema.fieldNames()}
        d["lines"] = [{f: ln.get(f) for f in line_fields} for ln in (lines or {}).get(r["staging_id"], [])]
        data.append(d)
    return spark.createDataFrame(data, schema)


def test_header_mapping(spark):
    s = staged_rows(spark, [{"staging_id": 101, "invoice_number": "INV-1234567890123456", "total_amount": Decimal("2.6650"),
                             "invoice_date": dt.date(2024, 1, 2), "created_at": dt.datetime(2024, 1, 5, 8, 0), "vendor_id": "VENDOR-ABCDEFGHIJ"}])
    h = Vo.voucher_headers(s).collect()[0]
    assert h.voucher_no == "Q000000101" and h.tran_amt == Decimal("2.67") and h.currency == "USD"
    assert h.tran_no == "INV-12345678901" and h.post_date == dt.date(2024, 1, 5) and h.vendor_id == "VENDOR-ABCDE"
    assert h.comment == ""


def test_detail_credit_rules(spark):
    lines = {1: [
        {"line_id": 1, "line_amount": Decimal("-50"), "quantity": None, "unit_cost": Decimal("0"), "line_type": "ADDITIONAL_CHARGE"},
        {"line_id": 2, "line_amount": Decimal("50"), "quantity": Decimal("0"), "unit_cost": Decimal("0"), "line_type": "PO_MATCHED"},
        {"line_id": 3, "line_amount": Decimal("-50"), "quantity": Decimal("2"), "unit_cost": Decimal("-25"), "gl_account_key": 9},
    ]}
    s = staged_rows(spark, [{"staging_id": 1, "invoice_number": "X", "company_id": "ABCD"}], lines)
    gl = spark.createDataFrame([(9, "CO", "61-00-1", "d", 1, None)], TABLES["gl_accounts"])
    d = {r.line_id: r for r in Vo.voucher_details(s, gl).collect()}
    assert (d[1].quantity, d[1].unit_cost, d[1].match_status) == (Decimal("-1.00000000"), Decimal("50.00"), 1)
    assert (d[2].quantity, d[2].unit_cost, d[2].match_status) == (Decimal("1.00000000"), Decimal("0.00"), 2)
    assert (d[3].quantity, d[3].unit_cost, d[3].ext_amt) == (Decimal("2.00000000"), Decimal("25.00"), Decimal("-50.00"))
    assert d[3].gl_account_no == "61001" and d[3].target_company_id == "ABC" and d[3].seq_no == 1


def test_preflight_flags_shared_prefix(spark):
    rows = [
        {"staging_id": 1, "invoice_number": "ABCDEFGHIJKLMNO-1", "vendor_id": "V", "status": "PUSHED"},
        {"staging_id": 2, "invoice_number": "ABCDEFGHIJKLMNO-2", "vendor_id": "V", "status": "PUSHED"},
        {"staging_id": 3, "invoice_number": "OTHER", "vendor_id": "V", "status": "PUSHED"},
        {"staging_id": 4, "invoice_number": "NOVENDOR", "vendor_id": None, "status": "PUSHED"},
    ]
    s = staged_rows(spark, rows, {3: [{"line_id": 1, "line_amount": Decimal("1")}], 4: [{"line_id": 2, "line_amount": Decimal("1")}]})
    gl = spark.createDataFrame([], TABLES["gl_accounts"])
    got = {r.staging_id: r.code for r in Vo.import_preflight(s, gl).collect()}
    assert got == {1: -4, 2: -4, 3: 0, 4: -1}


def test_plan_batches_skips_pushed_without_session_and_isolates_blank_company(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        {"staging_id": 1, "status": "PUSHED", "session_key": None, "company_id": "A", "created_at": t},
        {"staging_id": 2, "status": "READY", "company_id": "  ", "created_at": t},
        {"staging_id": 3, "status": "READY", "company_id": "A ", "created_at": t, "export_date": dt.date(2024, 2, 1)},
        {"staging_id": 4, "status": "PUSHED", "session_key": 77, "company_id": "A", "created_at": t},
        {"staging_id": 5, "status": "IMPORTED", "company_id": "A", "created_at": t},
    ]
    got = {(r.group_company, r.resumed_session, r.blank_company): list(r.staging_ids) for r in Vo.plan_batches(staged_rows(spark, rows)).collect()}
    assert got == {(None, None, True): [2], ("A", None, False): [3], ("A", 77, False): [4]}


def trail(spark, rows):
    return spark.createDataFrame(rows, TABLES["voucher_trail"])


def test_verify_prefers_highest_key_and_ignores_vendor(spark):
    s = staged_rows(spark, [{"staging_id": 1, "invoice_number": "INV-1", "company_id": "CO", "status": "PUSHED"}])
    t = trail(spark, [
        ("LOG", 5, "CO", "INV-1", None, None, None, "Q000000001", 1),
        ("PENDING", 9, "co ", "inv-1", None, None, None, None, None),
    ])
    v = spark.createDataFrame([], TABLES["vouchers"])
    r = R.verify_vouchers(s, t, v).collect()[0]
    assert (r.voucher_key, r.matched_in, r.candidates) == (9, "PENDING", 2)


def test_failure_message_prefix_over_matches(spark):
    s = spark.createDataFrame([(1, 10, "INV-1")], "staging_id bigint, session_key bigint, tran_no string")
    log = spark.createDataFrame(
        [(10, 1, "ERROR", "INV-1", None, None, " first "), (10, 2, "ERROR", None, "TranNo", "INV-10", "second"),
         (10, 3, "INFO", "INV-2", None, None, "other"), (11, 1, "ERROR", "INV-1", None, None, "other session"),
         (10, 4, "INFO", "INV_1", None, None, "literal underscore")],
        TABLES["import_log"],
    )
    r = R.failure_messages(s, log).collect()[0]
    assert (r.log_rows, r.message) == (2, "first | second")
    none = R.failure_messages(spark.createDataFrame([(2, 12, "X")], "staging_id bigint, session_key bigint, tran_no string"), log).collect()[0]
    assert (none.log_rows, none.message) == (0, "no import log rows")


def test_log_prefixes_are_not_broadcast(spark):
    """They may be many times larger than the log that they are taken from."""
    names = "session_key, entry_no, status, entity_id, column_id, column_value, comment"
    log = spark.sql(f"select * from values (12L, 1, 'ERR', 'INV-77', 'x', 'y', 'first') as t({names})")  # Spark knows its size
    unmatched = spark.createDataFrame([(1, 12, "INV-7")], "staging_id bigint, session_key bigint, tran_no string")
    rows = R.matching_log_rows(unmatched, log)
    assert [(r.staging_id, r.comment) for r in rows.collect()] == [(1, "first")]
    prefix_join = [x for x in rows._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join [session_key" in x and "tran_no" in x]
    assert len(prefix_join) == 1 and "SortMergeJoin" in prefix_join[0]


def test_outcomes_deferred_and_failed(spark):
    rows = [
        {"staging_id": 1, "invoice_number": "A", "company_id": "C", "status": "PUSHED", "session_key": 1},
        {"staging_id": 2, "invoice_number": "B", "company_id": "C", "status": "PUSHED", "session_key": 2},
        {"staging_id": 3, "invoice_number": "C", "company_id": "C", "status": "PUSHED", "session_key": 3},
    ]
    att = [(1, 1, -20, "m", None, None, None), (1, 2, -20, "m", None, None, None), (1, 3, 1, "ok", None, None, None),
           (1, 3, 1, "ok", None, None, None)] + [(2, i, -20, "m", None, None, None) for i in range(1, 9)]
    attempts = spark.createDataFrame(att, TABLES["import_attempts"])
    empty_trail = spark.createDataFrame([], TABLES["voucher_trail"])
    empty_v = spark.createDataFrame([], TABLES["vouchers"])
    log = spark.createDataFrame([], TABLES["import_log"])
    out = {r.staging_id: r for r in R.reconcile_import_run(staged_rows(spark, rows), attempts, empty_trail, empty_v, log).collect()}
    assert (out[1].outcome, out[1].result_code, out[1].attempts) == ("IMPORT_FAILED", 1, 3)
    assert (out[2].outcome, out[2].result_code, out[2].attempts) == ("DEFERRED", -20, 8)
    assert out[3].outcome == "NO_ATTEMPT"
    summary = {r.session_key: r for r in R.import_summary(R.reconcile_import_run(staged_rows(spark, rows), attempts, empty_trail, empty_v, log)).collect()}
    assert summary[None].pushed == 3 and summary[None].failed == 1 and summary[None].deferred == 1 and summary[None].no_attempt == 1


def test_status_columns_take_latest_non_null(spark):
    s = staged_rows(spark, [{"staging_id": 1, "status": "PUSHED", "session_key": 5, "message": "pushed"}])
    ev = spark.createDataFrame(
        [(1, 1, "IMPORT_FAILED", None, None, "failed", dt.datetime(2024, 1, 2))], TABLES["status_events"]
    )
    r = R.invoice_status(s, ev).collect()[0]
    assert (r.status, r.session_key, r.message) == ("IMPORT_FAILED", 5, "failed")


def test_requeue_twice(spark):
    s = staged_rows(spark, [{"staging_id": 1, "status": "IMPORT_FAILED", "session_key": 5}])
    ids = spark.createDataFrame([(1,), (1,), (0,), (99,)], "requested_id bigint")
    report, events = R.requeue_invoices(ids, R.invoice_status(s), F.lit("2024-01-01"))
    got = {r.requested_id: (r.result, r.previous_status) for r in report.collect()}
    assert got == {1: ("requeued", "IMPORT_FAILED"), 0: ("invalid_id", None), 99: ("not_found", None)}
    report2, _ = R.requeue_invoices(ids, R.invoice_status(s, events), F.lit("2024-01-02"))
    assert {r.requested_id: r.previous_status for r in report2.collect()}[1] == "READY"
    assert R.invoice_status(s, events).collect()[0].session_key == 5
