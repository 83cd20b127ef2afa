"""Rules that are easy to lose: exact money, far pages, unreadable stores, shared folders."""

from datetime import datetime
from decimal import Decimal


from ledgerflow.functions.tables import clamp_page, paginate
from ledgerflow.operators import intake
from ledgerflow.sources.tables import Tables


def test_page_far_past_the_end_is_empty(spark):
    page = paginate(spark.range(10), ["id"], clamp_page(100_000_000, 500))
    assert page.columns == ["id", "position"] and page.count() == 0


def _payloads(spark, texts):
    rows = [(i, datetime(2026, 1, 1), "f", text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "payload_id long, received_at timestamp_ntz, source_file string, raw string")


def _invoice(total, *amounts):
    """An invoice made up for the test; amounts are JSON texts."""
    lines = ", ".join(f'{{"lineType": "FREIGHT", "glAccountKey": 1, "lineAmount": {a}}}' for a in amounts)
    head = '"invoiceType": "TWO_WAY", "invoiceNumber": "N1", "vendorId": "V", "invoiceDate": "2026-01-01", "dueDate": "2026-02-01"'
    return f'{{{head},  "totalAmount": {total}, "lines": [{lines}]}}'


def test_payload_is_one_json_value(spark):
    texts = {
        '{"a":1}': "object",
        ' {"a":1}\n': "object",
        '[ {"a":[1]} ]': "wrapped",
        '{"a":1} trailing': "malformed",
        '{"a":1}{"b":2}': "malformed",
        '{"a":1},{"b":2}': "malformed",
        '{"a":1}] x': "malformed",
        '{"a":1,"a":2}': "malformed",
        "": "malformed",
        "null": "not_object",
        "7": "not_object",
        "[1]": "bad_array",
        "[]": "bad_array",
    }
    found = intake.parse_invoices(_payloads(spark, texts)).orderBy("payload_id").collect()
    assert [r.shape for r in found] == list(texts.values())


def test_totals_are_compared_with_all_their_decimals(spark):
    texts = [_invoice("10.01", "9.99996"), _invoice("10.01", "10"), _invoice("1e20", "100000000000000000000"), _invoice("1", "true")]
    assert [r.errors for r in intake.validate_invoices(_payloads(spark, texts)).orderBy("payload_id").collect()] == [
        ["total_mismatch"], [], [], ["total_mismatch"]
    ]
    close = [_invoice("10.01", "9.99999999999"), _invoice("0.31", "0.1", "0.20000000000000001"), _invoice("0.30999999999999999", "0.29999999999999998", "1e-17"), _invoice("1e20", "1e20", "0.01", "0.001")]
    assert [r.errors for r in intake.validate_invoices(_payloads(spark, close)).orderBy("payload_id").collect()] == [["total_mismatch"], [], [], ["total_mismatch"]]
    big = _invoice("5", "900000000000000", "900000000000000")
    rows = intake.reconcile_totals(_payloads(spark, [big, *texts])).orderBy("payload_id").collect()
    assert [(r.line_sum, r.mismatch) for r in rows] == [
        (None, True), (Decimal("10.0000"), True), (Decimal("10.0000"), False), (None, None), (Decimal("0.0000"), True)
    ]


def test_amount_too_large_is_unstorable_and_text_is_kept(spark, data_dir):
    staged = Tables(spark, f"{data_dir}/sf0.001").staged_invoices.limit(0)
    good = _invoice("2.50", "2.50")
    texts = [_invoice("1e20", "1e20"), good, f" [ {good.replace('N1', 'N2')} ] "]
    rows = intake.intake_verdicts(_payloads(spark, texts), staged).orderBy("payload_id").collect()
    assert [r.verdict for r in rows] == ["unstorable", "received", "received"]
    assert [r.raw_payload for r in rows[1:]] == [good, good.replace("N1", "N2")]
