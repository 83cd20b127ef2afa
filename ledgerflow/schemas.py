"""Declared schemas of every table the jobs read or write.

Schemas are never inferred: readers pass these to ``spark.read.schema`` so a
scan fails fast on a drifted file instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
QTY = DecimalType(19, 4)
IMPORT_MONEY = DecimalType(15, 2)
IMPORT_QTY = DecimalType(16, 8)
TS = TimestampNTZType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AP_VENDORS = _struct(
    ("vendor_key", LongType()),
    ("vendor_id", StringType()),
    ("vendor_name", StringType()),
    ("company_id", StringType()),
    ("updated_at", TS),
)

GL_ACCOUNTS = _struct(
    ("gl_account_key", LongType()),
    ("company_id", StringType()),
    ("account_no", StringType()),
    ("description", StringType()),
    ("status", IntegerType()),
    ("updated_at", TS),
)

PURCHASE_ORDERS = _struct(
    ("po_key", LongType()),
    ("vendor_key", LongType()),
    ("company_id", StringType()),
    ("tran_id", StringType()),
    ("tran_date", TS),
)

PO_LINE_DIST = _struct(
    ("dist_key", LongType()),
    ("gl_account_key", LongType()),
    ("qty_ordered", QTY),
    ("qty_received", QTY),
    ("qty_invoiced", QTY),
    ("qty_open_to_receive", QTY),
    ("qty_returned_credit", QTY),
    ("qty_returned_replacement", QTY),
)

PO_LINES = _struct(
    ("po_line_key", LongType()),
    ("po_key", LongType()),
    ("line_no", IntegerType()),
    ("item_key", LongType()),
    ("description", StringType()),
    ("unit_cost", MONEY),
    ("ext_amt", MONEY),
    ("dists", ArrayType(PO_LINE_DIST)),
)

RECEIPT_LINE = _struct(
    ("receipt_line_key", LongType()),
    ("seq_no", IntegerType()),
    ("po_line_key", LongType()),
    ("unit_cost", MONEY),
    ("tax_amt", MONEY),
)

RECEIPTS = _struct(
    ("receipt_key", LongType()),
    ("vendor_key", LongType()),
    ("company_id", StringType()),
    ("tran_id", StringType()),
    ("tran_date", TS),
    ("lines", ArrayType(RECEIPT_LINE)),
)

VOUCHERS = _struct(
    ("voucher_key", LongType()),
    ("company_id", StringType()),
    ("vendor_key", LongType()),
    ("tran_id", StringType()),
    ("tran_no", StringType()),
    ("tran_type", IntegerType()),
    ("tran_date", TS),
    ("post_date", TS),
    ("receipt_date", TS),
    ("due_date", TS),
    ("tran_amt", MONEY),
    ("purch_amt", MONEY),
    ("tran_amt_hc", MONEY),
    ("balance", MONEY),
    ("status", IntegerType()),
    ("comment", StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

MANUAL_VOUCHERS = _struct(
    ("voucher_key", LongType()),
    ("company_id", StringType()),
    ("vendor_key", LongType()),
    ("tran_id", StringType()),
    ("tran_no", StringType()),
    ("tran_date", TS),
    ("due_date", TS),
    ("tran_amt", MONEY),
    ("balance", MONEY),
    ("status", IntegerType()),
    ("created_at", TS),
)

VOUCHER_LINES = _struct(
    ("voucher_line_key", LongType()),
    ("voucher_key", LongType()),
    ("seq_no", IntegerType()),
    ("po_line_key", LongType()),
    ("receipt_line_key", LongType()),
    ("item_key", LongType()),
    ("description", StringType()),
    ("ext_comment", StringType()),
    ("unit_cost", MONEY),
    ("unit_cost_exact", MONEY),
    ("unit_measure_key", LongType()),
    ("ext_amt", MONEY),
    ("tax_class_key", LongType()),
    ("match_status", IntegerType()),
    ("return_type", IntegerType()),
    ("target_company_id", StringType()),
)

INVOICE_PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("received_at", TS),
    ("source_file", StringType()),
    ("raw", StringType()),
)

STAGED_LINE = _struct(
    ("line_id", LongType()),
    ("line_number", IntegerType()),
    ("line_type", StringType()),
    ("item_key", LongType()),
    ("item_id", StringType()),
    ("unit_cost", MONEY),
    ("quantity", QTY),
    ("unit_measure", StringType()),
    ("line_amount", MONEY),
    ("po_key", LongType()),
    ("po_number", StringType()),
    ("po_line_key", LongType()),
    ("po_line_number", IntegerType()),
    ("rcvr_line_key", LongType()),
    ("description", StringType()),
    ("s_tax_class_key", LongType()),
    ("department", StringType()),
    ("cost_center", StringType()),
    ("gl_account_key", LongType()),
    ("gl_account_number", StringType()),
    ("gl_account_description", StringType()),
    ("qty_ordered", QTY),
    ("qty_received", QTY),
    ("qty_invoiced", QTY),
    ("qty_open_to_receive", QTY),
    ("qty_returned_credit", QTY),
    ("qty_returned_replacement", QTY),
    ("created_at", TS),
)

STAGED_INVOICES = _struct(
    ("staging_id", LongType()),
    ("invoice_type", StringType()),
    ("invoice_number", StringType()),
    ("vendor_key", LongType()),
    ("vendor_id", StringType()),
    ("company_id", StringType()),
    ("invoice_date", DateType()),
    ("export_date", DateType()),
    ("due_date", DateType()),
    ("memo", StringType()),
    ("source_url", StringType()),
    ("currency", StringType()),
    ("total_amount", MONEY),
    ("raw_payload", StringType()),
    ("status", StringType()),
    ("message", StringType()),
    ("session_key", LongType()),
    ("voucher_key", LongType()),
    ("created_at", TS),
    ("processed_at", TS),
    ("lines", ArrayType(STAGED_LINE)),
)

IMPORT_ATTEMPTS = _struct(
    ("session_key", LongType()),
    ("attempt", IntegerType()),
    ("result_code", IntegerType()),
    ("result_message", StringType()),
    ("failed_records", IntegerType()),
    ("return_value", IntegerType()),
    ("attempted_at", TS),
)

IMPORT_LOG = _struct(
    ("session_key", LongType()),
    ("entry_no", IntegerType()),
    ("status", StringType()),
    ("entity_id", StringType()),
    ("column_id", StringType()),
    ("column_value", StringType()),
    ("comment", StringType()),
)

VOUCHER_TRAIL = _struct(
    ("source_table", StringType()),
    ("voucher_key", LongType()),
    ("company_id", StringType()),
    ("tran_no", StringType()),
    ("tran_id", StringType()),
    ("tran_type", IntegerType()),
    ("tran_amt_hc", MONEY),
    ("voucher_no", StringType()),
    ("tran_status", IntegerType()),
)

COMPANIES = _struct(
    ("company_id", StringType()),
    ("company_name", StringType()),
)

CUSTOMERS = _struct(
    ("customer_key", LongType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("company_id", StringType()),
    ("updated_at", TS),
)

AR_INVOICES = _struct(
    ("invoice_key", LongType()),
    ("customer_key", LongType()),
    ("tran_id", StringType()),
    ("tran_date", TS),
    ("due_date", TS),
    ("tran_amt", MONEY),
    ("balance", MONEY),
    ("status", IntegerType()),
    ("updated_at", TS),
)

# Append-only status history of staged invoices; the current state of an
# invoice is folded from its events (see operators.reconcile.invoice_status).
STATUS_EVENTS = _struct(
    ("staging_id", LongType()),
    ("event_seq", LongType()),
    ("status", StringType()),
    ("session_key", LongType()),
    ("voucher_key", LongType()),
    ("message", StringType()),
    ("processed_at", TS),
)

IMPORT_SESSIONS = _struct(
    ("session_key", LongType()),
    ("company_id", StringType()),
    ("process_mode", IntegerType()),
    ("process_no", IntegerType()),
    ("finished_at", TS),
    ("session_type", IntegerType()),
    ("step_key", LongType()),
    ("started_at", TS),
    ("user_id", StringType()),
)

COMPANY_SETUP = _struct(
    ("company_id", StringType()),
    ("source_system", IntegerType()),
    ("link_key", LongType()),
    ("source_version", StringType()),
)

TABLES: dict[str, StructType] = {
    "ap_vendors": AP_VENDORS,
    "ap_vendors_prev": AP_VENDORS,
    "gl_accounts": GL_ACCOUNTS,
    "purchase_orders": PURCHASE_ORDERS,
    "po_lines": PO_LINES,
    "receipts": RECEIPTS,
    "vouchers": VOUCHERS,
    "manual_vouchers": MANUAL_VOUCHERS,
    "voucher_lines": VOUCHER_LINES,
    "invoice_payloads": INVOICE_PAYLOADS,
    "staged_invoices": STAGED_INVOICES,
    "import_attempts": IMPORT_ATTEMPTS,
    "import_log": IMPORT_LOG,
    "voucher_trail": VOUCHER_TRAIL,
    "companies": COMPANIES,
    "customers": CUSTOMERS,
    "ar_invoices": AR_INVOICES,
    "status_events": STATUS_EVENTS,
    "import_sessions": IMPORT_SESSIONS,
    "company_setup": COMPANY_SETUP,
}

__all__ = [
    "MONEY",
    "QTY",
    "IMPORT_MONEY",
    "IMPORT_QTY",
    "TABLES",
]
