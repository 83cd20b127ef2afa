"""Voucher preparation: pick staged invoices, batch them, map them to the ERP import layout.

The import run is bounded by ``batch_size`` (the number of invoices one run
takes), so batch planning works on a top-k of the eligible invoices. The
mapping itself (headers and details) is a projection over any number of
staged invoices and their nested lines, with one lookup join to the chart of
accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import clean_text, js_trim, left

# Fixed values of a new import session and of every import row.
NEW_SESSION = {"process_mode": 1, "process_no": 0, "session_type": 0, "step_key": 2200900, "user_id": "admin"}
TAX_SCHEDULE = "001"
TAX_CLASS = "Nontaxable"


def voucher_no(staging_id: Column) -> Column:
    """'Q' and the staging id zero-padded to 9 digits (longer ids keep all digits)."""
    return F.when(staging_id.isNotNull(), F.format_string("Q%09d", staging_id))


def tran_no(invoice_number: Column) -> Column:
    """ERP transaction number: the first 15 characters of the invoice number."""
    return left(invoice_number, 15)


def _money(c: Column, scale: int = 2, precision: int = 15) -> Column:
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")


def eligible(staged: DataFrame) -> DataFrame:
    """READY invoices, and PUSHED ones that carry a session to resume."""
    return staged.where(
        (F.col("status") == "READY") | ((F.col("status") == "PUSHED") & F.col("session_key").isNotNull())
    )


def next_invoices(staged: DataFrame, batch_size: int | None = 100) -> DataFrame:
    """The first ``batch_size`` eligible invoices by company, creation time and id (nulls first); None takes all.

    Planned as a top-k: every task keeps at most ``batch_size`` rows.
    """
    if batch_size is None:
        return eligible(staged)
    order = [
        F.col("company_id").asc_nulls_first(),
        F.col("created_at").asc_nulls_first(),
        F.col("staging_id").asc_nulls_first(),
    ]
    return eligible(staged).orderBy(*order).limit(batch_size)


def take_next(staged: DataFrame, batch_size: int | None = 100) -> DataFrame:
    """``next_invoices`` with ``blank_company``, ``group_company``, ``group_date`` and ``resumed_session``."""
    taken = next_invoices(staged, batch_size)
    blank = clean_text("company_id").isNull()
    return taken.select(
        "*",
        blank.alias("blank_company"),
        F.when(~blank, js_trim("company_id")).alias("group_company"),
        F.coalesce(F.col("export_date"), F.to_date("created_at")).alias("group_date"),
        F.when(~blank & (F.col("status") == "PUSHED"), F.col("session_key")).alias("resumed_session"),
    )


def plan_batches(staged: DataFrame, batch_size: int | None = 100) -> DataFrame:
    """Next invoices grouped by company, export date and resumed session; blank companies apart."""
    t = take_next(staged, batch_size)
    # Blank-company invoices form one row with null group fields.
    t = t.withColumn("group_date", F.when(~F.col("blank_company"), F.col("group_date")))
    keys = ["group_company", "group_date", "resumed_session", "blank_company"]
    return t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sort_array(F.collect_list("staging_id")).alias("staging_ids"),
    ).select(*keys, "invoices", "staging_ids")


def assign_sessions(
    batches: DataFrame,
    last_session_key: Column,
    company_setup: DataFrame,
    run_ts: Column,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A new session for each new batch, resumed keys kept, missing company setup rows added.

    Returns ``(batches with session_key and new_session, new session rows,
    new company setup rows)``. New keys follow ``last_session_key`` in
    company and date order; the batches of one run number at most the run's
    batch size, so the numbering window is small.
    """
    b = batches.where(~F.col("blank_company"))
    new = b.where(F.col("resumed_session").isNull())
    order = Window.orderBy(F.col("group_company").asc_nulls_first(), F.col("group_date").asc_nulls_first())
    new = new.withColumn("session_key", last_session_key + F.row_number().over(order)).withColumn(
        "new_session", F.lit(True)
    )
    resumed = b.where(F.col("resumed_session").isNotNull()).withColumn(
        "session_key", F.col("resumed_session")
    ).withColumn("new_session", F.lit(False))
    assigned = new.unionByName(resumed)
    sessions = new.select(
        "session_key",
        F.col("group_company").alias("company_id"),
        F.lit(NEW_SESSION["process_mode"]).alias("process_mode"),
        F.lit(NEW_SESSION["process_no"]).alias("process_no"),
        F.lit(None).cast("timestamp_ntz").alias("finished_at"),
        F.lit(NEW_SESSION["session_type"]).alias("session_type"),
        F.lit(NEW_SESSION["step_key"]).cast("bigint").alias("step_key"),
        run_ts.cast("timestamp_ntz").alias("started_at"),
        F.lit(NEW_SESSION["user_id"]).alias("user_id"),
    )
    setup = (
        assigned.select(F.col("group_company").alias("company_id"))
        .distinct()
        .join(company_setup.select("company_id"), "company_id", "left_anti")
        .select(
            "company_id",
            F.lit(1).alias("source_system"),
            F.lit(None).cast("bigint").alias("link_key"),
            F.lit(None).cast("string").alias("source_version"),
        )
    )
    return assigned, sessions, setup


def voucher_headers(staged: DataFrame, tran_type: str = "IN") -> DataFrame:
    """Staged invoice headers in the ERP voucher import header layout."""
    amt = _money(F.col("total_amount"))
    fits = amt.isNotNull() | F.col("total_amount").isNull()
    return staged.select(
        "staging_id",
        tran_no(F.col("invoice_number")).alias("tran_no"),
        voucher_no(F.col("staging_id")).alias("voucher_no"),
        F.lit(tran_type).alias("tran_type"),
        left(F.coalesce(F.col("currency"), F.lit("USD")), 3).alias("currency"),
        "due_date",
        F.col("invoice_date").alias("receipt_date"),
        F.coalesce(F.col("export_date"), F.to_date("created_at"), F.col("invoice_date")).alias("post_date"),
        F.col("invoice_date").alias("tran_date"),
        amt.alias("purch_amt"),
        amt.alias("tran_amt"),
        amt.alias("tran_amt_hc"),
        left(F.coalesce(F.col("memo"), F.lit("")), 50).alias("comment"),
        left(F.col("vendor_id"), 12).alias("vendor_id"),
        F.lit(0).alias("process_status"),
        fits.alias("fits"),
    )


def voucher_details(staged: DataFrame, gl: DataFrame, match_status: int = 2) -> DataFrame:
    """Staged lines in the ERP voucher import detail layout, with GL lookup and credit-line rules."""
    lines = staged.select(
        "staging_id",
        tran_no(F.col("invoice_number")).alias("tran_no"),
        F.col("company_id").alias("_company"),
        F.explode("lines").alias("l"),
    ).select("staging_id", "tran_no", "_company", "l.*")
    accounts = gl.select(F.col("gl_account_key"), F.col("account_no").alias("_gl_no"))
    j = lines.join(accounts, "gl_account_key", "left")
    amount = F.col("line_amount")
    qty = F.col("quantity")
    cost = F.col("unit_cost")
    qty_missing = qty.isNull() | (qty == 0)
    ext = F.coalesce(amount, F.coalesce(cost, F.lit(0)) * F.when(qty_missing, F.lit(1)).otherwise(qty))
    ext_amt = _money(ext)
    quantity = F.round(
        F.when(qty_missing & (amount < 0), F.lit(-1)).when(qty_missing, F.lit(1)).otherwise(qty), 8
    ).try_cast("decimal(16,8)")
    unit = F.when(cost.isNull() | ((cost == 0) & (amount < 0)), F.abs(amount)).otherwise(F.abs(cost))
    unit_cost = _money(unit)
    fits = (ext_amt.isNotNull() | ext.isNull()) & quantity.isNotNull() & (unit_cost.isNotNull() | unit.isNull())
    return j.select(
        "line_id",
        "staging_id",
        "tran_no",
        left(F.coalesce(F.col("description"), F.lit("")), 40).alias("description"),
        left(F.coalesce(F.col("description"), F.lit("")), 255).alias("ext_comment"),
        ext_amt.alias("ext_amt"),
        left(F.replace(F.coalesce(F.col("gl_account_number"), F.col("_gl_no")), F.lit("-"), F.lit("")), 100).alias(
            "gl_account_no"
        ),
        left(F.col("item_id"), 30).alias("item_id"),
        F.when(F.col("line_type") == "PO_MATCHED", F.lit(match_status)).otherwise(F.lit(1)).alias("match_status"),
        left(F.col("po_number"), 10).alias("po_no"),
        F.col("po_line_number").alias("po_line_no"),
        quantity.alias("quantity"),
        F.coalesce(F.col("line_number"), F.lit(1)).alias("seq_no"),
        left(F.col("_company"), 3).alias("target_company_id"),
        unit_cost.alias("unit_cost"),
        left(F.col("unit_measure"), 6).alias("unit_measure"),
        F.lit(0).alias("process_status"),
        F.lit(TAX_SCHEDULE).alias("tax_schedule"),
        F.lit(TAX_CLASS).alias("tax_class"),
        F.coalesce(fits, F.lit(False)).alias("fits"),
    )


DETAIL_COLUMNS = [
    "line_id",
    "staging_id",
    "tran_no",
    "description",
    "ext_comment",
    "ext_amt",
    "gl_account_no",
    "item_id",
    "match_status",
    "po_no",
    "po_line_no",
    "quantity",
    "seq_no",
    "target_company_id",
    "unit_cost",
    "unit_measure",
    "fits",
]


def mapping_fits(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per staging id: whether the header and every detail row fit, and the detail count."""
    d = details.groupBy("staging_id").agg(
        F.count(F.lit(1)).alias("detail_rows"), F.bool_and("fits").alias("_details_fit")
    )
    return headers.select("staging_id", F.col("fits").alias("_header_fit")).join(d, "staging_id", "left").select(
        "staging_id",
        F.coalesce(F.col("detail_rows"), F.lit(0)).cast("int").alias("detail_rows"),
        (F.col("_header_fit") & F.coalesce(F.col("_details_fit"), F.lit(True))).alias("fits"),
    )


def import_preflight(staged: DataFrame, gl: DataFrame) -> DataFrame:
    """Codes for single-invoice imports of PUSHED invoices: -4 ambiguous, -1 headerless, -3 lineless, 0 ok.

    Each check is a count per transaction number (one aggregate each), so an
    ambiguous number shared by many invoices never pairs them up.
    """
    pushed = staged.where(F.col("status") == "PUSHED")
    headers = voucher_headers(pushed)
    details = voucher_details(pushed, gl)
    per_no = headers.groupBy("tran_no").agg(F.count(F.lit(1)).alias("_headers"))
    with_vendor = (
        headers.where(F.col("vendor_id").isNotNull() & F.col("tran_no").isNotNull())
        .select("tran_no", "vendor_id")
        .distinct()
        .withColumn("_has_header", F.lit(True))
    )
    lined = details.groupBy("tran_no").agg(F.count(F.lit(1)).alias("_details"))
    req = headers.select("staging_id", "tran_no", "vendor_id")
    j = req.join(per_no, "tran_no", "left").join(with_vendor, ["tran_no", "vendor_id"], "left").join(lined, "tran_no", "left")
    code = (
        F.when(F.col("_headers") > 1, F.lit(-4))
        .when(F.col("_has_header").isNull(), F.lit(-1))
        .when(F.col("_details").isNull(), F.lit(-3))
        .otherwise(F.lit(0))
    )
    return j.select("staging_id", "tran_no", code.cast("int").alias("code"))


def resolve_push_requests(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Find each requested invoice (by id, else newest with that number) and say whether it can go.

    ``requests`` has ``request_no``, ``staging_id`` and ``invoice_number``
    (either may be null). Verdicts in order: no_identifier, not_found,
    empty_number, already_pushed, no_lines, pushed.
    """
    by_number = (
        staged.select(F.upper(js_trim("invoice_number")).alias("_num"), "staging_id")
        .where(F.col("_num").isNotNull() & (F.col("_num") != ""))
        .groupBy("_num")
        .agg(F.max("staging_id").alias("_by_number"))
    )
    r = requests.select(
        "request_no",
        F.col("staging_id").alias("_req_id"),
        F.upper(js_trim("invoice_number")).alias("_num"),
    )
    r = r.join(by_number, "_num", "left")
    r = r.withColumn(
        "_target",
        F.when(F.col("_req_id").isNotNull(), F.col("_req_id")).otherwise(F.col("_by_number")),
    )
    s = staged.select(
        F.col("staging_id").alias("_target"),
        F.col("staging_id").alias("_found"),
        "invoice_number",
        "status",
        F.coalesce(F.size("lines"), F.lit(0)).alias("_lines"),
    )
    j = r.join(s, "_target", "left")
    has_id = F.col("_req_id").isNotNull() | F.col("_num").isNotNull()
    verdict = (
        F.when(~has_id, F.lit("no_identifier"))
        .when(F.col("_found").isNull(), F.lit("not_found"))
        .when(clean_text("invoice_number").isNull(), F.lit("empty_number"))
        .when(F.col("status") == "PUSHED", F.lit("already_pushed"))
        .when(F.col("_lines") <= 0, F.lit("no_lines"))
        .otherwise(F.lit("pushed"))
    )
    return j.select(
        F.col("request_no").cast("int").alias("request_no"),
        F.col("_found").alias("staging_id"),
        verdict.alias("verdict"),
        F.when(verdict == "pushed", F.col("_lines")).otherwise(F.lit(0)).cast("int").alias("detail_rows"),
    )
