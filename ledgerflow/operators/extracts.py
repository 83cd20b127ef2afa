"""Incremental ERP extracts: master data, open invoices, lines, POs, receipts, statements.

Each extract is one lazy plan over the ERP tables: incremental filter on a
bare column (pushed into the scan), equi-joins that Spark sizes at run time
(adaptive execution turns small sides into broadcasts and splits skewed
partitions), and explode of nested distributions. Paged variants take a
bounded top-k of the unpaged extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.tables import Page, changed_since, latest_per_key, nest, paginate
from ledgerflow.functions.text import match_key, sql_trim

DIST_QTY = [
    "qty_ordered",
    "qty_received",
    "qty_invoiced",
    "qty_open_to_receive",
    "qty_returned_credit",
    "qty_returned_replacement",
]


def implied_quantity(amount: Column, unit_cost: Column) -> Column:
    """amount / unit cost rounded half up to 6 places; null when the cost is null or 0."""
    q = F.round(amount / unit_cost, 6).cast("decimal(38,6)")
    return F.when(unit_cost.isNotNull() & (unit_cost != 0), q)


# ---------------------------------------------------------------------------
# Master data
# ---------------------------------------------------------------------------

def extract_companies(companies: DataFrame) -> DataFrame:
    """Companies with trimmed id and name, sorted by id."""
    return companies.select(
        sql_trim("company_id").alias("company_id"), sql_trim("company_name").alias("company_name")
    ).orderBy("company_id")


def extract_vendors(vendors: DataFrame, updated_since=None) -> DataFrame:
    """Every vendor changed since ``updated_since`` (all when None); text trimmed, rows never merged."""
    v = changed_since(vendors, "updated_at", updated_since)
    return v.select(
        "vendor_key",
        sql_trim("vendor_id").alias("vendor_id"),
        sql_trim("vendor_name").alias("vendor_name"),
        sql_trim("company_id").alias("company_id"),
        "updated_at",
    )


def extract_customers(customers: DataFrame, updated_since=None) -> DataFrame:
    """Customers changed since a time; CR and LF removed from ids, turned to spaces in names."""
    return _customer_rows(customers, updated_since).drop("_sort_name")


def _customer_rows(customers: DataFrame, updated_since=None) -> DataFrame:
    c = changed_since(customers, "updated_at", updated_since)
    return c.select(
        "customer_key",
        sql_trim(F.translate("customer_id", "\r\n", "")).alias("customer_id"),
        sql_trim(F.translate("customer_name", "\r\n", "  ")).alias("customer_name"),
        sql_trim("company_id").alias("company_id"),
        "updated_at",
        F.col("customer_name").alias("_sort_name"),
    )


def vendors_page(vendors: DataFrame, page: Page, updated_since=None) -> DataFrame:
    """One page of the vendor extract by name, id and key (binary order, nulls first)."""
    e = extract_vendors(vendors, updated_since)
    order = [F.col("vendor_name").asc_nulls_first(), F.col("vendor_id").asc_nulls_first(), F.col("vendor_key")]
    p = paginate(e, order, page)
    return p.select("position", "vendor_key", "vendor_id", "vendor_name", "company_id", "updated_at")


def customers_page(customers: DataFrame, page: Page, updated_since=None) -> DataFrame:
    """One page of the customer extract by uncleaned name, id and key."""
    e = _customer_rows(customers, updated_since)
    order = [F.col("_sort_name").asc_nulls_first(), F.col("customer_id").asc_nulls_first(), F.col("customer_key")]
    return paginate(e, order, page).drop("_sort_name")


# ---------------------------------------------------------------------------
# GL accounts
# ---------------------------------------------------------------------------

def gl_version_keys() -> list[Column]:
    """Versions of one account share company and number, compared upper-cased without trailing spaces."""
    return [match_key("company_id"), match_key("account_no")]


def current_gl_accounts(gl: DataFrame) -> DataFrame:
    """The current version of every account (newest date, then highest key)."""
    return latest_per_key(gl, gl_version_keys(), "updated_at", "gl_account_key")


def extract_gl_accounts(gl: DataFrame, updated_since=None) -> DataFrame:
    """Current version of each account, kept only if active (status 1), changed since a time.

    The version is chosen first and filtered after, so a newer inactive
    version hides the account.
    """
    cur = current_gl_accounts(gl).where(F.col("status") == 1)
    cur = changed_since(cur, "updated_at", updated_since)
    return cur.select(
        "gl_account_key",
        sql_trim("company_id").alias("company_id"),
        sql_trim("account_no").alias("gl_account_number"),
        sql_trim("description").alias("gl_account_description"),
        "status",
        "updated_at",
    )


def gl_accounts_page(gl: DataFrame, page: Page, updated_since=None) -> DataFrame:
    """Accounts paged by company, number and key, with page, total count and total pages on each row.

    The total is a separate aggregate attached as a scalar subquery, not a
    window over the whole extract.
    """
    e = extract_gl_accounts(gl, updated_since)
    order = [F.col("company_id").asc_nulls_first(), F.col("gl_account_number").asc_nulls_first(), F.col("gl_account_key")]
    total = e.agg(F.count(F.lit(1)).alias("n")).scalar()
    p = paginate(e, order, page, position=None)
    return p.select(
        "gl_account_key",
        "company_id",
        "gl_account_number",
        "gl_account_description",
        "status",
        "updated_at",
        F.lit(page.page).cast("int").alias("page"),
        total.cast("bigint").alias("total_count"),
        F.ceil(total / F.lit(page.size)).cast("bigint").alias("total_pages"),
    )


def gl_account_versions(gl: DataFrame) -> DataFrame:
    """Every GL account version with whether it is current, the version count and its rank.

    Rows with a null company, number or date form their own group of one.
    The chart of accounts is a fixed-size dimension, so a ranking window per
    account is cheap.
    """
    keys = gl_version_keys()
    complete = F.col("updated_at").isNotNull() & keys[0].isNotNull() & keys[1].isNotNull()
    g = gl.select("*", complete.alias("_complete"), keys[0].alias("_k0"), keys[1].alias("_k1"))
    grp = Window.partitionBy("_k0", "_k1")
    ordered = grp.orderBy(F.col("updated_at").desc(), F.col("gl_account_key").desc())
    full = g.where("_complete").select(
        "*",
        F.count(F.lit(1)).over(grp).alias("versions"),
        F.row_number().over(ordered).alias("version_rank"),
    )
    loose = g.where(~F.col("_complete")).select("*", F.lit(1).cast("bigint").alias("versions"), F.lit(1).alias("version_rank"))
    out = full.unionByName(loose)
    return out.select(
        "gl_account_key",
        "company_id",
        "account_no",
        "status",
        "updated_at",
        (F.col("version_rank") == 1).alias("is_current"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("version_rank").cast("int").alias("version_rank"),
    )


# ---------------------------------------------------------------------------
# Vouchers
# ---------------------------------------------------------------------------

def extract_open_invoices(vouchers: DataFrame, vendors: DataFrame, updated_since=None) -> DataFrame:
    """Vouchers with a non-zero balance, their vendor and a status label."""
    v = changed_since(vouchers, "updated_at", updated_since).where(F.col("balance") != 0)
    ven = vendors.select("vendor_key", F.col("vendor_id").alias("_vid"), F.col("vendor_name").alias("_vname"))
    j = v.join(ven, "vendor_key", "inner")
    return j.select(
        "voucher_key",
        sql_trim("company_id").alias("company_id"),
        sql_trim("tran_id").alias("invoice_number"),
        F.col("tran_date").alias("invoice_date"),
        "post_date",
        F.col("receipt_date").alias("invoice_receipt_date"),
        "due_date",
        F.col("tran_amt").alias("invoice_amount"),
        F.col("purch_amt").alias("purchase_amount"),
        "balance",
        F.col("status").alias("status_code"),
        F.when(F.col("status") == 2, "Open").when(F.col("status") == 1, "Closed").otherwise("Unknown").alias("status"),
        sql_trim("comment").alias("invoice_description"),
        "created_at",
        "updated_at",
        "vendor_key",
        sql_trim("_vid").alias("vendor_id"),
        sql_trim("_vname").alias("vendor_name"),
    )


def open_invoices_page(vouchers: DataFrame, vendors: DataFrame, page: Page, updated_since=None) -> DataFrame:
    """One page of open invoices, newest change first (nulls last), then voucher key."""
    e = extract_open_invoices(vouchers, vendors, updated_since)
    order = [F.col("updated_at").desc_nulls_last(), F.col("voucher_key").asc()]
    return paginate(e, order, page).select(
        "position", "voucher_key", "invoice_number", "balance", "updated_at", "vendor_id"
    )


def _dist_rows(po_lines: DataFrame) -> DataFrame:
    """One row per PO line and distribution; a line with no distribution keeps one row of nulls."""
    return po_lines.select(
        "po_line_key",
        "po_key",
        F.col("line_no").alias("po_line_no"),
        F.col("item_key").alias("po_item_key"),
        F.col("description").alias("po_line_description"),
        F.col("unit_cost").alias("po_unit_cost"),
        F.col("ext_amt").alias("po_ext_amt"),
        F.explode_outer("dists").alias("d"),
    ).select(
        "*",
        F.col("d.dist_key").alias("dist_key"),
        F.col("d.gl_account_key").alias("dist_gl_account_key"),
        *[F.col(f"d.{q}").alias(q) for q in DIST_QTY],
    ).drop("d")


def _gl_names(gl: DataFrame) -> DataFrame:
    return gl.select(
        F.col("gl_account_key").alias("dist_gl_account_key"),
        sql_trim("account_no").alias("gl_account_number"),
        sql_trim("description").alias("gl_account_description"),
    )


def _voucher_line_rows(
    headers: DataFrame | None, voucher_lines: DataFrame, po_lines: DataFrame, gl: DataFrame
) -> DataFrame:
    """Voucher lines (of the given headers, if any), repeated per distribution of their PO line, with GL names."""
    lines = voucher_lines
    if headers is not None:
        lines = lines.join(headers.select("voucher_key"), "voucher_key", "left_semi")
    dists = _dist_rows(po_lines).select("po_line_key", "po_key", "dist_key", "dist_gl_account_key", *DIST_QTY)
    j = lines.join(dists, "po_line_key", "left").join(_gl_names(gl), "dist_gl_account_key", "left")
    return j.withColumn("calculated_invoice_quantity", implied_quantity(F.col("ext_amt"), F.col("unit_cost")))


def extract_invoice_lines(
    vouchers: DataFrame,
    vendors: DataFrame,
    voucher_lines: DataFrame,
    po_lines: DataFrame,
    gl: DataFrame,
    updated_since=None,
    voucher_key=None,
    invoice_number=None,
) -> DataFrame:
    """One row per line of an open invoice and distribution of its PO line."""
    h = extract_open_invoices(vouchers, vendors, updated_since)
    if voucher_key is not None:
        h = h.where(F.col("voucher_key") == F.lit(voucher_key))
    if invoice_number is not None:
        h = h.where(F.col("invoice_number") == F.lit(invoice_number))
    # The inner join with the headers keeps only their lines, so no separate semi-join is needed.
    rows = _voucher_line_rows(None, voucher_lines, po_lines, gl)
    header = ["voucher_key", "invoice_number", "invoice_date", "due_date", "company_id", "vendor_key", "vendor_id", "vendor_name", "updated_at"]
    j = h.select(*header).join(
        rows, "voucher_key", "inner"
    )
    return j.select(
        "voucher_key",
        "invoice_number",
        "vendor_key",
        "vendor_id",
        "voucher_line_key",
        "seq_no",
        "po_line_key",
        "receipt_line_key",
        "item_key",
        "unit_cost",
        "ext_amt",
        "dist_key",
        "qty_ordered",
        "qty_received",
        "qty_invoiced",
        F.col("dist_gl_account_key").alias("gl_account_key"),
        "gl_account_number",
        "gl_account_description",
        "calculated_invoice_quantity",
        "invoice_date",
        "due_date",
        "company_id",
        "vendor_name",
        "description",
        "ext_comment",
        "unit_cost_exact",
        "unit_measure_key",
        "tax_class_key",
        "match_status",
        "return_type",
        "target_company_id",
        "qty_open_to_receive",
        "qty_returned_credit",
        "qty_returned_replacement",
        "updated_at",
    )


def page_order(extract: str) -> list[Column]:
    """A total order of each extract that clients read page by page."""
    c = F.col
    return {
        "invoice_lines": [c("updated_at").desc(), c("voucher_key"), c("seq_no"), c("voucher_line_key"), c("dist_key")],
        "receipts": [c("receipt_date").desc(), c("receipt_number"), c("receipt_line_number"), c("receipt_line_key"), c("dist_key")],
        "statements": [c("customer_id"), c("invoice_date").desc(), c("invoice_key")],
    }[extract]


def _receipt_line_rows(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "receipt_key", "vendor_key", "company_id", "tran_id", "tran_date", F.explode("lines").alias("l")
    ).select(
        "receipt_key",
        "vendor_key",
        "company_id",
        "tran_id",
        "tran_date",
        F.col("l.receipt_line_key").alias("receipt_line_key"),
        F.col("l.seq_no").alias("receipt_seq_no"),
        F.col("l.po_line_key").alias("po_line_key"),
        F.col("l.unit_cost").alias("receipt_unit_cost"),
        F.col("l.tax_amt").alias("tax_amt"),
    )


LINE_FIELDS = [
    "voucher_line_key",
    "line_number",
    "po_line_key",
    "receipt_line_key",
    "item_key",
    "description",
    "extended_comment",
    "unit_cost",
    "unit_cost_exact",
    "unit_measure_key",
    "line_amount",
    "tax_class_key",
    "match_status",
    "return_type",
    "target_company_id",
    "po_key",
    "po_number",
    "receipt_key",
    "receipt_number",
    "receipt_date",
    "dist_key",
    *DIST_QTY,
    "gl_account_key",
    "gl_account_number",
    "gl_account_description",
    "calculated_invoice_quantity",
]


def extract_invoices_with_lines(
    vouchers: DataFrame,
    vendors: DataFrame,
    voucher_lines: DataFrame,
    po_lines: DataFrame,
    purchase_orders: DataFrame,
    receipts: DataFrame,
    gl: DataFrame,
    updated_since=None,
    page: Page | None = None,
) -> DataFrame:
    """Open invoice headers with their lines nested, traced to PO, receipt, distribution and GL.

    When paged, the headers are paged first and then all their lines are
    attached, as the header count decides the page.
    """
    h = extract_open_invoices(vouchers, vendors, updated_since)
    if page is not None:
        order = [F.col("updated_at").desc_nulls_last(), F.col("voucher_key").asc()]
        h = paginate(h, order, page, position=None)
    rows = _voucher_line_rows(h, voucher_lines, po_lines, gl)
    rcpt = _receipt_line_rows(receipts).select(
        "receipt_line_key",
        "receipt_key",
        sql_trim("tran_id").alias("receipt_number"),
        F.col("tran_date").alias("receipt_date"),
    )
    pos = purchase_orders.select("po_key", sql_trim("tran_id").alias("po_number"))
    rows = rows.join(rcpt, "receipt_line_key", "left").join(pos, "po_key", "left")
    rows = rows.select(
        "voucher_key",
        "voucher_line_key",
        F.col("seq_no").alias("line_number"),
        "po_line_key",
        "receipt_line_key",
        "item_key",
        sql_trim("description").alias("description"),
        sql_trim("ext_comment").alias("extended_comment"),
        "unit_cost",
        "unit_cost_exact",
        "unit_measure_key",
        F.col("ext_amt").alias("line_amount"),
        "tax_class_key",
        "match_status",
        "return_type",
        sql_trim("target_company_id").alias("target_company_id"),
        "po_key",
        "po_number",
        "receipt_key",
        "receipt_number",
        "receipt_date",
        "dist_key",
        *DIST_QTY,
        F.col("dist_gl_account_key").alias("gl_account_key"),
        "gl_account_number",
        "gl_account_description",
        "calculated_invoice_quantity",
        F.col("seq_no").alias("_seq"),
    )
    return nest(h, rows, "voucher_key", ["_seq", "voucher_line_key", "dist_key"], LINE_FIELDS)


PO_LINE_FIELDS = [
    "po_line_key",
    "po_line_number",
    "item_key",
    "line_description",
    "unit_cost",
    "line_amount",
    "dist_key",
    *DIST_QTY,
    "gl_account_key",
    "gl_account_number",
    "gl_account_description",
    "calculated_quantity_ordered",
]


def extract_purchase_orders(
    purchase_orders: DataFrame,
    vendors: DataFrame,
    po_lines: DataFrame,
    gl: DataFrame,
    since=None,
    page: Page | None = None,
) -> DataFrame:
    """POs dated since a time, with vendor and nested lines repeated per distribution."""
    po = changed_since(purchase_orders, "tran_date", since)
    h = po.join(vendors.select("vendor_key", "vendor_id", "vendor_name"), "vendor_key", "inner").select(
        "po_key",
        "vendor_key",
        F.col("tran_id").alias("po_number"),
        F.col("tran_date").alias("po_date"),
        "company_id",
        "vendor_id",
        "vendor_name",
    )
    if page is not None:
        order = [F.col("po_date").desc_nulls_last(), F.col("po_number").asc_nulls_first(), F.col("po_key")]
        h = paginate(h, order, page, position=None)
    lines = _dist_rows(po_lines.join(h.select("po_key"), "po_key", "left_semi"))
    lines = lines.join(_gl_names(gl), "dist_gl_account_key", "left").select(
        "po_key",
        "po_line_key",
        F.col("po_line_no").alias("po_line_number"),
        F.col("po_item_key").alias("item_key"),
        sql_trim("po_line_description").alias("line_description"),
        F.col("po_unit_cost").alias("unit_cost"),
        F.col("po_ext_amt").alias("line_amount"),
        "dist_key",
        *DIST_QTY,
        F.col("dist_gl_account_key").alias("gl_account_key"),
        "gl_account_number",
        "gl_account_description",
        implied_quantity(F.col("po_ext_amt"), F.col("po_unit_cost")).alias("calculated_quantity_ordered"),
    )
    return nest(h, lines, "po_key", ["po_line_number", "po_line_key", "dist_key"], PO_LINE_FIELDS)


def extract_receipts(
    receipts: DataFrame,
    vendors: DataFrame,
    po_lines: DataFrame,
    purchase_orders: DataFrame,
    since=None,
) -> DataFrame:
    """One row per receipt line and distribution of its PO line, receipts dated since a time."""
    r = changed_since(receipts, "tran_date", since)
    r = r.join(vendors.select("vendor_key", "vendor_id", "vendor_name"), "vendor_key", "inner")
    rl = r.select(
        "receipt_key", "tran_id", "tran_date", "company_id", "vendor_id", "vendor_name", F.explode("lines").alias("l")
    ).select(
        "receipt_key",
        "tran_id",
        "tran_date",
        "company_id",
        "vendor_id",
        "vendor_name",
        F.col("l.receipt_line_key").alias("receipt_line_key"),
        F.col("l.seq_no").alias("receipt_line_number"),
        F.col("l.po_line_key").alias("po_line_key"),
        F.col("l.unit_cost").alias("unit_cost"),
        F.col("l.tax_amt").alias("tax_amount"),
    )
    dists = _dist_rows(po_lines).select(
        "po_line_key", "po_key", "po_line_no", "po_item_key", "po_line_description", "dist_key", *DIST_QTY
    )
    pos = purchase_orders.select("po_key", sql_trim("tran_id").alias("po_number"))
    j = rl.join(dists, "po_line_key", "left").join(pos, "po_key", "left")
    return j.select(
        "receipt_key",
        sql_trim("tran_id").alias("receipt_number"),
        F.col("tran_date").alias("receipt_date"),
        "company_id",
        sql_trim("vendor_id").alias("vendor_id"),
        sql_trim("vendor_name").alias("vendor_name"),
        "receipt_line_key",
        "receipt_line_number",
        "po_line_key",
        "unit_cost",
        "tax_amount",
        "po_number",
        F.col("po_line_no").alias("po_line_number"),
        F.col("po_item_key").alias("item_key"),
        "dist_key",
        "qty_ordered",
        "qty_received",
        "qty_invoiced",
    )


def extract_statements(customers: DataFrame, ar_invoices: DataFrame, updated_since=None, customer_id=None) -> DataFrame:
    """Open receivable invoices (balance not 0) with their customer, one row each."""
    inv = changed_since(ar_invoices, "updated_at", updated_since).where(F.col("balance") != 0)
    c = customers.select("customer_key", "customer_id", "customer_name")
    if customer_id is not None:
        c = c.where(match_key("customer_id") == match_key(F.lit(customer_id)))
    j = inv.join(c, "customer_key", "inner")
    return j.select(
        "customer_key",
        "customer_id",
        "customer_name",
        "invoice_key",
        F.col("tran_id").alias("invoice_number"),
        F.col("tran_date").alias("invoice_date"),
        "due_date",
        F.col("tran_amt").alias("invoice_amount"),
        "balance",
        F.col("status").alias("status_code"),
        "updated_at",
    )
