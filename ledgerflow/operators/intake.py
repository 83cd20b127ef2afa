"""Invoice intake: raw JSON payloads to staged invoices with one verdict each.

Input is a table of payloads ``(payload_id, received_at, source_file, raw)``
where ``payload_id`` gives arrival order. Every step is a narrow projection
over the payload row except two shuffles: the duplicate check (grouped by the
duplicate key, partially aggregated, so a hot key never lands in one task)
and the dense numbering of new staging ids.

Order of checks for one payload: shape, duplicate, validation, storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import variant as V
from ledgerflow.functions.numbering import running_offsets
from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.functions.text import clean_text, dup_part, normalize_code
from ledgerflow.session import shared_folder

# Invoice-type and line-type codes after normalization, and the aliases
# that map onto them.
PO_MATCHED = "PO_MATCHED"
TWO_WAY = "TWO_WAY"
ADDITIONAL_CHARGE = "ADDITIONAL_CHARGE"
INVOICE_TYPE_PO = ["PO_MATCHED", "THREE_WAY", "3_WAY"]
INVOICE_TYPE_TWO_WAY = ["TWO_WAY", "2_WAY", "NON_PO"]
LINE_TYPE_PO = ["PO_MATCHED", "PO", "RECEIPT_MATCHED", "RECEIVER_MATCHED"]
LINE_TYPE_CHARGE = ["ADDITIONAL_CHARGE", "NON_PO", "FREIGHT", "PACKAGING", "MISC", "MISC_CHARGE"]

# Largest text each staged column holds.
HEADER_TEXT_LIMITS = {
    "invoice_type": 20,
    "invoice_number": 50,
    "vendor_id": 50,
    "company_id": 20,
    "source_url": 500,
    "currency": 10,
}
LINE_TEXT_LIMITS = {
    "line_type": 30,
    "item_id": 100,
    "unit_measure": 20,
    "po_number": 50,
    "department": 50,
    "cost_center": 50,
    "gl_account_number": 50,
    "gl_account_description": 255,
}

# Wire name of each line field, with its staged column and type.
LINE_FIELDS = [
    ("lineNumber", "line_number", "int"),
    ("itemKey", "item_key", "long"),
    ("itemId", "item_id", "text"),
    ("unitCost", "unit_cost", "money"),
    ("quantity", "quantity", "money"),
    ("unitMeasure", "unit_measure", "text"),
    ("lineAmount", "line_amount", "money"),
    ("poKey", "po_key", "long"),
    ("poNumber", "po_number", "text"),
    ("poLineKey", "po_line_key", "long"),
    ("poLineNumber", "po_line_number", "int"),
    ("rcvrLineKey", "rcvr_line_key", "long"),
    ("sTaxClassKey", "s_tax_class_key", "long"),
    ("department", "department", "text"),
    ("costCenter", "cost_center", "text"),
    ("glAccountKey", "gl_account_key", "long"),
    ("glAccountNumber", "gl_account_number", "text"),
    ("glAccountDescription", "gl_account_description", "text"),
    ("quantityOrdered", "qty_ordered", "money"),
    ("quantityReceived", "qty_received", "money"),
    ("quantityInvoiced", "qty_invoiced", "money"),
    ("quantityOpenToReceive", "qty_open_to_receive", "money"),
    ("quantityReturnedForCredit", "qty_returned_credit", "money"),
    ("quantityReturnedForReplacement", "qty_returned_replacement", "money"),
]

# Wire fields of the header, with their JSON types, as the field profile reports them.
HEADER_WIRE_TYPES = {
    "invoiceType": "string",
    "invoiceNumber": "string",
    "vendorKey": "integer",
    "vendorId": "string",
    "invoiceDate": "string",
    "dueDate": "string",
    "exportDate": "string",
    "memo": "string",
    "sourceDocumentUrl": "string",
    "currency": "string",
    "companyId": "string",
    "totalAmount": "number",
    "lines": "array",
}
LINE_WIRE_TYPES = {
    "lineType": "string",
    "description": "string",
    **{
        wire: {"int": "integer", "long": "integer", "text": "string", "money": "number"}[kind]
        for wire, _, kind in LINE_FIELDS
    },
}


# ---------------------------------------------------------------------------
# Shape
# ---------------------------------------------------------------------------

def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id; repeated deliveries collapse to their earliest arrival.

    Copies of a payload are identical by contract, so the earliest row's text
    is kept. The aggregation is partial, so a payload delivered many times
    costs one row per map task before the shuffle.
    """
    first = F.min_by(F.struct("raw", "source_file"), F.struct("received_at", "source_file"))
    return payloads.groupBy("payload_id").agg(
        F.min("received_at").alias("received_at"),
        first.alias("_first"),
    ).select(
        "payload_id",
        "received_at",
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.raw").alias("raw"),
    )


def shape_columns(v: Column) -> tuple[Column, Column]:
    """(shape, accepted object as VARIANT) of a parsed payload."""
    is_obj = V.get(v, "$", "map<string,variant>").isNotNull()
    arr = V.get(v, "$", "array<variant>")
    first = V.get(v, "$[0]", "variant")
    first_is_obj = V.get(first, "$", "map<string,variant>").isNotNull()
    shape = (
        F.when(v.isNull(), F.lit("malformed"))
        .when(is_obj, F.lit("object"))
        .when(arr.isNotNull() & (F.size(arr) == 1) & first_is_obj, F.lit("wrapped"))
        .when(arr.isNotNull(), F.lit("bad_array"))
        .otherwise(F.lit("not_object"))
    )
    obj = F.when(is_obj, v).when(arr.isNotNull() & (F.size(arr) == 1) & first_is_obj, first)
    return shape, obj


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct payloads with ``shape``, ``accepted`` and the accepted object ``obj``."""
    p = V.with_parsed(distinct_payloads(payloads), "raw", "_value")
    shape, obj = shape_columns(F.col("_value"))
    return (
        p.withColumn("shape", shape)
        .withColumn("obj", obj)
        .drop("_value")
        .withColumn("accepted", F.col("shape").isin("object", "wrapped"))
    )


def parse_invoices(payloads: DataFrame) -> DataFrame:
    """Shape of every distinct payload, its invoice number as sent and its line count."""
    p = parsed_payloads(payloads)
    num = V.field(F.col("obj"), "invoiceNumber")
    lines = V.get(F.col("obj"), "$.lines", "array<variant>")
    return p.select(
        "payload_id",
        "shape",
        "accepted",
        F.when(F.col("accepted"), V.as_string(num, V.json_kind(num))).alias("invoice_number"),
        F.when(F.col("accepted") & lines.isNotNull(), F.size(lines)).cast("int").alias("line_count"),
    )


# ---------------------------------------------------------------------------
# Normalization and line classification
# ---------------------------------------------------------------------------

LINE_WIRE_NAMES = ["lineType", "description"] + [wire for wire, _, _ in LINE_FIELDS]


def invoice_type_of(v: Column, k: Column) -> Column:
    """Normalized invoice type; a missing, null or falsy value means PO-matched."""
    code = normalize_code(V.as_text(v, k))
    return (
        F.when(V.is_falsy(v, k) | code.isNull(), F.lit(PO_MATCHED))
        .when(code.isin(*INVOICE_TYPE_PO), F.lit(PO_MATCHED))
        .when(code.isin(*INVOICE_TYPE_TWO_WAY), F.lit(TWO_WAY))
        .otherwise(code)
    )


def _present(v: Column) -> Column:
    """A line field present with a non-null JSON value (cheaper than its full JSON kind)."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _text(v: Column) -> Column:
    return F.when(_present(v), V.get(v, "$", "string"))


def line_type_of(r: Column) -> Column:
    """Mapped line type of a raw line struct, or the type inferred from its PO and receipt line keys."""
    code = normalize_code(_text(r["v_lineType"]))
    has_keys = _present(r["v_poLineKey"]) | _present(r["v_rcvrLineKey"])
    return (
        F.when(code.isin(*LINE_TYPE_PO), F.lit(PO_MATCHED))
        .when(code.isin(*LINE_TYPE_CHARGE), F.lit(ADDITIONAL_CHARGE))
        .when(code.isNotNull(), code)
        .when(has_keys, F.lit(PO_MATCHED))
        .otherwise(F.lit(ADDITIONAL_CHARGE))
    )


def line_description_of(r: Column, memo: Column, invoice_number: Column) -> Column:
    """Line description, else the invoice memo, else '<type> for invoice <number>'."""
    own = clean_text(_text(r["v_description"]))
    raw_type = _text(r["v_lineType"])
    label = F.when(clean_text(raw_type).isNotNull(), raw_type).otherwise(F.lit("Invoice line"))
    fallback = F.concat(label, F.lit(" for invoice "), F.coalesce(invoice_number, F.lit("")))
    return F.coalesce(own, memo, fallback)


def _raw_line(line: Column) -> Column:
    """Each wire field of a line as VARIANT, with its JSON kind."""
    vals = [V.get(line, f"$.{w}", "variant").alias(f"v_{w}") for w in LINE_WIRE_NAMES]
    return F.struct(*vals)


def _typed_line(r: Column, memo: Column, invoice_number: Column) -> Column:
    """Every typed staging value of one line plus the flags validation needs."""
    fields = []
    fits = []
    for wire, name, kind in LINE_FIELDS:
        v = r[f"v_{wire}"]
        present = _present(v)
        if name == "line_amount":
            v = V.number_only(v)
            fields.append(V.get(v, "$", V.EXACT).alias("exact_amount"))
            fields.append(V.get(v, "$", V.FINE).alias("fine_amount"))
        if kind == "text":
            val = clean_text(_text(v))
            fits.append(val.isNull() | (F.length(val) <= LINE_TEXT_LIMITS[name]))
        else:
            val = {"money": V.as_decimal, "long": V.as_long, "int": V.as_int}[kind](v)
            fits.append(~present | val.isNotNull())
        fields.append(val.alias(name))
        fields.append(present.alias(f"has_{name}"))
    line_type = line_type_of(r)
    fits.append(F.length(line_type) <= LINE_TEXT_LIMITS["line_type"])
    fits.append(_present(r["v_lineAmount"]))
    fit = fits[0]
    for f in fits[1:]:
        fit = fit & f
    return F.struct(
        line_type.alias("line_type"),
        line_description_of(r, memo, invoice_number).alias("description"),
        *fields,
        F.coalesce(fit, F.lit(False)).alias("fits"),
    )


def invoice_view(payloads: DataFrame, accepted_only: bool = True) -> DataFrame:
    """Accepted payloads with typed header values, per-line structs and fit flags.

    Built in stages (raw JSON values, then their JSON kinds, then typed
    values) so that each value is extracted and typed once. The returned
    frame is the common base of normalization, classification, validation,
    totals, duplicates and staging.
    """
    p = parsed_payloads(payloads)
    if accepted_only:
        p = p.where(F.col("accepted"))
    o = F.col("obj")
    unwrapped = F.regexp_replace("raw", r"^\s*\[\s*|\s*\]\s*$", "")
    raw = p.select(
        "payload_id",
        "accepted",
        "received_at",
        F.when(F.col("shape") == "wrapped", unwrapped).otherwise(F.col("raw")).alias("raw_payload"),
        *[V.field(o, n).alias(f"v_{n}") for n in HEADER_WIRE_TYPES if n != "lines"],
        V.get(o, "$.lines", "array<variant>").alias("lines_v"),
    )
    kinds = raw.select(
        "*",
        *[V.json_kind(F.col(f"v_{n}")).alias(f"k_{n}") for n in HEADER_WIRE_TYPES if n != "lines"],
        F.transform("lines_v", _raw_line).alias("lines_k"),
    )

    def f(n: str) -> tuple[Column, Column]:
        return F.col(f"v_{n}"), F.col(f"k_{n}")

    number = V.clean_string(*f("invoiceNumber"))
    memo = V.clean_string(*f("memo"))
    export_text = clean_text(V.as_text(*f("exportDate")))
    vendor_key = V.as_long(F.col("v_vendorKey"))
    return kinds.select(
        "payload_id",
        "accepted",
        "received_at",
        "raw_payload",
        invoice_type_of(*f("invoiceType")).alias("invoice_type"),
        number.alias("invoice_number"),
        vendor_key.alias("vendor_key"),
        V.converts(F.col("k_vendorKey"), vendor_key).alias("_vendor_key_fits"),
        V.is_present(F.col("k_vendorKey")).alias("_has_vendor_key"),
        V.clean_string(*f("vendorId")).alias("vendor_id"),
        V.clean_string(*f("companyId")).alias("company_id"),
        memo.alias("memo"),
        V.clean_string(*f("sourceDocumentUrl")).alias("source_url"),
        V.clean_string(*f("currency")).alias("currency"),
        V.iso_date(V.as_text(*f("invoiceDate"))).alias("invoice_date"),
        V.iso_date(V.as_text(*f("dueDate"))).alias("due_date"),
        export_text.alias("_export_text"),
        V.iso_date(export_text).alias("_export_date"),
        V.as_decimal(V.number_only(F.col("v_totalAmount"))).alias("total_amount"),
        V.get(V.number_only(F.col("v_totalAmount")), "$", V.EXACT).alias("_exact_total"),
        V.get(V.number_only(F.col("v_totalAmount")), "$", V.FINE).alias("_fine_total"),
        V.is_present(F.col("k_totalAmount")).alias("_has_total"),
        V.is_falsy(*f("invoiceNumber")).alias("_number_empty"),
        V.is_falsy(*f("vendorId")).alias("_vendor_id_empty"),
        V.is_falsy(*f("invoiceDate")).alias("_invoice_date_empty"),
        V.is_falsy(*f("dueDate")).alias("_due_date_empty"),
        F.col("lines_v").isNotNull().alias("_lines_is_array"),
        F.transform("lines_k", lambda r: _typed_line(r, memo, number)).alias("line_info"),
    )


def normalize_invoices(payloads: DataFrame) -> DataFrame:
    """Cleaned header text and normalized invoice type of accepted payloads."""
    return invoice_view(payloads).select(
        "payload_id", "invoice_type", "invoice_number", "vendor_id", "company_id", "memo", "currency"
    )


#: What the type and the description of a line depend on.
CLASSIFYING_FIELDS = ["lineType", "description", "poLineKey", "rcvrLineKey"]


def classify_lines(payloads: DataFrame) -> DataFrame:
    """One row per line with its mapped or inferred type and resolved description.

    Header texts are cleaned once per payload, and of each line only the fields needed here are read.
    Payloads that are not accepted have no lines. They are dropped after the lines are taken apart, as a filter
    on parsed values before that would parse every payload again.
    """
    o = F.col("obj")
    line = ", ".join(f"{name}: variant" for name in CLASSIFYING_FIELDS)
    values = parsed_payloads(payloads).select(
        "payload_id",
        V.field(o, "memo").alias("memo"),
        V.field(o, "invoiceNumber").alias("number"),
        V.get(o, "$.lines", f"array<struct<{line}>>").alias("lines"),
    )
    headers = values.select(
        "payload_id",
        *[V.clean_string(F.col(c), V.json_kind(F.col(c))).alias(c) for c in ("memo", "number")],
        "lines",
    )
    lines = headers.select("payload_id", "memo", "number", F.posexplode_outer("lines").alias("line_index", "l"))
    r = F.struct(*[F.col(f"l.{name}").alias(f"v_{name}") for name in CLASSIFYING_FIELDS])
    return lines.where("line_index is not null").select(
        "payload_id",
        F.col("line_index").cast("int").alias("line_index"),
        line_type_of(r).alias("line_type"),
        line_description_of(r, F.col("memo"), F.col("number")).alias("description"),
    )


# ---------------------------------------------------------------------------
# Validation and totals
# ---------------------------------------------------------------------------

def _line_sum(line_info: Column) -> Column:
    """Exact sum of line amounts; null and non-numeric amounts count as 0. Null if it has over 27 digits before the point."""
    zero = F.lit(0).cast(V.EXACT)
    return F.aggregate(line_info, zero, lambda acc, ln: (acc + F.coalesce(ln["exact_amount"], zero)).try_cast(V.EXACT))


def _is_off(tolerance: float = 0.01) -> Column:
    """Whether the total and the sum of lines differ by more than ``tolerance``, a missing total counting as 0.

    All decimals count where every amount is below a thousand million, and ten of them beyond.
    """
    fine_zero, zero = F.lit(0).cast(V.FINE), F.lit(0).cast(V.EXACT)

    def fine(exact: Column, value: Column) -> Column:
        return F.when(exact.isNull(), fine_zero).otherwise(value)

    fine_sum = F.aggregate("line_info", fine_zero, lambda acc, ln: (acc + fine(ln["exact_amount"], ln["fine_amount"])).try_cast(V.FINE))
    off = [
        F.abs(total - lines) > F.lit(str(tolerance)).cast("decimal(19,10)")
        for total, lines in (
            (fine(F.col("_exact_total"), F.col("_fine_total")), fine_sum),
            (F.coalesce("_exact_total", zero), _line_sum(F.col("line_info"))),
        )
    ]
    return F.coalesce(*off, F.lit(True))


def _with_errors(view: DataFrame) -> DataFrame:
    """Adds ``errors``: every rule the invoice breaks, in a fixed order."""
    po_invoice = F.col("invoice_type") == PO_MATCHED

    def code(cond: Column, name: str) -> Column:
        return F.when(cond, F.lit(name))

    header = F.array(
        code(~F.col("invoice_type").isin(PO_MATCHED, TWO_WAY), "invoice_type"),
        code(F.col("_number_empty"), "invoice_number"),
        code(~F.col("_has_vendor_key") & F.col("_vendor_id_empty"), "vendor"),
        code(F.col("_invoice_date_empty"), "invoice_date"),
        code(F.col("_export_text").isNotNull() & F.col("_export_date").isNull(), "export_date"),
        code(F.col("_due_date_empty"), "due_date"),
        code(~F.col("_has_total"), "total"),
        code(~(F.col("_lines_is_array") & (F.size("line_info") > 0)), "lines"),
    )

    def line_errors(ln: Column, i: Column) -> Column:
        prefix = F.concat(F.lit("line["), i.cast("string"), F.lit("]."))
        po_line = po_invoice & (ln["line_type"] == PO_MATCHED)

        def lc(cond: Column, name: str) -> Column:
            return F.when(cond, F.concat(prefix, F.lit(name)))

        return F.array(
            lc(~ln["line_type"].isin(PO_MATCHED, ADDITIONAL_CHARGE), "line_type"),
            lc(~ln["has_line_amount"], "line_amount"),
            lc(~ln["has_gl_account_key"], "gl_account_key"),
            lc(po_line & ~ln["has_quantity"], "quantity"),
            lc(po_line & ~ln["has_unit_cost"], "unit_cost"),
            lc(po_line & ~ln["has_rcvr_line_key"], "rcvr_line_key"),
            lc(po_line & ~ln["has_po_line_key"], "po_line_key"),
        )

    per_line = F.flatten(F.coalesce(F.transform("line_info", line_errors), F.array().cast("array<array<string>>")))
    mismatch = F.col("_lines_is_array") & _is_off()
    errors = F.array_compact(F.concat(header, per_line, F.array(code(mismatch, "total_mismatch"))))
    return view.withColumn("errors", errors)


def checked_invoices(payloads: DataFrame) -> DataFrame:
    """``(payload_id, company_id, errors)``: ordered rule codes each payload breaks; ['not_object'] for unaccepted shapes."""
    errors = F.when(F.col("accepted"), F.col("errors")).otherwise(F.array(F.lit("not_object")))
    return _with_errors(invoice_view(payloads, accepted_only=False)).select("payload_id", "company_id", errors.alias("errors"))


def validate_invoices(payloads: DataFrame) -> DataFrame:
    """The rules that each payload breaks, and whether it is valid."""
    return checked_invoices(payloads).select("payload_id", "errors", (F.size("errors") == 0).alias("valid"))


def reconcile_totals(payloads: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Header total against the exact sum of line amounts; a sum too large for its column is null and a mismatch."""
    v = invoice_view(payloads).where(F.col("_lines_is_array")).withColumn("_exact_sum", _line_sum(F.col("line_info")))
    line_sum = F.col("_exact_sum").try_cast("decimal(19,4)")
    diff = (F.col("total_amount") - line_sum).try_cast("decimal(19,4)")
    return v.select(
        "payload_id",
        F.col("total_amount").alias("total"),
        line_sum.alias("line_sum"),
        diff.alias("difference"),
        F.when(F.col("total_amount").isNotNull(), _is_off(tolerance)).alias("mismatch"),
    )


# ---------------------------------------------------------------------------
# Duplicates
# ---------------------------------------------------------------------------

def dup_key(company: Column, vendor_id: Column, number: Column) -> Column:
    """Company, vendor id and invoice number, Unicode-trimmed and upper-cased; null if any is blank."""
    parts = [dup_part(company), dup_part(vendor_id), dup_part(number)]
    return F.when(
        parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(),
        F.concat_ws("|", *parts),
    )


def store_keys(staged: DataFrame) -> DataFrame:
    """Newest staged row per duplicate key, whatever its status."""
    latest = F.max_by(F.struct("staging_id", "status", "created_at"), F.col("staging_id"))
    return (
        staged.select(
            dup_key(F.col("company_id"), F.col("vendor_id"), F.col("invoice_number")).alias("dup_key"),
            "staging_id",
            "status",
            "created_at",
        )
        .where(F.col("dup_key").isNotNull())
        .groupBy("dup_key")
        .agg(latest.alias("s"))
        .select(
            "dup_key",
            F.col("s.staging_id").alias("staged_id"),
            F.col("s.status").alias("staged_status"),
            F.col("s.created_at").alias("staged_created_at"),
        )
    )


def _with_keys(rows: DataFrame, first: Column, known: DataFrame) -> DataFrame:
    """``rows`` with the aggregate ``first`` over all rows of their ``dup_key``, and what ``known`` has for it.

    Keys are counted before any row is moved, and rows of a very frequent key
    are not sent to one task; rows without a key are not moved at all.
    """
    keyed = rows.where(F.col("dup_key").isNotNull())
    keys = keyed.groupBy("dup_key").agg(F.count(F.lit(1)).alias("n"), first).join(known, "dup_key", "left").checkpoint()
    total = keys.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = join_heavy_keys(keyed, keys, "dup_key", "n", total)
    return found.unionByName(rows.where(F.col("dup_key").isNull()), allowMissingColumns=True)


def detect_duplicates(payloads: DataFrame, staged: DataFrame) -> DataFrame:
    """Duplicate key of each accepted payload, the newest staged row with it, and the first earlier payload."""
    shared_folder(payloads.sparkSession)
    v = invoice_view(payloads).select("payload_id", dup_key(F.col("company_id"), F.col("vendor_id"), F.col("invoice_number")).alias("dup_key"))
    v = v.checkpoint()  # parsed once
    out = _with_keys(v, F.min("payload_id").alias("first_payload_id"), store_keys(staged))
    return out.select(
        "payload_id",
        "dup_key",
        F.col("staged_id").isNotNull().alias("in_store"),
        "staged_id",
        "staged_status",
        "staged_created_at",
        F.when(F.col("first_payload_id") < F.col("payload_id"), F.col("first_payload_id")).alias(
            "earlier_payload_id"
        ),
    )


# ---------------------------------------------------------------------------
# Storage, verdicts
# ---------------------------------------------------------------------------

def _header_fits() -> Column:
    c = F.col
    fits = (
        c("invoice_number").isNotNull()
        & c("invoice_date").isNotNull()
        & c("due_date").isNotNull()
        & c("total_amount").isNotNull()
        & c("_vendor_key_fits")
        & F.forall("line_info", lambda ln: ln["fits"])
    )
    for name, limit in HEADER_TEXT_LIMITS.items():
        fits = fits & (c(name).isNull() | (F.length(c(name)) <= limit))
    return F.coalesce(fits, F.lit(False))


@dataclass(frozen=True)
class Known:
    """What intake has to know of the invoices staged before: the newest one per duplicate key, and the highest ids given."""

    keys: DataFrame
    last_staging_id: int
    last_line_id: int


def highest_ids(staged: DataFrame) -> DataFrame:
    """One row with the highest ``staging_id`` and ``line_id`` of staged invoices (0 if there are none)."""
    return staged.agg(
        F.coalesce(F.max("staging_id"), F.lit(0)).alias("staging_id"),
        F.coalesce(F.max(F.array_max(F.transform("lines", lambda ln: ln["line_id"]))), F.lit(0)).alias("line_id"),
    )


def known_invoices(staged: DataFrame) -> Known:
    """Reads everything from the staging store itself."""
    return Known(store_keys(staged).select("dup_key", "staged_id"), *highest_ids(staged).first())


def typed_invoices(payloads: DataFrame) -> DataFrame:
    """Every distinct payload, parsed, typed and validated, with its duplicate key; materialized.

    Later filters and joins would otherwise be rewritten onto the raw JSON
    expressions and parse every payload again for each condition.
    """
    view = _with_errors(invoice_view(payloads, accepted_only=False))
    view = view.withColumn("dup_key", dup_key(F.col("company_id"), F.col("vendor_id"), F.col("invoice_number")))
    view = view.withColumn("storable", _header_fits())
    shared_folder(view.sparkSession)
    return view.checkpoint()


def intake_verdicts(payloads: DataFrame, staged: DataFrame) -> DataFrame:
    """One verdict per distinct payload, plus the typed rows to stage.

    Returns every distinct payload with ``verdict``, ``duplicate_of``,
    ``errors``, ``line_count``, ``staging_id`` and, for received ones, the
    header columns and ``line_info`` the store needs.
    """
    return decide(typed_invoices(payloads), known_invoices(staged))


def decide(view: DataFrame, known: Known) -> DataFrame:
    """``intake_verdicts`` on ``typed_invoices``. Verdicts are found on a few narrow columns and joined to the invoices once."""
    narrow = view.where("accepted").select("payload_id", "dup_key", "storable", F.size("errors").alias("n_errors"), F.size("line_info").alias("n_lines"))
    valid = (F.col("n_errors") == 0) & F.col("storable")
    v = _with_keys(narrow, F.min(F.when(valid, F.col("payload_id"))).alias("winner_id"), known.keys)
    verdict = (
        F.when(F.col("staged_id").isNotNull(), F.lit("duplicate"))
        .when(F.col("winner_id") < F.col("payload_id"), F.lit("duplicate"))
        .when(F.col("n_errors") > 0, F.lit("invalid"))
        .when(~F.col("storable"), F.lit("unstorable"))
        .otherwise(F.lit("received"))
    )
    v = v.select("payload_id", "staged_id", "n_lines", verdict.alias("verdict")).checkpoint()
    received = v.where(F.col("verdict") == "received").select("payload_id", "n_lines")
    numbered = running_offsets(received, "payload_id", {"seq": F.lit(1), "line_offset": F.col("n_lines")})
    v = v.join(numbered.select("payload_id", "seq", "line_offset"), "payload_id", "left").select(
        "payload_id",
        "verdict",
        "staged_id",
        (F.col("seq") + (known.last_staging_id + 1)).alias("staging_id"),
        (F.col("line_offset") + (known.last_line_id + 1)).alias("first_line_id"),
    )
    shapes = view.select("payload_id", "accepted", "received_at")
    out = shapes.where(~F.col("accepted")).unionByName(view.join(v, "payload_id"), allowMissingColumns=True)
    return out.select(
        "payload_id",
        F.when(~F.col("accepted"), F.lit("invalid_shape")).otherwise(F.col("verdict")).alias("verdict"),
        F.when(F.col("accepted"), F.col("staged_id")).alias("duplicate_of"),
        F.when(F.col("verdict") == "invalid", F.col("errors"))
        .otherwise(F.array().cast("array<string>"))
        .alias("errors"),
        F.when(F.col("verdict") == "received", F.size("line_info")).otherwise(F.lit(0)).cast("int").alias(
            "line_count"
        ),
        "staging_id",
        "first_line_id",
        "received_at",
        "company_id",
        "invoice_type",
        "invoice_number",
        "vendor_key",
        "vendor_id",
        "memo",
        "source_url",
        "currency",
        "invoice_date",
        "_export_date",
        "due_date",
        "total_amount",
        "raw_payload",
        "line_info",
    )


VERDICT_COLUMNS = ["payload_id", "verdict", "duplicate_of", "errors", "line_count", "staging_id"]


def staged_headers(verdicts: DataFrame, run_ts: Column) -> DataFrame:
    """Typed staging header rows of received payloads (status READY, created at ``run_ts``)."""
    r = verdicts.where(F.col("verdict") == "received")
    return r.select(
        "payload_id",
        "staging_id",
        "invoice_type",
        "invoice_number",
        "vendor_key",
        "vendor_id",
        "company_id",
        "invoice_date",
        F.coalesce(F.col("_export_date"), F.to_date("received_at")).alias("export_date"),
        "due_date",
        "currency",
        "total_amount",
        F.lit("READY").alias("status"),
        "raw_payload",
        run_ts.cast("timestamp_ntz").alias("created_at"),
        "memo",
        "source_url",
        "first_line_id",
        "line_info",
    )


def staged_line_rows(verdicts: DataFrame) -> DataFrame:
    """Typed staging line rows of received payloads, linked by payload and staging id."""
    r = verdicts.where(F.col("verdict") == "received")
    return r.select("payload_id", "staging_id", F.posexplode("line_info").alias("line_index", "l")).select(
        "payload_id",
        "staging_id",
        F.col("line_index").cast("int").alias("line_index"),
        "l.line_number",
        "l.line_type",
        "l.description",
        "l.line_amount",
        "l.quantity",
        "l.unit_cost",
        "l.po_key",
        "l.po_line_key",
        "l.rcvr_line_key",
        "l.gl_account_key",
        "l.item_key",
        "l.gl_account_number",
        "l",
    )


def store_rows(verdicts: DataFrame, run_ts: Column) -> DataFrame:
    """Received invoices in the staging-store layout, headers with their typed lines nested.

    Line ids continue from the store's highest line id in payload order, so
    a replay of the same input gives the same ids.
    """
    h = staged_headers(verdicts, run_ts)
    ts = run_ts.cast("timestamp_ntz")

    def to_line(ln: Column, i: Column) -> Column:
        return F.struct(
            (F.col("first_line_id") + i).alias("line_id"),
            ln["line_number"].alias("line_number"),
            ln["line_type"].alias("line_type"),
            ln["item_key"].alias("item_key"),
            ln["item_id"].alias("item_id"),
            ln["unit_cost"].alias("unit_cost"),
            ln["quantity"].alias("quantity"),
            ln["unit_measure"].alias("unit_measure"),
            ln["line_amount"].alias("line_amount"),
            ln["po_key"].alias("po_key"),
            ln["po_number"].alias("po_number"),
            ln["po_line_key"].alias("po_line_key"),
            ln["po_line_number"].alias("po_line_number"),
            ln["rcvr_line_key"].alias("rcvr_line_key"),
            ln["description"].alias("description"),
            ln["s_tax_class_key"].alias("s_tax_class_key"),
            ln["department"].alias("department"),
            ln["cost_center"].alias("cost_center"),
            ln["gl_account_key"].alias("gl_account_key"),
            ln["gl_account_number"].alias("gl_account_number"),
            ln["gl_account_description"].alias("gl_account_description"),
            ln["qty_ordered"].alias("qty_ordered"),
            ln["qty_received"].alias("qty_received"),
            ln["qty_invoiced"].alias("qty_invoiced"),
            ln["qty_open_to_receive"].alias("qty_open_to_receive"),
            ln["qty_returned_credit"].alias("qty_returned_credit"),
            ln["qty_returned_replacement"].alias("qty_returned_replacement"),
            ts.alias("created_at"),
        )

    return h.select(
        "staging_id",
        "invoice_type",
        "invoice_number",
        "vendor_key",
        "vendor_id",
        "company_id",
        "invoice_date",
        "export_date",
        "due_date",
        "memo",
        "source_url",
        "currency",
        "total_amount",
        "raw_payload",
        "status",
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("bigint").alias("session_key"),
        F.lit(None).cast("bigint").alias("voucher_key"),
        "created_at",
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
        F.transform("line_info", to_line).alias("lines"),
    )


def intake_outcomes(verdicts: DataFrame) -> DataFrame:
    """Verdict counts per received date, normalized company and verdict."""
    return (
        verdicts.select(
            F.to_date("received_at").alias("received_date"),
            "company_id",
            "verdict",
            "payload_id",
        )
        .groupBy("received_date", "company_id", "verdict")
        .agg(F.countDistinct("payload_id").alias("payloads"))
    )
