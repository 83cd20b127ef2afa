"""Every job run over a folder of tables: ``job(spark, folder) -> DataFrame``.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``folder`` (``<folder>/<table>.parquet``), runs the job over all rows
with the parameters below, and returns the result. Jobs that write (intake,
import preparation, pushes, requeues, reconciliation, export) write under a
fresh folder inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.tables import clamp_page
from ledgerflow.operators import estimates as Es
from ledgerflow.operators import extracts as E
from ledgerflow.operators import identity as Id
from ledgerflow.operators import inbox as Ib
from ledgerflow.operators import intake as I
from ledgerflow.operators import matching as Mt
from ledgerflow.operators import reconcile as R
from ledgerflow.operators import reports as Rp
from ledgerflow.operators import suggest as Sg
from ledgerflow.operators import vouchers as Vo
from ledgerflow.plans import export_job, import_job, intake_job, lifecycle_job, reconcile_job
from ledgerflow.schemas import TABLES
from ledgerflow.session import new_work_folder, shared_folder
from ledgerflow.sources import page_store
from ledgerflow.sources.tables import Tables

# Parameters of the scheduled runs. Results repeat because time is passed in.
RUN_TS = "2026-07-01 00:00:00"
AS_OF_DATE = "2026-07-01"
UPDATED_SINCE = None  # incremental extracts export everything when no bound is given
BATCH_SIZE = 100
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _t(spark: SparkSession, folder: str) -> Tables:
    shared_folder(spark)
    return Tables(spark, folder)


# -- extracts ---------------------------------------------------------------

def extract_vendors(spark, folder):
    return E.extract_vendors(_t(spark, folder).ap_vendors, UPDATED_SINCE)


def vendors_page(spark, folder):
    return E.vendors_page(_t(spark, folder).ap_vendors, clamp_page(1, 100), UPDATED_SINCE)


def extract_gl_accounts(spark, folder):
    return E.extract_gl_accounts(_t(spark, folder).gl_accounts, UPDATED_SINCE)


def gl_accounts_page(spark, folder):
    page = clamp_page(1, None, default_size=500, max_size=1000)
    return E.gl_accounts_page(_t(spark, folder).gl_accounts, page, UPDATED_SINCE)


def gl_account_versions(spark, folder):
    return E.gl_account_versions(_t(spark, folder).gl_accounts)


def extract_open_invoices(spark, folder):
    t = _t(spark, folder)
    return E.extract_open_invoices(t.vouchers, t.ap_vendors, UPDATED_SINCE)


def open_invoices_page(spark, folder):
    t = _t(spark, folder)
    return E.open_invoices_page(t.vouchers, t.ap_vendors, clamp_page(1, 100), UPDATED_SINCE)


def extract_invoice_lines(spark, folder):
    t = _t(spark, folder)
    out = E.extract_invoice_lines(t.vouchers, t.ap_vendors, t.voucher_lines, t.po_lines, t.gl_accounts, UPDATED_SINCE)
    return out.select(*out.columns[:19])


def extract_invoices_with_lines(spark, folder):
    t = _t(spark, folder)
    return E.extract_invoices_with_lines(
        t.vouchers, t.ap_vendors, t.voucher_lines, t.po_lines, t.purchase_orders, t.receipts, t.gl_accounts, UPDATED_SINCE
    )


def extract_purchase_orders(spark, folder):
    t = _t(spark, folder)
    return E.extract_purchase_orders(t.purchase_orders, t.ap_vendors, t.po_lines, t.gl_accounts, UPDATED_SINCE)


def extract_receipts(spark, folder):
    t = _t(spark, folder)
    return E.extract_receipts(t.receipts, t.ap_vendors, t.po_lines, t.purchase_orders, UPDATED_SINCE)


def extract_pages(spark, folder):
    """Stores the invoice-line and receipt extracts by page and lists where every row lies."""
    t = _t(spark, folder)
    root = new_work_folder(spark, "pages")
    lines = E.extract_invoice_lines(t.vouchers, t.ap_vendors, t.voucher_lines, t.po_lines, t.gl_accounts, UPDATED_SINCE)
    extracts = {"invoice_lines": lines, "receipts": extract_receipts(spark, folder)}
    page_store.store_pages(spark, root, "full", {n: (df, E.page_order(n)) for n, df in extracts.items()}, clamp_page().size)
    keys = {"invoice_lines": "voucher_line_key", "receipts": "receipt_line_key"}
    lines, receipts = (
        page_store.all_pages(spark, root, "full", n).select(F.lit(n).alias("extract"), "position", "page", F.col(key).alias("line_key"), "dist_key")
        for n, key in keys.items()
    )
    return lines.unionByName(receipts)


def _extracts(t: Tables) -> dict[str, DataFrame]:
    return {
        "extract_vendors": E.extract_vendors(t.ap_vendors, UPDATED_SINCE),
        "extract_gl_accounts": E.extract_gl_accounts(t.gl_accounts, UPDATED_SINCE),
        "extract_open_invoices": E.extract_open_invoices(t.vouchers, t.ap_vendors, UPDATED_SINCE),
        "extract_invoice_lines": extract_invoice_lines(t.spark, t.folder),
        "extract_invoices_with_lines": E.extract_invoices_with_lines(
            t.vouchers, t.ap_vendors, t.voucher_lines, t.po_lines, t.purchase_orders, t.receipts, t.gl_accounts, UPDATED_SINCE
        ),
        "extract_purchase_orders": E.extract_purchase_orders(t.purchase_orders, t.ap_vendors, t.po_lines, t.gl_accounts, UPDATED_SINCE),
        "extract_receipts": E.extract_receipts(t.receipts, t.ap_vendors, t.po_lines, t.purchase_orders, UPDATED_SINCE),
    }


def daily_extract_export(spark, folder):
    t = _t(spark, folder)
    root = new_work_folder(spark, "export")
    return export_job.run_export(spark, _extracts(t), root, "daily")


# -- intake -----------------------------------------------------------------

def parse_invoices(spark, folder):
    return I.parse_invoices(_t(spark, folder).invoice_payloads)


def normalize_invoices(spark, folder):
    return I.normalize_invoices(_t(spark, folder).invoice_payloads)


def classify_lines(spark, folder):
    return I.classify_lines(_t(spark, folder).invoice_payloads)


def validate_invoices(spark, folder):
    return I.validate_invoices(_t(spark, folder).invoice_payloads)


def reconcile_totals(spark, folder):
    return I.reconcile_totals(_t(spark, folder).invoice_payloads)


def detect_duplicates(spark, folder):
    t = _t(spark, folder)
    return I.detect_duplicates(t.invoice_payloads, t.staged_invoices)


def _verdicts(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return I.intake_verdicts(t.invoice_payloads, t.staged_invoices).checkpoint()


def invoice_intake_batch(spark, folder):
    t = _t(spark, folder)
    root = new_work_folder(spark, "intake")
    return intake_job.run_intake(spark, t.invoice_payloads, t.staged_invoices, root, "batch", RUN_TS)


def stage_invoices(spark, folder):
    h = I.staged_headers(_verdicts(spark, folder), F.lit(RUN_TS))
    return h.select(
        "payload_id", "staging_id", "invoice_type", "invoice_number", "vendor_key", "vendor_id", "company_id",
        "invoice_date", "export_date", "due_date", "currency", "total_amount", "status", "raw_payload", "created_at",
    )


def stage_lines(spark, folder):
    return I.staged_line_rows(_verdicts(spark, folder)).drop("staging_id", "l")


def intake_outcomes(spark, folder):
    return I.intake_outcomes(_verdicts(spark, folder))


def payload_replay_dedup(spark, folder):
    return Ib.payload_replay_dedup(_t(spark, folder).invoice_payloads)


def validation_failure_counts(spark, folder):
    return Ib.validation_failure_counts(_t(spark, folder).invoice_payloads)


def payload_field_profile(spark, folder):
    return Ib.payload_field_profile(_t(spark, folder).invoice_payloads)


def vendor_invoice_volume(spark, folder):
    return Ib.vendor_invoice_volume(_t(spark, folder).invoice_payloads)


def approx_distinct_vendors(spark, folder):
    return Es.approx_distinct_vendors(_t(spark, folder).invoice_payloads)


def approx_intake_lag(spark, folder):
    return Es.approx_intake_lag(_t(spark, folder).invoice_payloads)


def heavy_hitter_vendors(spark, folder):
    return Es.heavy_hitter_vendors(_t(spark, folder).invoice_payloads)


def invoice_resend_chains(spark, folder):
    return Id.invoice_resend_chains(_t(spark, folder).invoice_payloads)


# -- staging store and voucher preparation ------------------------------------

def staged_backlog(spark, folder):
    return Rp.staged_backlog(_t(spark, folder).staged_invoices, RUN_TS)


def stuck_invoices(spark, folder):
    return Rp.stuck_invoices(_t(spark, folder).staged_invoices, RUN_TS, 24)


def import_latency(spark, folder):
    return Rp.import_latency(_t(spark, folder).staged_invoices)


def staged_duplicate_groups(spark, folder):
    return Rp.staged_duplicate_groups(_t(spark, folder).staged_invoices)


def approx_amount_quantiles(spark, folder):
    return Es.approx_amount_quantiles(_t(spark, folder).staged_invoices)


def plan_batches(spark, folder):
    return Vo.plan_batches(_t(spark, folder).staged_invoices, BATCH_SIZE)


def assign_sessions(spark, folder):
    t = _t(spark, folder)
    staged = t.staged_invoices
    batches = Vo.plan_batches(staged, BATCH_SIZE)
    setup = spark.createDataFrame([], TABLES["company_setup"])
    assigned, _, _ = Vo.assign_sessions(batches, import_job.last_session_key(staged), setup, F.lit(RUN_TS))
    return assigned.select("group_company", "group_date", "resumed_session", "session_key", "new_session", "invoices", "staging_ids")


def voucher_headers(spark, folder):
    return Vo.voucher_headers(_t(spark, folder).staged_invoices)


def voucher_details(spark, folder):
    t = _t(spark, folder)
    return Vo.voucher_details(t.staged_invoices, t.gl_accounts).select(*Vo.DETAIL_COLUMNS)


def import_preflight(spark, folder):
    t = _t(spark, folder)
    return Vo.import_preflight(t.staged_invoices, t.gl_accounts)


def prepare_voucher_import(spark, folder):
    t = _t(spark, folder)
    setup = spark.createDataFrame([], TABLES["company_setup"])
    root = new_work_folder(spark, "import")
    return import_job.run_prepare_import(spark, t.staged_invoices, t.gl_accounts, setup, root, "prepare", RUN_TS, BATCH_SIZE)


def invoice_lifecycle(spark, folder):
    """Two days of intake, import and reconciliation in one store; the second finds nothing new to do."""
    t = _t(spark, folder)
    root = new_work_folder(spark, "lifecycle")
    for day in ("first", "second"):
        lifecycle_job.run_cycle(spark, t, t.invoice_payloads, root, day, RUN_TS)
    return lifecycle_job.standing(spark, t.staged_invoices, root)


def gl_account_suggestion(spark, folder):
    t = _t(spark, folder)
    return Sg.gl_account_suggestion(t.staged_invoices, t.po_lines)


def invoice_status(spark, folder):
    return R.invoice_status(_t(spark, folder).staged_invoices).drop("last_event_seq")


# -- reconciliation -------------------------------------------------------------

def verify_vouchers(spark, folder):
    t = _t(spark, folder)
    return R.verify_vouchers(t.staged_invoices, t.voucher_trail, t.vouchers).select(
        "staging_id", "voucher_key", "matched_in", "candidates"
    )


def failure_messages(spark, folder):
    t = _t(spark, folder)
    v = R.verify_vouchers(t.staged_invoices, t.voucher_trail, t.vouchers)
    return R.failure_messages(v.where(F.col("voucher_key").isNull()), t.import_log)


def _outcomes(t: Tables) -> DataFrame:
    return R.reconcile_import_run(t.staged_invoices, t.import_attempts, t.voucher_trail, t.vouchers, t.import_log)


def reconcile_import_run(spark, folder):
    t = _t(spark, folder)
    root = new_work_folder(spark, "reconcile")
    return reconcile_job.run_reconcile(
        spark, t.staged_invoices, t.import_attempts, t.voucher_trail, t.vouchers, t.import_log, root, "reconcile", RUN_TS
    )


def import_summary(spark, folder):
    return R.import_summary(_outcomes(_t(spark, folder)))


def failure_notices(spark, folder):
    t = _t(spark, folder)
    return R.failure_notices(_outcomes(t), t.import_log)


def import_retry_stats(spark, folder):
    return Rp.import_retry_stats(_t(spark, folder).import_attempts)


def import_failure_reasons(spark, folder):
    return Rp.import_failure_reasons(_t(spark, folder).import_log)


def voucher_trail_conflicts(spark, folder):
    t = _t(spark, folder)
    return Rp.voucher_trail_conflicts(t.voucher_trail, t.vouchers)


def import_log_orphans(spark, folder):
    t = _t(spark, folder)
    return Rp.import_log_orphans(t.import_log, t.staged_invoices)


# -- AP documents -----------------------------------------------------------------

def ap_aging(spark, folder):
    return Rp.ap_aging(_t(spark, folder).vouchers, AS_OF_DATE)


def payment_due_schedule(spark, folder):
    return Rp.payment_due_schedule(_t(spark, folder).vouchers)


def vendor_spend_rollup(spark, folder):
    return Rp.vendor_spend_rollup(_t(spark, folder).vouchers)


def received_not_invoiced(spark, folder):
    t = _t(spark, folder)
    return Rp.received_not_invoiced(t.po_lines, t.purchase_orders)


def open_po_commitments(spark, folder):
    t = _t(spark, folder)
    return Rp.open_po_commitments(t.po_lines, t.purchase_orders)


def po_price_variance(spark, folder):
    t = _t(spark, folder)
    return Rp.po_price_variance(t.voucher_lines, t.po_lines, t.vouchers)


def invoiced_over_received(spark, folder):
    t = _t(spark, folder)
    return Rp.invoiced_over_received(t.voucher_lines, t.po_lines, t.receipts)


def voucher_audit_sample(spark, folder):
    return Es.voucher_audit_sample(_t(spark, folder).vouchers, SAMPLE_FRACTION, SAMPLE_SEED)


def vendor_identity_clusters(spark, folder):
    return Id.vendor_identity_clusters(_t(spark, folder).ap_vendors)


# -- checks before payment ------------------------------------------------------

def three_way_match(spark, folder):
    t = _t(spark, folder)
    return Mt.three_way_match(t.staged_invoices, t.po_lines, t.purchase_orders, t.receipts)


def duplicate_payment_risk(spark, folder):
    t = _t(spark, folder)
    return Mt.duplicate_payment_risk(t.vouchers, t.manual_vouchers)


def vendor_master_changes(spark, folder):
    t = _t(spark, folder)
    return Mt.vendor_master_changes(t.ap_vendors_prev, t.ap_vendors)


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect, tables as views under their names) for the runs above that have it.

    Each file computes the same rows as the run of the same name with the
    parameters of this module; the test suite compares the two.
    """
    from importlib import resources

    out = {}
    for f in resources.files("ledgerflow.plans").joinpath("sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
