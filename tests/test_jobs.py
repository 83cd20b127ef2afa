"""Jobs that write: export read-back law, import runs written together, reruns adding nothing."""

import tempfile

from pyspark.sql import functions as F

from ledgerflow.operators import extracts as E
from ledgerflow.plans import export_job, import_job, reconcile_job
from ledgerflow.schemas import TABLES
from ledgerflow.sources.store import read_runs
from ledgerflow.sources.tables import Tables


def test_export_reads_back_exactly(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="export-test-")
    extracts = {
        "extract_vendors": E.extract_vendors(t.ap_vendors),
        "extract_purchase_orders": E.extract_purchase_orders(t.purchase_orders, t.ap_vendors, t.po_lines, t.gl_accounts),
    }
    counts = {r.extract: r.rows_written for r in export_job.run_export(spark, extracts, root, "d1").collect()}
    for name, df in extracts.items():
        back = export_job.read_export(spark, root, name, df.schema)
        assert counts[name] == df.count() == back.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # A second export replaces what readers see without deleting the first.
    export_job.run_export(spark, {"extract_vendors": extracts["extract_vendors"].limit(3)}, root, "d2")
    assert export_job.read_export(spark, root, "extract_vendors", extracts["extract_vendors"].schema).count() == 3
    raw = spark.read.text(f"{root}/extract_purchase_orders/v={export_job.current_version(spark, root, 'extract_purchase_orders')}")
    assert raw.where(F.col("value").contains('"lines":[]') | F.col("value").contains('"lines":[{')).count() == raw.count()


def test_prepare_import_writes_rows_and_events_together(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    root = tempfile.mkdtemp(prefix="import-test-")
    setup = spark.createDataFrame([], TABLES["company_setup"])
    out = import_job.run_prepare_import(spark, t.staged_invoices, t.gl_accounts, setup, root, "r1", "2026-07-01 00:00:00", 100)
    rows = {r.staging_id: r for r in out.collect()}
    assert len(rows) == 100
    mapped = {k for k, r in rows.items() if r.action == "mapped"}
    headers = read_runs(spark, root, "import_headers")
    details = read_runs(spark, root, "import_details")
    events = read_runs(spark, root, "status_events")
    assert {r.staging_id for r in headers.collect()} == mapped
    assert details.count() == sum(rows[k].detail_rows for k in mapped)
    assert {r.staging_id for r in events.collect()} == {k for k, r in rows.items() if r.action != "resumed"}
    sessions = read_runs(spark, root, "import_sessions").collect()
    new_batches = {(r.group_company, r.group_date) for r in rows.values() if r.action == "mapped"}
    assert len(sessions) >= len(new_batches) - 0
    # Same run id again: nothing new is written.
    import_job.run_prepare_import(spark, t.staged_invoices, t.gl_accounts, setup, root, "r1", "2026-07-01 00:00:00", 100)
    assert read_runs(spark, root, "import_headers").count() == headers.count()


def test_reconcile_rerun_adds_no_second_event(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    root = tempfile.mkdtemp(prefix="reconcile-test-")
    args = (t.staged_invoices, t.import_attempts, t.voucher_trail, t.vouchers, t.import_log, root, "run", "2026-07-01 00:00:00")
    first = reconcile_job.run_reconcile(spark, *args).count()
    n_events = read_runs(spark, root, "status_events").count()
    assert reconcile_job.run_reconcile(spark, *args).count() == first
    assert read_runs(spark, root, "status_events").count() == n_events
    summary = read_runs(spark, root, "import_summary").where(F.col("session_key").isNull()).collect()[0]
    assert summary.imported + summary.failed + summary.deferred + summary.no_attempt == summary.pushed == first
