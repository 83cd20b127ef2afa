"""Reconciliation run: outcomes, status events, run summary and failure notices, written together.

Imported invoices get an IMPORTED event with the matched voucher key, failed
ones IMPORT_FAILED with the log message; deferred invoices stay PUSHED and get
no event. Rerunning the same run id adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import reconcile as R
from ledgerflow.sources.store import read_runs, staged_store, status_events, write_run

IMPORTED_MESSAGE = "Voucher created"


def run_reconcile(
    spark: SparkSession,
    staged: DataFrame,
    attempts: DataFrame,
    voucher_trail: DataFrame,
    vouchers: DataFrame,
    import_log: DataFrame,
    root: str,
    run_id: str,
    run_ts: str,
) -> DataFrame:
    """Decides each pushed invoice's outcome and writes events, summary and notices; returns outcomes.

    ``staged`` is the store before any run under ``root``; what these staged
    and pushed counts as well.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    earlier = status_events(spark, root)
    staged = R.with_current_status(staged_store(spark, staged, root), earlier)
    outcomes = R.reconcile_import_run(staged, attempts, voucher_trail, vouchers, import_log).checkpoint()
    final = outcomes.where(F.col("outcome").isin("IMPORTED", "IMPORT_FAILED"))
    events = final.select(
        "staging_id",
        F.col("outcome").alias("status"),
        "session_key",
        "voucher_key",
        F.when(F.col("outcome") == "IMPORTED", F.lit(IMPORTED_MESSAGE)).otherwise(F.col("message")).alias("message"),
        ts.alias("processed_at"),
    )
    written = write_run(
        spark,
        root,
        run_id,
        {
            "outcomes": outcomes.select(*R.OUTCOME_COLUMNS),
            "status_events": R.number_events(events, earlier),
            "import_summary": R.import_summary(outcomes),
            "failure_notices": R.failure_notices(outcomes, import_log),
        },
        run_ts,
    )
    if written:
        return outcomes.select(*R.OUTCOME_COLUMNS)
    return read_runs(spark, root, "outcomes").where(F.col("run_id") == run_id).drop("run_id")


def run_requeue(
    spark: SparkSession,
    requested: DataFrame,
    staged: DataFrame,
    root: str,
    run_id: str,
    run_ts: str,
) -> DataFrame:
    """Requeues the requested invoices against their current status; appends READY events.

    The current status folds the stored state with every status event
    committed under ``root``, so requeuing the same list twice reports
    ``READY`` as the previous status the second time.
    """
    current = R.invoice_status(staged_store(spark, staged, root), status_events(spark, root))
    report, new_events = R.requeue_invoices(requested, current, F.lit(run_ts))
    report = report.checkpoint()
    if write_run(spark, root, run_id, {"requeue_report": report, "status_events": new_events}, run_ts):
        return report
    return read_runs(spark, root, "requeue_report").where(F.col("run_id") == run_id).drop("run_id")
