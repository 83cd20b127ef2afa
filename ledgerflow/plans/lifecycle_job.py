"""Invoices from payload to voucher in one store that every later run finds again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import reconcile as R
from ledgerflow.plans import import_job, intake_job, reconcile_job
from ledgerflow.schemas import TABLES
from ledgerflow.sources.store import read_runs, staged_store, status_events
from ledgerflow.sources.tables import Tables


def run_cycle(spark: SparkSession, tables: Tables, payloads: DataFrame, root: str, cycle: str, run_ts: str) -> None:
    """Stages new payloads, imports every eligible invoice and reconciles what was pushed.

    A cycle that stopped half-way can be run again under its name: steps that
    were committed are not repeated.
    """
    staged, setup = tables.staged_invoices, spark.createDataFrame([], TABLES["company_setup"])
    intake_job.run_intake(spark, payloads, staged, root, f"{cycle}-intake", run_ts)
    import_job.run_prepare_import(
        spark, staged, tables.gl_accounts, setup, root, f"{cycle}-import", run_ts, None, tables.import_attempts
    )
    reconcile_job.run_reconcile(
        spark, staged, tables.import_attempts, tables.voucher_trail, tables.vouchers, tables.import_log,
        root, f"{cycle}-reconcile", run_ts,
    )


def standing(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    """Where every invoice of the store stands, where it came from, and how often it was mapped for import.

    ``staged`` is the store before the first cycle; at least one must have run.
    """
    received = read_runs(spark, root, intake_job.VERDICTS).where("staging_id is not null").select("staging_id", "payload_id")
    mapped = read_runs(spark, root, "import_headers").groupBy("staging_id").agg(F.count(F.lit(1)).cast("int").alias("times_mapped"))
    now = R.with_current_status(staged_store(spark, staged, root), status_events(spark, root))
    rows = now.select("staging_id", "status", "voucher_key").join(received, "staging_id", "left").join(mapped, "staging_id", "left")
    return rows.select(
        F.when(F.col("payload_id").isNull(), F.col("staging_id")).alias("stored_id"),
        "payload_id",
        "staging_id",
        "status",
        "voucher_key",
        F.coalesce("times_mapped", F.lit(0)).alias("times_mapped"),
    )
