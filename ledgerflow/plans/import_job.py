"""Voucher import preparation and on-request pushes, written as one committed run each.

A run writes the import headers and details of the invoices it maps, the new
import sessions and company setup rows, and a status event per invoice
(PUSHED with its session, or STAGING_FAILED with a reason) together, so an
invoice's rows and its status never appear apart. Work is chosen by current
status: the stored one and every event that earlier runs committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import reconcile as R
from ledgerflow.operators import vouchers as Vo
from ledgerflow.sources.store import read_runs, staged_store, status_events, write_run

BLANK_COMPANY = "Company id is blank"
MAPPING_FAILED = "A value does not fit the import layout"
PUSHED_MESSAGE = "Rows written to import tables"


def last_session_key(staged: DataFrame, extra: list[DataFrame] = ()) -> Column:
    """Highest session key known to the staging store and any other given table (0 if none)."""
    keys = staged.select("session_key")
    for df in extra:
        keys = keys.unionByName(df.select("session_key"))
    return keys.agg(F.coalesce(F.max("session_key"), F.lit(0))).scalar()


def plan_import(
    staged: DataFrame,
    gl: DataFrame,
    company_setup: DataFrame,
    batch_size: int | None,
    run_ts: str,
    last_key: Column,
    tran_type: str = "IN",
    match_status: int = 2,
) -> dict[str, DataFrame]:
    """Every output of one import preparation run, as lazy frames keyed by table name."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    taken = Vo.take_next(staged, batch_size)
    batches = Vo.plan_batches(staged, batch_size)
    assigned, sessions, setup = Vo.assign_sessions(batches, last_key, company_setup, ts)
    session_of = assigned.select(
        "group_company", "group_date", "resumed_session", F.col("session_key").alias("_session")
    )
    t = taken.alias("t").join(
        session_of.alias("s"),
        (F.col("t.group_company") == F.col("s.group_company"))
        & (F.col("t.group_date") == F.col("s.group_date"))
        & F.col("t.resumed_session").eqNullSafe(F.col("s.resumed_session")),
        "left",
    ).select("t.*", "s._session")
    ready = t.where(~F.col("blank_company") & (F.col("status") == "READY"))
    headers = Vo.voucher_headers(ready, tran_type)
    details = Vo.voucher_details(ready, gl, match_status)
    fits = Vo.mapping_fits(headers, details)
    t = t.join(fits, "staging_id", "left")
    action = (
        F.when(F.col("blank_company"), F.lit("staging_failed"))
        .when(F.col("status") == "PUSHED", F.lit("resumed"))
        .when(F.col("fits"), F.lit("mapped"))
        .otherwise(F.lit("staging_failed"))
    )
    outcome = t.select(
        "staging_id",
        action.alias("action"),
        F.when(action == "staging_failed", "STAGING_FAILED").otherwise("PUSHED").alias("new_status"),
        "group_company",
        "group_date",
        F.when(action == "mapped", F.col("detail_rows")).otherwise(F.lit(0)).cast("int").alias("detail_rows"),
        F.when(~F.col("blank_company"), F.col("_session")).alias("session_key"),
    )
    mapped = outcome.where(F.col("action") == "mapped").select("staging_id", "session_key")
    import_headers = headers.join(mapped, "staging_id", "inner").drop("fits")
    import_details = details.join(mapped, "staging_id", "inner").drop("fits")
    events = outcome.where(F.col("action") != "resumed").select(
        "staging_id",
        F.col("new_status").alias("status"),
        "session_key",
        F.lit(None).cast("bigint").alias("voucher_key"),
        F.when(F.col("action") == "mapped", F.lit(PUSHED_MESSAGE))
        .when(F.col("group_company").isNull(), F.lit(BLANK_COMPANY))
        .otherwise(F.lit(MAPPING_FAILED))
        .alias("message"),
        ts.alias("processed_at"),
    )
    return {
        "outcome": outcome,
        "import_headers": import_headers,
        "import_details": import_details,
        "import_sessions": sessions,
        "company_setup": setup,
        "status_events": events,
    }


def run_prepare_import(
    spark: SparkSession,
    staged: DataFrame,
    gl: DataFrame,
    company_setup: DataFrame,
    root: str,
    run_id: str,
    run_ts: str,
    batch_size: int | None = 100,
    attempts: DataFrame | None = None,
) -> DataFrame:
    """Plans, maps and writes one import run; returns one row per taken invoice.

    ``staged`` is the store before any run under ``root``. New sessions follow
    the highest key that invoices, earlier runs and ``attempts`` know. The
    invoices the run takes (all eligible ones if ``batch_size`` is None) are
    materialized once, so the outputs do not each scan the whole store again.
    """
    events = status_events(spark, root)
    store = staged_store(spark, staged, root)
    # The next invoices are found on a few columns; raw texts and lines are read for them alone.
    state = ["status", "session_key", "voucher_key", "message", "processed_at"]
    narrow = R.with_current_status(store.select("staging_id", "company_id", "created_at", *state), events)
    known = [read_runs(spark, root, "import_sessions"), attempts]
    last_key = spark.range(1).select(last_session_key(narrow, [df for df in known if df is not None])).first()[0]
    earlier_setup = read_runs(spark, root, "company_setup")
    if earlier_setup is not None:
        company_setup = company_setup.select("company_id").union(earlier_setup.select("company_id"))
    chosen = Vo.next_invoices(narrow, batch_size).select("staging_id", *state).checkpoint()
    taken = store.drop(*state).join(chosen, "staging_id").select(*store.columns).checkpoint()
    out = plan_import(taken, gl, company_setup, batch_size, run_ts, F.lit(last_key).cast("bigint"))
    outcome = out["outcome"].checkpoint()
    out["outcome"] = outcome
    out["status_events"] = R.number_events(out["status_events"], events)
    if write_run(spark, root, run_id, out, run_ts):
        return outcome
    return read_runs(spark, root, "outcome").where(F.col("run_id") == run_id).drop("run_id")


def run_push_requests(
    spark: SparkSession,
    requests: DataFrame,
    staged: DataFrame,
    gl: DataFrame,
    root: str,
    run_id: str,
    run_ts: str,
    tran_type: str = "IN",
    match_status: int = 2,
) -> DataFrame:
    """Pushes the requested invoices that can go under one new session; returns one row per request."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    earlier = status_events(spark, root)
    staged = R.with_current_status(staged_store(spark, staged, root), earlier)
    sessions = read_runs(spark, root, "import_sessions")
    verdicts = Vo.resolve_push_requests(requests, staged).checkpoint()
    session = last_session_key(staged, [] if sessions is None else [sessions]) + F.lit(1)
    go = staged.join(verdicts.where(F.col("verdict") == "pushed").select("staging_id").distinct(), "staging_id", "left_semi")
    headers = Vo.voucher_headers(go, tran_type).drop("fits").withColumn("session_key", session)
    details = Vo.voucher_details(go, gl, match_status).drop("fits").withColumn("session_key", session)
    events = go.select(
        "staging_id",
        F.lit("PUSHED").alias("status"),
        session.cast("bigint").alias("session_key"),
        F.lit(None).cast("bigint").alias("voucher_key"),
        F.lit("Rows written to import tables on request").alias("message"),
        ts.alias("processed_at"),
    )
    written = write_run(
        spark,
        root,
        run_id,
        {"push_requests": verdicts, "import_headers": headers, "import_details": details, "status_events": R.number_events(events, earlier)},
        run_ts,
    )
    if written:
        return verdicts
    return read_runs(spark, root, "push_requests").where(F.col("run_id") == run_id).drop("run_id")
