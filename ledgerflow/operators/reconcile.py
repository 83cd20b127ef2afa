"""Reconciliation: what the ERP made of the pushed invoices, why imports failed, current status.

The ERP posts vouchers on its own; these jobs read what it leaves behind (the
voucher log and pending vouchers in ``voucher_trail``, posted ``vouchers``,
the ``import_log`` and the ``import_attempts`` of each session) and decide
each invoice's outcome. Candidate vouchers are aggregated per lookup key
before they meet the invoices, and log rows reach their invoice through an
equi-join on (session, prefix), so no step pairs up all rows sharing a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import match_key, sql_trim
from ledgerflow.operators.vouchers import tran_no, voucher_no

TRAN_NO_LENGTH = 15
SOURCES = [("LOG", 0), ("PENDING", 1), ("POSTED", 2)]
NO_LOG_ROWS = "no import log rows"
DEFERRED_CODE = -20


def _invoice_keys(staged: DataFrame) -> DataFrame:
    return staged.select(
        "staging_id",
        "session_key",
        "invoice_number",
        "company_id",
        "vendor_id",
        "status",
        "export_date",
        "created_at",
        tran_no(F.col("invoice_number")).alias("tran_no"),
        match_key("company_id").alias("_ck"),
        match_key(tran_no(F.col("invoice_number"))).alias("_tk"),
        match_key(voucher_no(F.col("staging_id"))).alias("_vk"),
    )


def _best_per_key(rows: DataFrame, keys: list[str], prio: int) -> DataFrame:
    """Highest voucher key and candidate count per lookup key of one source."""
    return rows.groupBy(*keys).agg(
        F.max("voucher_key").alias(f"_best{prio}"), F.count(F.lit(1)).alias(f"_n{prio}")
    )


def verify_vouchers(staged: DataFrame, voucher_trail: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Best matching voucher of each PUSHED, IMPORTED or IMPORT_FAILED invoice, and where it was.

    The voucher log matches on company, transaction number and voucher
    number; pending and posted vouchers on the first two only (vendor is not
    compared). The highest voucher key wins; ties go to LOG, then PENDING,
    then POSTED.
    """
    inv = _invoice_keys(staged.where(F.col("status").isin("PUSHED", "IMPORTED", "IMPORT_FAILED")))
    trail = voucher_trail.select(
        "source_table",
        "voucher_key",
        match_key("company_id").alias("_ck"),
        match_key("tran_no").alias("_tk"),
        match_key("voucher_no").alias("_vk"),
    )
    log = _best_per_key(trail.where(F.col("source_table") == "LOG"), ["_ck", "_tk", "_vk"], 0)
    pending = _best_per_key(trail.where(F.col("source_table") == "PENDING"), ["_ck", "_tk"], 1)
    posted = _best_per_key(
        vouchers.select("voucher_key", match_key("company_id").alias("_ck"), match_key("tran_no").alias("_tk")),
        ["_ck", "_tk"],
        2,
    )
    j = inv.join(log, ["_ck", "_tk", "_vk"], "left").join(pending, ["_ck", "_tk"], "left").join(posted, ["_ck", "_tk"], "left")
    # Rank candidates by (voucher key, source priority reversed) and keep the best.
    cands = F.array(
        *[
            F.when(F.col(f"_best{p}").isNotNull(), F.struct(F.col(f"_best{p}").alias("k"), F.lit(-p).alias("p"), F.lit(s).alias("s")))
            for s, p in SOURCES
        ]
    )
    best = F.array_max(F.array_compact(cands))
    n = F.coalesce(F.col("_n0"), F.lit(0)) + F.coalesce(F.col("_n1"), F.lit(0)) + F.coalesce(F.col("_n2"), F.lit(0))
    return j.select(
        "staging_id",
        best["k"].alias("voucher_key"),
        best["s"].alias("matched_in"),
        n.cast("bigint").alias("candidates"),
        "session_key",
        "tran_no",
        "invoice_number",
        "company_id",
        "vendor_id",
        "status",
        "export_date",
        "created_at",
    )


def _log_prefixes(import_log: DataFrame) -> DataFrame:
    """Each log row once per distinct prefix (1..15 characters) of its entity id and column value."""
    lengths = F.sequence(F.lit(1), F.lit(TRAN_NO_LENGTH))

    def prefixes(c: str) -> Column:
        return F.transform(
            F.filter(lengths, lambda n: n <= F.coalesce(F.length(c), F.lit(0))), lambda n: F.substring(c, 1, n)
        )

    return import_log.select(
        "session_key",
        "entry_no",
        F.explode(F.array_distinct(F.concat(prefixes("entity_id"), prefixes("column_value")))).alias("tran_no"),
    )


def matching_log_rows(invoices: DataFrame, import_log: DataFrame) -> DataFrame:
    """Log rows of each invoice's session whose entity id or column value starts with its tran_no.

    ``invoices`` has ``staging_id``, ``session_key`` and ``tran_no``. The
    prefix match is a literal one ('_' and '%' are plain characters), done as
    an equi-join on (session, prefix). The prefixes are never broadcast: they
    are many times larger than the log, by whose size Spark would judge them.
    """
    hits = _log_prefixes(import_log).hint("merge").join(
        invoices.select("staging_id", "session_key", "tran_no").where(F.col("tran_no").isNotNull()),
        ["session_key", "tran_no"],
        "inner",
    )
    rows = hits.select("staging_id", "session_key", "entry_no").distinct()
    return rows.join(import_log, ["session_key", "entry_no"], "inner")


def failure_messages(unmatched: DataFrame, import_log: DataFrame) -> DataFrame:
    """Log row count and joined non-empty comments (entry order, ' | ') per unmatched invoice."""
    rows = matching_log_rows(unmatched, import_log)
    agg = rows.groupBy("staging_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sort_array(F.collect_list(F.struct("entry_no", sql_trim("comment").alias("c")))).alias("_entries"),
    )
    comments = F.transform(F.filter("_entries", lambda e: e["c"].isNotNull() & (e["c"] != "")), lambda e: e["c"])
    agg = agg.select("staging_id", "log_rows", F.array_join(comments, " | ").alias("_joined"))
    j = unmatched.select("staging_id", "session_key", "tran_no").join(agg, "staging_id", "left")
    return j.select(
        "staging_id",
        "session_key",
        "tran_no",
        F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint").alias("log_rows"),
        F.when(F.col("log_rows").isNull(), F.lit(NO_LOG_ROWS)).otherwise(F.col("_joined")).alias("message"),
    )


def session_attempts(import_attempts: DataFrame) -> DataFrame:
    """Per session: attempt count, whether all were deferred (-20), and the first decisive attempt."""
    a = import_attempts.dropDuplicates(["session_key", "attempt"])
    decisive = F.min_by(
        F.struct("attempt", "result_code"), F.when(F.col("result_code") != DEFERRED_CODE, F.col("attempt"))
    )
    return a.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("attempt").alias("max_attempt"),
        F.bool_and(F.col("result_code") == DEFERRED_CODE).alias("all_deferred"),
        F.min(F.when(F.col("result_code") != DEFERRED_CODE, F.col("attempt"))).alias("first_attempt"),
        decisive.alias("_d"),
    )


def reconcile_import_run(
    staged: DataFrame,
    import_attempts: DataFrame,
    voucher_trail: DataFrame,
    vouchers: DataFrame,
    import_log: DataFrame,
) -> DataFrame:
    """Outcome of each PUSHED invoice with a session: IMPORTED, IMPORT_FAILED, DEFERRED or NO_ATTEMPT.

    When every attempt returned -20 the batch is deferred and stays PUSHED.
    Otherwise the first attempt with another code gives result code and
    attempt number, and only the voucher match decides the outcome.
    """
    pushed = staged.where((F.col("status") == "PUSHED") & F.col("session_key").isNotNull())
    verified = verify_vouchers(pushed, voucher_trail, vouchers)
    unmatched = verified.where(F.col("voucher_key").isNull())
    msgs = failure_messages(unmatched, import_log).select("staging_id", F.col("message").alias("_fail_msg"))
    att = session_attempts(import_attempts)
    j = verified.join(att, "session_key", "left").join(msgs, "staging_id", "left")
    no_attempt = F.col("n_attempts").isNull()
    deferred = ~no_attempt & F.col("all_deferred")
    outcome = (
        F.when(no_attempt, F.lit("NO_ATTEMPT"))
        .when(deferred, F.lit("DEFERRED"))
        .when(F.col("voucher_key").isNotNull(), F.lit("IMPORTED"))
        .otherwise(F.lit("IMPORT_FAILED"))
    )
    decided = ~no_attempt & ~deferred
    return j.select(
        "staging_id",
        "session_key",
        outcome.alias("outcome"),
        F.when(deferred, F.lit(DEFERRED_CODE)).when(decided, F.col("_d.result_code")).cast("int").alias("result_code"),
        F.when(deferred, F.col("n_attempts")).when(decided, F.col("_d.attempt")).cast("int").alias("attempts"),
        F.when(decided & F.col("voucher_key").isNotNull(), F.col("voucher_key")).alias("voucher_key"),
        F.when(decided & F.col("voucher_key").isNotNull(), F.col("matched_in")).alias("matched_in"),
        F.when(outcome == "IMPORT_FAILED", F.col("_fail_msg")).alias("message"),
        "tran_no",
        "invoice_number",
        "company_id",
        "vendor_id",
        "export_date",
        "created_at",
    )


OUTCOME_COLUMNS = ["staging_id", "session_key", "outcome", "result_code", "attempts", "voucher_key", "matched_in", "message"]


def import_summary(outcomes: DataFrame) -> DataFrame:
    """Pushed, imported, failed, deferred and no-attempt counts per session, plus a run row."""
    counts = [
        F.count(F.lit(1)).alias("pushed"),
        F.count_if(F.col("outcome") == "IMPORTED").alias("imported"),
        F.count_if(F.col("outcome") == "IMPORT_FAILED").alias("failed"),
        F.count_if(F.col("outcome") == "DEFERRED").alias("deferred"),
        F.count_if(F.col("outcome") == "NO_ATTEMPT").alias("no_attempt"),
    ]
    g = outcomes.rollup("session_key").agg(*counts, F.grouping("session_key").alias("_g"))
    # rollup's total row is the one with grouping() = 1; a real null session cannot occur here.
    g = g.where((F.col("_g") == 1) | F.col("session_key").isNotNull())
    return g.select(
        F.when(F.col("_g") == 0, F.col("session_key")).alias("session_key"),
        *[F.col(c).cast("bigint").alias(c) for c in ["pushed", "imported", "failed", "deferred", "no_attempt"]],
    )


def _entry_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def failure_notices(outcomes: DataFrame, import_log: DataFrame) -> DataFrame:
    """Subject and body of a notice for each IMPORT_FAILED invoice, with its log entries."""
    failed = outcomes.where(F.col("outcome") == "IMPORT_FAILED")
    rows = matching_log_rows(failed, import_log)
    entry = F.concat_ws(
        " | ", *[_entry_text(c) for c in ["entry_no", "status", "entity_id", "column_id", "column_value", "comment"]]
    )
    per = rows.groupBy("staging_id").agg(F.sort_array(F.collect_list(F.struct("entry_no", entry.alias("t")))).alias("_e"))
    per = per.select("staging_id", F.transform("_e", lambda e: e["t"]).alias("log_entries"))
    j = failed.join(per, "staging_id", "left").withColumn(
        "log_entries", F.coalesce(F.col("log_entries"), F.array().cast("array<string>"))
    )

    def field(label: str, c: Column) -> Column:
        return F.concat(F.lit(label + ": "), F.coalesce(c.cast("string"), F.lit("")))

    attempts = F.coalesce(F.col("attempts"), F.lit(1))
    details = F.concat_ws(
        "\n",
        field("Staging id", F.col("staging_id")),
        field("Invoice number", F.col("invoice_number")),
        field("Company", F.col("company_id")),
        field("Vendor id", F.col("vendor_id")),
        field("Session", F.col("session_key")),
        field("Result code", F.col("result_code")),
        field("Attempts", attempts),
        field("Message", F.col("message")),
    )
    log_text = F.when(
        F.size("log_entries") > 0,
        F.concat(F.lit("Import log entries (entry | status | entity | column | value | comment):\n"), F.array_join("log_entries", "\n")),
    ).otherwise(F.lit("The import log has no rows for this invoice."))
    return j.select(
        "staging_id",
        F.concat(
            F.lit("Voucher import failed: invoice "),
            F.coalesce(F.col("invoice_number"), F.lit("")),
            F.lit(" (staging id "),
            F.col("staging_id").cast("string"),
            F.lit(")"),
        ).alias("subject"),
        F.concat_ws("\n\n", details, log_text).alias("body"),
        "log_entries",
    )


# ---------------------------------------------------------------------------
# Status as events
# ---------------------------------------------------------------------------

def snapshot_events(staged: DataFrame) -> DataFrame:
    """The stored state of each staged invoice as its first status event (sequence 0)."""
    return staged.select(
        "staging_id",
        F.lit(0).cast("bigint").alias("event_seq"),
        "status",
        "session_key",
        "voucher_key",
        "message",
        "processed_at",
    )


def invoice_status(staged: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Current status, session, voucher, message and time of each staged invoice.

    Each column takes its own latest non-null value over the invoice's
    events, so a failure without a session keeps the earlier session and a
    requeue changes only the status. ``max_by`` aggregates partially, so an
    invoice with many events is not a hot task.
    """
    ev = snapshot_events(staged)
    if events is not None:
        ev = ev.unionByName(events.select(*ev.columns))

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("event_seq"))).alias(c)

    return ev.groupBy("staging_id").agg(
        latest("status"),
        latest("session_key"),
        latest("voucher_key"),
        latest("message"),
        latest("processed_at"),
        F.max("event_seq").alias("last_event_seq"),
    )


def with_current_status(staged: DataFrame, events: DataFrame | None) -> DataFrame:
    """Staged invoices with the state that their events give them: per column the latest non-null value, else the stored one."""
    if events is None:
        return staged
    state = ["status", "session_key", "voucher_key", "message", "processed_at"]
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("event_seq"))).alias(f"_{c}") for c in state]
    joined = staged.join(events.groupBy("staging_id").agg(*latest), "staging_id", "left")
    return joined.select(*[F.coalesce(f"_{c}", c).alias(c) if c in state else c for c in staged.columns])


def fold_events(events: DataFrame) -> DataFrame:
    """One event per invoice that stands for all its events: the last number, and each column's latest non-null value."""
    state = [c for c in events.columns if c not in ("staging_id", "event_seq")]
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("event_seq"))).alias(c) for c in state]
    return events.groupBy("staging_id").agg(F.max("event_seq").alias("event_seq"), *latest).select(*events.columns)


def number_events(new: DataFrame, events: DataFrame | None) -> DataFrame:
    """Gives new events, one per invoice, the ``event_seq`` that follows their invoice's last."""
    if events is None:
        return new.withColumn("event_seq", F.lit(1).cast("bigint"))
    last = events.groupBy("staging_id").agg(F.max("event_seq").alias("_last"))
    numbered = new.join(last, "staging_id", "left").withColumn("event_seq", F.coalesce("_last", F.lit(0)) + 1)
    return numbered.drop("_last")


def requeue_invoices(requested: DataFrame, current: DataFrame, run_ts: Column) -> tuple[DataFrame, DataFrame]:
    """Return invoices to READY whatever their status; report invalid and unknown ids.

    ``requested`` has ``requested_id`` (possibly repeated, non-positive or
    unknown); ``current`` is ``invoice_status`` output. Returns the report
    and the READY events to append (status only, so session, message and
    voucher stay as they were).
    """
    ids = requested.select(F.col("requested_id").cast("bigint").alias("requested_id")).distinct()
    cur = current.select(
        F.col("staging_id").alias("requested_id"), F.col("status").alias("previous_status"), "last_event_seq"
    )
    j = ids.join(cur, "requested_id", "left")
    result = (
        F.when(F.col("requested_id").isNull() | (F.col("requested_id") <= 0), F.lit("invalid_id"))
        .when(F.col("last_event_seq").isNull(), F.lit("not_found"))
        .otherwise(F.lit("requeued"))
    )
    report = j.select(
        "requested_id",
        result.alias("result"),
        F.when(result == "requeued", F.col("previous_status")).alias("previous_status"),
        "last_event_seq",
    )
    events = report.where(F.col("result") == "requeued").select(
        F.col("requested_id").alias("staging_id"),
        (F.col("last_event_seq") + 1).alias("event_seq"),
        F.lit("READY").alias("status"),
        F.lit(None).cast("bigint").alias("session_key"),
        F.lit(None).cast("bigint").alias("voucher_key"),
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
    )
    return report.drop("last_event_seq"), events
