"""Streaming intake: one micro-batch equals batch intake; replays and restarts stage nothing twice."""

import json
import tempfile

from pyspark.sql import functions as F

from ledgerflow.operators import intake as I
from ledgerflow.plans.intake_job import all_verdicts, run_intake
from ledgerflow.schemas import INVOICE_PAYLOADS, TABLES
from ledgerflow.sources.store import compact, read_runs
from ledgerflow.streaming.intake_stream import latest_counts, start_intake_stream, start_verdict_counts


def made_up_payloads(spark):
    """Made-up invoices: clean ones, a resend, an invalid one, a malformed one, a repeated delivery."""
    def inv(num, total=10):
        return json.dumps({"invoiceNumber": num, "vendorId": "V", "companyId": "C", "invoiceDate": "2024-01-01",
                           "dueDate": "2024-02-01", "totalAmount": total, "lines": [{"lineAmount": 10, "glAccountKey": 1}]})
    rows = [(1, inv("A")), (2, inv("B")), (3, inv("a ")), (4, inv("C", 99)), (5, "{oops"), (6, inv("D")), (6, inv("D"))]
    return spark.createDataFrame(rows, "payload_id bigint, raw string").select(
        "payload_id", (F.lit("2024-03-01 00:00:00").cast("timestamp_ntz") + F.expr("make_interval(0,0,0,0,payload_id)")).alias("received_at"),
        F.lit("f").alias("source_file"), "raw")


def verdict_map(df):
    return {r.payload_id: (r.verdict, r.staging_id, r.line_count, tuple(r.errors)) for r in df.collect()}


def test_single_micro_batch_equals_batch_and_replay_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    payloads = made_up_payloads(spark)
    store = spark.createDataFrame([], TABLES["staged_invoices"])
    batch = verdict_map(I.intake_verdicts(payloads, store).select(*I.VERDICT_COLUMNS))
    payloads.write.parquet(f"{work}/landing")
    q = start_intake_stream(spark, f"{work}/landing", store, f"{work}/store", f"{work}/cp", "2024-03-02 00:00:00")
    q.awaitTermination()
    streamed = verdict_map(all_verdicts(spark, f"{work}/store"))
    assert streamed == batch
    assert [batch[i][0] for i in (1, 2, 3, 4, 5, 6)] == ["received", "received", "duplicate", "invalid", "invalid_shape", "received"]
    # Replaying a committed run writes nothing new.
    run_intake(spark, payloads, store, f"{work}/store", "epoch-0", "2024-03-02 00:00:00")
    staged = read_runs(spark, f"{work}/store", "staged_invoices", TABLES["staged_invoices"])
    assert staged.count() == 3
    # A restart with new files skips payloads already decided and keeps ids unique.
    payloads.where("payload_id = 2").write.mode("append").parquet(f"{work}/landing")
    q = start_intake_stream(spark, f"{work}/landing", store, f"{work}/store", f"{work}/cp", "2024-03-02 00:00:00")
    q.awaitTermination()
    assert read_runs(spark, f"{work}/store", "staged_invoices", TABLES["staged_invoices"]).count() == 3
    assert all_verdicts(spark, f"{work}/store").count() == 6


def test_running_counts_follow_commits(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    root, empty = f"{work}/store", spark.createDataFrame([], TABLES["staged_invoices"])
    payloads = made_up_payloads(spark)

    def counted():
        start_verdict_counts(spark, root, f"{work}/counts", f"{work}/counts_cp").awaitTermination()
        by_hour = latest_counts(spark, f"{work}/counts")
        return {r.verdict: r.payloads for r in by_hour.groupBy("verdict").agg(F.sum("payloads").alias("payloads")).collect()}

    run_intake(spark, payloads.where("payload_id < 4"), empty, root, "a", "2024-03-02 00:00:00")
    # An attempt that wrote its verdicts and died before its commit record.
    all_verdicts(spark, root).write.parquet(f"{root}/intake_verdicts/died")
    assert counted() == {"received": 2, "duplicate": 1}
    run_intake(spark, payloads, empty, root, "b", "2024-03-02 00:00:00")
    compact(spark, root)
    want = {"received": 3, "duplicate": 1, "invalid": 1, "invalid_shape": 1}
    assert counted() == want and counted() == want


def test_multi_batch_stream_keeps_one_received_per_key(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    payloads = made_up_payloads(spark)
    payloads.repartitionByRange(3, "payload_id").write.parquet(f"{work}/landing")
    store = spark.createDataFrame([], TABLES["staged_invoices"])
    q = start_intake_stream(spark, f"{work}/landing", store, f"{work}/store", f"{work}/cp", "2024-03-02 00:00:00", files_per_batch=1)
    q.awaitTermination()
    v = verdict_map(all_verdicts(spark, f"{work}/store"))
    assert len(v) == 6
    received = [k for k, x in v.items() if x[0] == "received"]
    ids = [v[k][1] for k in received]
    assert len(ids) == len(set(ids))
    assert not (v[1][0] == "received" and v[3][0] == "received")
    assert INVOICE_PAYLOADS.fieldNames() == payloads.columns
