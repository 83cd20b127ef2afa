"""One kept store: work follows current status, events are numbered, and nothing is pushed twice."""

import tempfile

from pyspark.sql import functions as F

from ledgerflow.plans import import_job, lifecycle_job
from ledgerflow.sources.store import read_runs
from ledgerflow.sources.tables import Tables

TIME = "2026-07-01 00:00:00"


def _rows(df):
    return sorted(map(tuple, df.drop("staging_id").collect()), key=str)


def test_cycles_in_one_store(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    root, parts = tempfile.mkdtemp(prefix="cycle-test-"), tempfile.mkdtemp(prefix="cycle-test-")
    lifecycle_job.run_cycle(spark, t, t.invoice_payloads, root, "a", TIME)
    once = _rows(lifecycle_job.standing(spark, t.staged_invoices, root))
    assert {r[-1] for r in once} == {0, 1}
    assert {"PUSHED", "IMPORTED", "IMPORT_FAILED"} <= {r[2] for r in once} and "READY" not in {r[2] for r in once}

    lifecycle_job.run_cycle(spark, t, t.invoice_payloads, root, "b", TIME)
    assert _rows(lifecycle_job.standing(spark, t.staged_invoices, root)) == once
    events = read_runs(spark, root, "status_events")
    assert events.groupBy("staging_id", "event_seq").count().where("count > 1").isEmpty()

    middle = t.invoice_payloads.agg(F.median("payload_id")).first()[0]
    lifecycle_job.run_cycle(spark, t, t.invoice_payloads.where(F.col("payload_id") <= middle), parts, "a", TIME)
    lifecycle_job.run_cycle(spark, t, t.invoice_payloads, parts, "b", TIME)
    assert _rows(lifecycle_job.standing(spark, t.staged_invoices, parts)) == once

    mapped = read_runs(spark, root, "import_headers").agg(F.min("staging_id")).first()[0]
    ask = spark.createDataFrame([(1, mapped, None)], "request_no int, staging_id long, invoice_number string")
    verdict = import_job.run_push_requests(spark, ask, t.staged_invoices, t.gl_accounts, root, "again", TIME).first()
    assert verdict.verdict == "already_pushed"
