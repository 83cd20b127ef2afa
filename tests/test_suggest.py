"""GL account suggestions: accuracy on held-out lines, against the vendor's most frequent account."""

from pyspark.sql import functions as F

from ledgerflow.operators import suggest as S
from ledgerflow.sources.tables import Tables


def test_held_out_accuracy(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    lines = S.labelled_lines(t.staged_invoices).where("gl_account_key is not null").select("line_id", "staging_id", "vendor_key", "gl_account_key")
    truth = {r.line_id: r for r in lines.where("staging_id % 10 = 0").collect()}
    got = {r.line_id: r for r in S.gl_account_suggestion(t.staged_invoices, t.po_lines).collect()}
    assert got.keys() == truth.keys() and all(r.gl_account_key is not None and 0 <= r.score <= 1 for r in got.values())
    counts = lines.where("staging_id % 10 != 0").groupBy("vendor_key", "gl_account_key").count()
    usual = {r.vendor_key: r.top for r in counts.groupBy("vendor_key").agg(F.max_by("gl_account_key", "count").alias("top")).collect()}
    right = sum(got[i].gl_account_key == r.gl_account_key for i, r in truth.items()) / len(truth)
    assert right >= 0.5 and right > sum(usual.get(r.vendor_key) == r.gl_account_key for r in truth.values()) / len(truth)
