"""Batch intake: verdicts for a batch of payloads, and the staged invoices written with them.

A run decides one verdict per payload and appends the received invoices (headers with their
typed lines nested, so both appear together), the verdicts, and the duplicate keys of what it staged as one
committed run of the store. Payloads that already have a verdict in the
store are skipped, so replaying the same input stages nothing twice.

Later runs find duplicates through these keys: the first run writes those of
the invoices that were there before, and no run reads staged invoices again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import intake as I
from ledgerflow.sources.store import read_runs, write_run

VERDICTS, KEYS, HIGHEST_IDS = "intake_verdicts", "duplicate_keys", "highest_ids"
#: Run that holds the keys of the invoices staged before the first intake.
BASE_RUN = "invoices-before-intake"
#: Parts of the key index, by hash, and up to how many of them a small run reads alone.
BUCKETS, FEW = 1024, 10


def seen_payloads(spark: SparkSession, root: str) -> DataFrame | None:
    v = read_runs(spark, root, VERDICTS)
    return None if v is None else v.select("payload_id")


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _index(staged: DataFrame) -> dict[str, DataFrame]:
    """The key index of some staged invoices. Sorted by bucket, so that a reader of a few buckets skips most row groups."""
    keys = I.store_keys(staged).select(_bucket("dup_key").alias("bucket"), "dup_key", "staged_id")
    return {KEYS: keys.repartitionByRange("bucket").sortWithinPartitions("bucket", "dup_key"), HIGHEST_IDS: I.highest_ids(staged)}


def known_invoices(spark: SparkSession, base_staged: DataFrame, root: str, wanted: DataFrame) -> I.Known:
    """What the index tells about the keys in ``wanted``; the index is begun with ``base_staged`` if there is none."""
    if read_runs(spark, root, KEYS) is None:
        write_run(spark, root, BASE_RUN, _index(base_staged))
    keys = read_runs(spark, root, KEYS)
    buckets = [r.bucket for r in wanted.where("dup_key is not null").select(_bucket("dup_key").alias("bucket")).distinct().limit(FEW + 1).collect()]
    if len(buckets) <= FEW:
        keys = keys.where(F.col("bucket").isin(buckets))
    highest = read_runs(spark, root, HIGHEST_IDS).agg(F.max("staging_id"), F.max("line_id")).first()
    return I.Known(keys.groupBy("dup_key").agg(F.max("staged_id").alias("staged_id")), *highest)


def run_intake(
    spark: SparkSession,
    payloads: DataFrame,
    base_staged: DataFrame,
    root: str,
    run_id: str,
    run_ts: str,
) -> DataFrame:
    """Runs intake over ``payloads`` against the store under ``root``; returns this run's verdicts.

    ``base_staged`` holds the invoices staged before the first run; only that run reads them.
    """
    seen = seen_payloads(spark, root)
    if seen is not None:
        payloads = payloads.join(seen, "payload_id", "left_anti")
    typed = I.typed_invoices(payloads)
    verdicts = I.decide(typed, known_invoices(spark, base_staged, root, typed)).checkpoint()
    rows = I.store_rows(verdicts, F.lit(run_ts).cast("timestamp_ntz"))
    tables = {"staged_invoices": rows, VERDICTS: verdicts.select(*I.VERDICT_COLUMNS, "received_at", "company_id"), **_index(rows)}
    if write_run(spark, root, run_id, tables):
        return verdicts.select(*I.VERDICT_COLUMNS)
    return read_runs(spark, root, VERDICTS).where(F.col("run_id") == run_id).select(*I.VERDICT_COLUMNS)


def all_verdicts(spark: SparkSession, root: str) -> DataFrame | None:
    """Verdict rows of every committed run under ``root``."""
    return read_runs(spark, root, VERDICTS)
