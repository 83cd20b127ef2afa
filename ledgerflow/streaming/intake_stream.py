"""Invoice intake over payload files as they land, and running verdict counts.

``start_intake_stream`` reads new payload files with a declared schema and
runs batch intake on each micro-batch against the store as earlier
micro-batches left it; the micro-batch id is the run id, so a replayed
micro-batch finds its run committed and writes nothing twice. Duplicate
state is the store itself and never expires; no row is dropped for being
late.

``start_verdict_counts`` keeps running counts of verdicts per hour of arrival.
Its source is the store's commit records: each new record brings the verdicts of
its own attempt, so what a failed attempt wrote never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.intake_job import VERDICTS, run_intake
from ledgerflow.schemas import INVOICE_PAYLOADS
from ledgerflow.sources.store import COMMIT, commits, commits_folder, read_files, read_runs, write_run

COUNTS = "verdict_counts"


def start_intake_stream(
    spark: SparkSession,
    landing: str,
    base_staged: DataFrame,
    root: str,
    checkpoint: str,
    run_ts: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts intake over Parquet payload files landing in ``landing``; the store lives under ``root``."""
    reader = spark.readStream.schema(INVOICE_PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing)

    def each(batch: DataFrame, epoch_id: int) -> None:
        run_intake(batch.sparkSession, batch, base_staged, root, f"epoch-{epoch_id}", run_ts)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_verdict_counts(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts running counts of verdicts per arrival hour over the intake runs that commit under ``root``.

    Each micro-batch adds its runs' counts to the store under ``out`` as one run of its own,
    so a micro-batch that is repeated after a crash adds nothing.
    """
    records = spark.readStream.schema(COMMIT).option("recursiveFileLookup", True).parquet(commits_folder(root))

    def each(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        # Compactions repeat what earlier runs brought; of two attempts of one run only one counts.
        new = batch.where(F.size("replaces") == 0).join(commits(session, root).select("attempt"), "attempt", "left_semi")
        new = new.select(*COMMIT.names).withColumn("tables", F.filter("tables", lambda t: t["name"] == VERDICTS))
        verdicts = read_files(session, root, VERDICTS, new.collect())
        if verdicts is not None:
            hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour")
            write_run(session, out, f"epoch-{epoch_id}", {COUNTS: verdicts.groupBy(hour, "verdict").agg(F.count(F.lit(1)).alias("payloads"))})

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(hour, verdict, payloads)`` over all that the counting stream has seen."""
    counts = read_runs(spark, out, COUNTS)
    if counts is None:
        return spark.createDataFrame([], "hour timestamp_ntz, verdict string, payloads bigint")
    return counts.groupBy("hour", "verdict").agg(F.sum("payloads").alias("payloads"))
