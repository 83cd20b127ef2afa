"""The staging store and other outputs that runs add to.

One attempt of a run writes its tables under ``<root>/<table>/<attempt>/``
and, only after all of them are complete, one commit record under
``<root>/_commits/<attempt>/``. The record names every file of the attempt and
each table's schema. Readers open these files and no others, so they never
list a table's folder: whatever a killed run leaves behind, at any
write, is neither seen nor in the way of later runs. A run that was committed is not written
again; should two attempts of one run ever commit, the earlier record counts.

``compact`` merges the files of many runs. Its commit record also names the attempts
that it replaces, so readers see either the old files or the new ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from ledgerflow.schemas import TABLES

_TABLE = StructType([StructField("name", StringType()), StructField("schema", StringType()), StructField("files", ArrayType(StringType()))])
COMMIT = StructType(
    [
        StructField("run_id", StringType()),
        StructField("attempt", StringType()),
        StructField("committed_at", TimestampNTZType()),
        StructField("tables", ArrayType(_TABLE)),
        StructField("replaces", ArrayType(StringType())),
    ]
)
#: Bytes that a file should have after compaction.
FILE_BYTES = 128 * 1024 * 1024


def commits_folder(root: str) -> str:
    return f"{root}/_commits"


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit records that count, or None before the first."""
    try:
        records = spark.read.schema(COMMIT).option("recursiveFileLookup", True).parquet(commits_folder(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    first = records.groupBy("run_id").agg(F.min_by(F.struct(*COMMIT.names[1:]), F.struct("committed_at", "attempt")).alias("first"))
    return first.select("run_id", "first.*")


def is_committed(spark: SparkSession, root: str, run_id: str) -> bool:
    records = commits(spark, root)
    return records is not None and not records.where(F.col("run_id") == run_id).isEmpty()


def _write(df: DataFrame, root: str, name: str, attempt: str) -> tuple[str, str, list[str]]:
    """Writes one table of an attempt; returns its entry in the commit record."""
    path = f"{root}/{name}/{attempt}"
    df.write.mode("errorifexists").parquet(path)
    files = df.sparkSession.read.schema(df.schema).parquet(path).inputFiles()
    return name, df.schema.json(), [f.rsplit("/", 1)[1] for f in files]


def _commit(spark: SparkSession, root: str, run_id: str, attempt: str, tables: list, replaces: list[str]) -> None:
    record = spark.createDataFrame([(run_id, attempt, None, tables, replaces)], COMMIT)
    record = record.withColumn("committed_at", F.current_timestamp().cast("timestamp_ntz")).coalesce(1)
    record.write.mode("errorifexists").parquet(f"{commits_folder(root)}/{attempt}")


def write_run(spark: SparkSession, root: str, run_id: str, tables: dict[str, DataFrame], run_ts=None) -> bool:
    """Writes each table of one run, then its commit record. Returns False if the run was committed before."""
    if is_committed(spark, root, run_id):
        return False
    attempt = uuid.uuid4().hex
    written = [_write(df.withColumn("run_id", F.lit(run_id)), root, name, attempt) for name, df in tables.items()]
    _commit(spark, root, run_id, attempt, written, [])
    return True


def read_files(spark: SparkSession, root: str, name: str, records: list, schema: StructType | None = None) -> DataFrame | None:
    """Table ``name`` of some collected commit records, with its ``run_id``; None if none of them has it."""
    held = [(r.attempt, t) for r in sorted(records, key=lambda r: r.committed_at) for t in r.tables if t.name == name]
    if not held:
        return None
    stored = StructType.fromJson(json.loads(held[-1][1].schema))
    schema = stored if schema is None else StructType([*schema.fields, StructField("run_id", StringType())])
    files = [f"{root}/{name}/{attempt}/{file}" for attempt, t in held for file in t.files]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def _current(spark: SparkSession, root: str, name: str | None = None) -> list:
    """The commit records that are not replaced, with the entries of one table or of all."""
    records = commits(spark, root)
    if records is None:
        return []
    if name is not None:
        records = records.withColumn("tables", F.filter("tables", lambda t: t["name"] == name))
    rows = records.collect()
    replaced = {attempt for r in rows for attempt in r.replaces}
    return [r for r in rows if r.attempt not in replaced]


def read_runs(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame | None:
    """Rows of table ``name`` over all committed runs (with their ``run_id``), or None if there are none.

    Without a ``schema`` the one that the newest run wrote is used.
    """
    return read_files(spark, root, name, _current(spark, root, name), schema)


def status_events(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed status event, or None if there are none."""
    events = read_runs(spark, root, "status_events")
    return None if events is None else events.drop("run_id")


def staged_store(spark: SparkSession, base: DataFrame, root: str | None) -> DataFrame:
    """The staging store: the base table plus every committed intake run."""
    if root is None:
        return base
    added = read_runs(spark, root, "staged_invoices", TABLES["staged_invoices"])
    if added is None:
        return base
    return base.unionByName(added.drop("run_id"))


def _bytes(spark: SparkSession, files: list[str]) -> int:
    return spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0


def compact(spark: SparkSession, root: str, fold: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> bool:
    """Merges the files of all committed runs, as many as their size asks for; returns False if there is nothing to merge.

    ``fold`` may shorten a table on the way: it gets the table's rows and returns those to keep, with the same columns.
    Runs that commit meanwhile are not touched, and a compaction that is killed changes nothing.
    The replaced files stay on disk for readers that still use them; ``unused_files`` lists them.
    """
    records = _current(spark, root)
    if len(records) < 2:
        return False
    attempt, written = uuid.uuid4().hex, []
    for name in sorted({t.name for r in records for t in r.tables}):
        rows = read_files(spark, root, name, records)
        files = rows.inputFiles()
        count = max(1, -(-_bytes(spark, files) // FILE_BYTES)) if files else 1
        if fold and name in fold:
            rows = fold[name](rows).select(*rows.columns)
        written.append(_write(rows.coalesce(count), root, name, attempt))
    _commit(spark, root, f"compact-{attempt}", attempt, written, [r.attempt for r in records])
    return True


def unused_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, length, modificationTime)`` of table files that no reader opens any more: those of killed runs and replaced ones.

    Runs that are writing at this moment have such files too, so delete only old ones.
    """
    used = [(r.attempt, f) for r in _current(spark, root) for t in r.tables for f in t.files]
    used = spark.createDataFrame(used, "attempt string, file string")
    every = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(f"{root}/*")
    every = every.select("path", "length", "modificationTime", F.element_at(F.split("path", "/"), -2).alias("attempt"), F.element_at(F.split("path", "/"), -1).alias("file"))
    every = every.where(~F.col("path").contains("/_commits/"))
    return every.join(used, ["attempt", "file"], "left_anti").select("path", "length", "modificationTime")
