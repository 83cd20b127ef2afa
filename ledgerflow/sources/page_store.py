"""Extracts kept page by page, for clients that fetch one page at a time.

An extract is sorted and numbered once, by all its tasks together, and written in that order to
the run store with a small table that says which pages each file holds. A page is then
read from the file or two that hold it, however deep it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.tables import Page
from ledgerflow.session import shared_folder
from ledgerflow.sources.store import read_runs, write_run

#: ``monotonically_increasing_id`` holds the number of the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[Column], page_size: int) -> DataFrame:
    """Adds ``position`` (from 1, in the given total order) and ``page``; rows stay sorted and are moved once.

    Partitions are ranges of the order, so a row's position is its place in its partition
    after all rows of earlier ones. Nothing passes through a single task but one count per partition.
    """
    shared_folder(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", _PLACE_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = placed.withColumn("_part", part).join(F.broadcast(counts.select("_part", before.alias("_before"))), "_part")
    position = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1
    return rows.select(*df.columns, position.alias("position")).withColumn("page", F.ceil(F.col("position") / page_size))


def store_pages(spark: SparkSession, root: str, version: str, extracts: dict[str, tuple[DataFrame, list[Column]]], page_size: int) -> None:
    """Writes each extract, given with its order, and then which pages its files hold. A version is written once."""
    write_run(spark, root, version, {name: number_rows(df, order, page_size) for name, (df, order) in extracts.items()})
    for name in extracts:
        rows = read_runs(spark, root, name).where(F.col("run_id") == version)
        held = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min("page").alias("first"), F.max("page").alias("last"))
        write_run(spark, root, f"{version}: pages of {name}", {f"{name}_pages": held.select("file", "first", "last", F.lit(version).alias("version"))})


def all_pages(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    """Every row of a stored extract with its ``position`` and ``page``."""
    return read_runs(spark, root, name).where(F.col("run_id") == version).drop("run_id")


def fetch_page(spark: SparkSession, root: str, version: str, name: str, page: Page) -> DataFrame:
    """The rows of one page in order; empty past the end. Only files that hold some of it are opened.

    ``page`` should have the size that the extract was stored with; its ``page`` number counts.
    """
    held = read_runs(spark, root, f"{name}_pages").where((F.col("version") == version) & (F.col("first") <= page.page) & (F.col("last") >= page.page))
    files = [r.file for r in held.select("file").collect()]
    schema = all_pages(spark, root, version, name).schema
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return rows.where(F.col("page") == page.page).orderBy("position")
