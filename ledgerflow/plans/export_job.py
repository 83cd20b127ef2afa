"""Daily export: every incremental extract written as a JSON folder for downstream systems.

Each extract goes to a new folder ``<root>/<extract>/v=<version>/`` as JSON
lines with null fields written explicitly and nested lines as arrays. A
one-row pointer naming the version is appended under
``<root>/<extract>/_current/`` only after the folder is complete; readers
follow the newest pointer, so they never see a partial export, and no
earlier export is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Timestamps keep their microseconds (the JSON default format stops at milliseconds).
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_json_version(df: DataFrame, root: str, name: str, version: str) -> str:
    path = f"{root}/{name}/v={version}"
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)
    return path


def point_to(spark: SparkSession, root: str, name: str, version: str) -> None:
    stamp = time.time_ns()
    row = spark.createDataFrame([(version, stamp)], "version string, stamp bigint")
    row.write.mode("errorifexists").json(f"{root}/{name}/_current/p={stamp}-{uuid.uuid4().hex}")


def current_version(spark: SparkSession, root: str, name: str) -> str:
    pointers = spark.read.schema("version string, stamp bigint").json(f"{root}/{name}/_current")
    return pointers.orderBy(F.col("stamp").desc(), F.col("version").desc()).first().version


def read_export(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Reads the current version of an exported extract with the extract's schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(f"{root}/{name}/v={current_version(spark, root, name)}")


def run_export(spark: SparkSession, extracts: dict[str, DataFrame], root: str, run_id: str) -> DataFrame:
    """Writes every extract and returns ``(extract, rows_written)`` counted from the written folders."""
    counts = []
    for name, df in extracts.items():
        version = f"{run_id}-{uuid.uuid4().hex}"
        path = write_json_version(df, root, name, version)
        point_to(spark, root, name, version)
        # Count what was written (one JSON object per line), not what was planned.
        counts.append(spark.read.text(path).select(F.lit(name).alias("extract")).groupBy("extract").count())
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = spark.createDataFrame([(n,) for n in extracts], "extract string")
    return names.join(out, "extract", "left").select(
        "extract", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows_written")
    )
