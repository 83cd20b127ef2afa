"""Table scans with declared schemas.

Every table of a folder is one Parquet dataset ``<folder>/<name>.parquet``.
Reading with the declared schema keeps types fixed and lets Catalyst push
filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` of ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).vouchers``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
