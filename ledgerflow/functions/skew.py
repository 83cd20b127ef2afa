"""Joins rows with a table of unique keys when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is heavy; there are never more such keys than its inverse.
HEAVY_PART = 1 / 1000


def join_heavy_keys(rows: DataFrame, table: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """``rows`` joined (inner) with ``table`` on ``key``, without sending a heavy key's rows to one task.

    ``table`` has one row per key, and ``weight`` there is the number of rows
    with that key; ``total`` is the number of all rows. The at most
    ``1 / HEAVY_PART`` heavy keys are broadcast, so their rows stay where they
    are; all others are joined by shuffling. Both inputs are read twice.
    """
    limit = total * HEAVY_PART
    heavy = table.where(F.col(weight) > limit)
    light = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(table.where(F.col(weight) <= limit), key)
    return rows.join(F.broadcast(heavy), key).unionByName(light).drop(weight)
