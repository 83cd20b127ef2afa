"""Drops most rows without a partner before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the bitmap that is broadcast, each with 64 bits: a fixed size, whatever the data.
BITMAP_ROWS = 1 << 18


def _place(key: str) -> tuple:
    h = F.xxhash64(key)
    return F.pmod(h, F.lit(BITMAP_ROWS)), F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")


def with_probable_partner(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is among ``keys``, and a few others.

    The keys' hashes are marked in a bitmap of fixed size. The more keys there
    are, the more other rows pass, so a real join must follow; it then moves
    fewer rows.
    """
    slot, bit = _place(key)
    marks = keys.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    placed = rows.withColumns({"_slot": slot, "_bit": bit}).join(F.broadcast(marks), "_slot")
    return placed.where(F.getbit("_bits", F.col("_bit")) == 1).select(*rows.columns)
