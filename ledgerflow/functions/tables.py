"""Reusable table operators: incremental filter, paging, latest version per key, nesting.

These are the building blocks of the extracts. None of them moves a whole
table through one task: paging is a bounded top-k, versions are chosen by a
partially aggregated ``max_by``, and nesting groups child rows per parent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed_since(df: DataFrame, column: str, since=None) -> DataFrame:
    """Rows whose ``column`` is at or after ``since``; no bound keeps every row.

    With a bound, rows with a null ``column`` drop out. The comparison is on
    the bare column, so the predicate reaches the Parquet scan.
    """
    if since is None:
        return df
    return df.where(F.col(column) >= F.lit(since).cast("timestamp_ntz"))


def _to_int(value, default):
    try:
        if value is None or isinstance(value, bool):
            return default
        return int(str(value).strip())
    except (TypeError, ValueError):
        return default


@dataclass(frozen=True)
class Page:
    """Clamped paging arguments."""

    page: int
    size: int
    offset: int


#: Beyond this many rows a page is first compared with the row count, as most such pages lie past the end.
MAX_SORTED = 1_000_000


def clamp_page(page=None, page_size=None, default_size: int = 100, max_size: int = 500, offset=None) -> Page:
    """Page at least 1; size defaulted when missing, 0 or unparsable, then clamped to 1..max.

    A given non-negative ``offset`` beats ``page``; the reported page is then
    ``offset // size + 1``.
    """
    size = _to_int(page_size, default_size)
    if size == 0:
        size = default_size
    size = max(1, min(max_size, size))
    p = max(1, _to_int(page, 1))
    off = _to_int(offset, None) if offset is not None else None
    if off is not None and off >= 0:
        return Page(page=off // size + 1, size=size, offset=off)
    return Page(page=p, size=size, offset=(p - 1) * size)


def paginate(df: DataFrame, order: list[Column], page: Page, position: str | None = "position") -> DataFrame:
    """The rows at sort positions ``offset+1 .. offset+size``, with their 1-based position.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps at most
    ``offset + size`` rows, so deep pages cost more and bulk work should use
    the unpaged extract.
    """
    if page.offset >= MAX_SORTED and df.count() <= page.offset:
        empty = df.limit(0)
        return empty if position is None else empty.withColumn(position, F.lit(0).cast("bigint"))
    top = df.orderBy(*order).limit(page.offset + page.size)
    if position is None:
        return top.offset(page.offset)
    # The window runs over the bounded top-k only.
    ranked = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(position) > page.offset)


def latest_per_key(
    df: DataFrame,
    keys: list[Column],
    version: str,
    tiebreak: str,
) -> DataFrame:
    """Rows no other row of the same key supersedes (later ``version``, then higher ``tiebreak``).

    Rows with a null key part or null version neither supersede nor are
    superseded, so they are always kept. Chosen by ``max_by`` per key, which
    aggregates partially on the map side, so a key holding a third of all
    rows never becomes one task.
    """
    key_cols = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    with_keys = df.select("*", *key_cols)
    names = [f"_k{i}" for i in range(len(keys))]
    complete = F.col(version).isNotNull()
    for n in names:
        complete = complete & F.col(n).isNotNull()
    loose = with_keys.where(~complete)
    ranked = with_keys.where(complete)
    winner = ranked.groupBy(*names).agg(
        F.max_by(F.struct(*df.columns), F.struct(F.col(version), F.col(tiebreak))).alias("_w")
    )
    kept = winner.select("_w.*")
    return kept.unionByName(loose.select(*df.columns))


def nest(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order: list[str],
    fields: list[str],
    name: str = "lines",
) -> DataFrame:
    """Attaches children to their parent as an array sorted by ``order``; ``[]`` when none."""
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields])
    grouped = children.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    strip = F.transform("_items", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    grouped = grouped.select(key, strip.alias(name))
    child_type = grouped.schema[name].dataType
    out = parents.join(grouped, key, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.array().cast(child_type)))
