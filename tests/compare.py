"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, Decimal):
        return v.normalize() + 0  # exact; equal values with other scales are equal
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(norm(r[c]) for c in columns))
    return sorted(out, key=repr)


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    data = [dict(zip(names, t)) for t in rel.fetchall()]
    return rows(data, columns)
