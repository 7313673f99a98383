"""Comparing Spark results with SQL results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np


def norm(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_bag(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def sql_bag(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same_bag(df, con, sql: str) -> None:
    cols, got = spark_bag(df)
    want_cols, want = sql_bag(con, sql)
    assert list(cols) == list(want_cols)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"extra {list(extra.elements())[:3]} missing {list(missing.elements())[:3]}")
