"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of(records, columns, digits: int = 6):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c] if isinstance(r, dict) else r[i], digits) for i, c in enumerate(columns)))
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of([dict(zip(cols, t)) for t in rel.fetchall()], cols, digits)
