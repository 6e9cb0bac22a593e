"""Row-set comparison of Spark results with DuckDB results."""

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def same_rows(a, b, rel=1e-9):
    """Multiset equality with a relative tolerance on floats."""
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted(a, key=_key)
    sb = sorted(b, key=_key)
    for x, y in zip(sa, sb):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)
