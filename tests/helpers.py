"""Comparison helpers: DataFrames against DuckDB results, as multisets with rounded floats."""

import datetime
import decimal
import math
from collections import Counter


def _round(v, digits):
    """Round to ``digits`` decimals, and to 10 significant digits for large magnitudes."""
    if v == 0:
        return 0.0
    if abs(v) >= 1e3:
        return float(f"{v:.10g}")
    return round(v, digits) + 0.0


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _round(v, digits)
    if isinstance(v, decimal.Decimal):
        return _round(float(v), digits)
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def sql_rows(con, sql, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=6):
    got = rows_of(df, digits)
    want = sql_rows(con, sql, digits)
    assert sum(got.values()) == sum(want.values()), (sum(got.values()), sum(want.values()))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
