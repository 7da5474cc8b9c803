"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, duck_rel, tol: float = 1e-9, columns=None):
    """Spark DataFrame and DuckDB result hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in row) for row in duck_rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for name, a, b in zip(cols, g, w):
            assert _close(a, b, tol), f"column {name}: {a!r} != {b!r}\n got  {g}\n want {w}"


def schema_of(df):
    """Column names and types, ignoring nullability."""
    return [(f.name, f.dataType) for f in df.schema.fields]
