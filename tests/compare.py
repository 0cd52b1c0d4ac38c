"""Order-insensitive comparison of Spark results with expected-result SQL results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from tests.conftest import duck_views


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.000000001")) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def rows_close(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_matches_sql(df, sql: str, data_dir: str):
    con = duck_views(data_dir)
    expected_rel = con.sql(sql)
    expected_cols = expected_rel.columns
    expected = normalise(expected_rel.fetchall())
    assert list(df.columns) == list(expected_cols), (df.columns, expected_cols)
    actual = normalise(tuple(r) for r in df.collect())
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    bad = [(a, e) for a, e in zip(actual, expected) if not rows_close(a, e)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
