"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        return abs(float(a) - float(b)) <= tol
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a, 0) == _norm(b, 0)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], tol: float | list[float] = 1e-6, ordered: bool = False):
    """Rows must match one to one; floats within ``tol`` (or one per column); order checked when ``ordered``."""
    columns = len(want[0]) if want else 0
    tols = tol if isinstance(tol, list) else [tol] * columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        for i, (g, w) in enumerate(zip(got, want)):
            assert all(map(close, g, w, tols)), f"row {i}: {g} != {w}"
        return
    exact_g = Counter(tuple(_norm(v, 6) for v in r) for r in got)
    exact_w = Counter(tuple(_norm(v, 6) for v in r) for r in want)
    if exact_g == exact_w:
        return
    # fall back to greedy matching with tolerance
    remaining = list(want)
    for g in got:
        for j, w in enumerate(remaining):
            if all(map(close, g, w, tols)):
                del remaining[j]
                break
        else:
            raise AssertionError(f"unmatched row {g}; e.g. expected {remaining[:3]}")
