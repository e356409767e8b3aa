"""Comparing query results as bags of rows, for tests of pipelines.

Rows are normalised (timestamps to UTC, maps to sorted pairs, missing
values to None), sorted, and compared value by value; floating values match
within a tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _iso(v: dt.datetime) -> str:
    s = v.isoformat()
    # A date and a timestamp at midnight read the same.
    return s[:10] if s.endswith("T00:00:00") else s


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (isinstance(v, type(pd.NA)) and v is pd.NA):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return _iso(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _iso(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return _iso(pd.Timestamp(v).to_pydatetime())
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted(items, key=lambda p: str(p[0])))
        return tuple(items)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(rec[i]) for i in range(len(cols))))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, int) and not isinstance(v, bool):
            key.append((1, f"{float(v):.6f}"))
        else:
            key.append((2, str(v)))
    return key


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def bag_difference(actual: pd.DataFrame, expected: pd.DataFrame, columns: Sequence[str] | None = None) -> str | None:
    """None when both frames hold the same rows (any order); else a short reason."""
    if columns is None:
        if list(actual.columns) != list(expected.columns):
            return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    else:
        actual, expected = actual[list(columns)], expected[list(columns)]
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_same(x, y) for x, y in zip(ra, re_)):
            return f"row {i} differs: {ra} vs {re_}"
    return None
