"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    """A comparable form: integral floats as ints, midnight times as dates, NaN as None."""
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame, cols: list[str], digits: int = 9) -> Counter:
    df = df[cols].astype(object).where(df[cols].notna(), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.itertuples(index=False, name=None))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, digits: int = 9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, list(got.columns), digits), rows_of(want, list(want.columns), digits)
    if a != b:
        extra, missing = a - b, b - a
        raise AssertionError(f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
                             f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}")
