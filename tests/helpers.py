"""Order-free comparison of Spark and pandas results."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows of a frame as sorted tuples of plain Python values."""
    out = [tuple(_value(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    assert len(a) == len(b)
    if a != b:
        sa, sb = set(a), set(b)
        missing = [r for r in b if r not in sa][:5]
        extra = [r for r in a if r not in sb][:5]
        raise AssertionError(f"rows differ; missing {missing} extra {extra}")
