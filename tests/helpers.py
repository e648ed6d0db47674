"""Comparing DataFrames with expected rows."""

from collections import Counter


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def multiset(rows, cols=None):
    if cols is None and rows:
        cols = sorted(rows[0])
    return Counter(tuple(r.get(c) for c in cols) for r in rows)
