"""Helpers to compare Spark results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 4) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def same_multiset(a, b, digits: int = 6) -> bool:
    """True when two small DataFrames hold the same rows, compared in Python."""
    cols = a.columns
    return multiset([tuple(r) for r in a.select(*cols).collect()], digits) == multiset(
        [tuple(r) for r in b.select(*cols).collect()], digits)
