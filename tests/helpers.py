"""Comparison helpers: rows as sorted, type-normalized tuples."""

from __future__ import annotations

import datetime as dt
import math


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, ordered: bool = False):
    a = [tuple(norm_value(x) for x in r) for r in actual]
    b = [tuple(norm_value(x) for x in r) for r in expected]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"first differences: {diffs[:3]}"
