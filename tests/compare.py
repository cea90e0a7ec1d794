"""Row-set comparison with a tolerance for floating point values."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.date()
    if hasattr(value, "item"):
        return value.item()
    return value


def _key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-6) -> None:
    actual = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    expected = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, e)
            else:
                assert x == y, (a, e)
