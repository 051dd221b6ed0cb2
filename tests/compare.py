"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def same_rows(left, right, rel=1e-9, abs_=1e-9) -> None:
    """Assert two row lists are equal as multisets, floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (x, y)
            else:
                assert u == v, (x, y)
