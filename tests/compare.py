"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, float_round=6):
    """Compares two row lists as multisets, with a tolerance on floats."""
    def prep(rows):
        out = []
        for r in rows:
            vals = [_norm(v) for v in r]
            out.append(vals)
        return sorted(out, key=lambda vals: _key(
            [round(v, float_round) if isinstance(v, float) else v for v in vals]))

    left, right = prep(spark_rows), prep(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y), f"row {i} column {c}: spark {x!r} vs oracle {y!r}\n{a}\n{b}"
