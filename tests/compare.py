"""Comparing query results as multisets, with a relative tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

TOLERANCE = 1e-8


def _norm(v, doubles: list[float]):
    """The value in a comparable form; doubles are moved to ``doubles``."""
    if isinstance(v, float):
        doubles.append(v)
        return "double"
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo is not None else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, doubles)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, doubles) for x in v)
    return v


def _close(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))


def _grouped(rows) -> dict:
    """Lists of doubles by what else their rows hold."""
    groups = defaultdict(list)
    for row in rows:
        doubles: list[float] = []
        groups[_norm(tuple(row), doubles)].append(doubles)
    return groups


def diff(left_rows, right_rows, limit: int = 5) -> str:
    """'' when equal as multisets, else a short description of the difference.

    Rows that agree in all but doubles are paired in the order of those.
    """
    a, b = _grouped(left_rows), _grouped(right_rows)
    apart = []
    for key in a.keys() | b.keys():
        left, right = sorted(a.get(key, [])), sorted(b.get(key, []))
        if len(left) != len(right) or not all(
                _close(x, y) for one, other in zip(left, right) for x, y in zip(one, other)):
            apart.append((key, left[:limit], right[:limit]))
    return "" if not apart else f"{len(left_rows)} vs {len(right_rows)} rows; apart: {apart[:limit]}"
