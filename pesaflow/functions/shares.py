"""Market shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sql import ident


def share(part: str, total: str) -> Column:
    """``double(part) / double(total) * 100``: 0 for a zero part, NULL when only the total is 0."""
    p, t = ident(part), ident(total)
    return F.expr(f"CASE WHEN {p} = 0 THEN 0D ELSE try_divide(CAST({p} AS DOUBLE), CAST({t} AS DOUBLE)) * 100D END")
