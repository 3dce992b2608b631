"""Numeric literals written as SQL text.

A literal built from Python node by node costs one gateway call per value;
a vector or matrix of hundreds of values is cheaper as one parsed expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(v: float) -> str:
    """A SQL double literal that parses back to exactly ``v``."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def double_matrix(rows) -> Column:
    """``array<array<double>>`` literal of the given rows."""
    return F.expr("array(" + ", ".join("array(" + ", ".join(sql_double(v) for v in r) + ")" for r in rows) + ")")
