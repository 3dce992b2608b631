"""Uncertainty scores of class-probability vectors, as built-in expressions.

Each function takes an ``array<double>`` column ``p`` (one probability per
class, used as given and never renormalised) and returns a double column.
Logs are natural; ``0 ln 0`` counts as 0. A null array gives null.

The entropy-based distance index (EDI) and the ERP confidence derived from it
follow equations 12 and 22 of doi:10.1007/s00477-016-1310-y; entropy is
Shannon's (equation 3 there).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED_SCORE = -0.1


def _col(p: Column | str) -> Column:
    return F.col(p) if isinstance(p, str) else p


def _plogp_sum(arr: Column) -> Column:
    return F.aggregate(
        arr,
        F.lit(0.0),
        lambda s, x: s + F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0)),
    )


def edi(p: Column | str) -> Column:
    """ln m − S / (1 − m): m the largest entry, S = Σ p ln p over all entries
    but one copy of the maximum. A maximum of 1 gives +Infinity."""
    p = _col(p)
    m = F.array_max(p)
    k = F.size(p)
    rest = F.slice(F.sort_array(p), 1, k - 1)
    s = _plogp_sum(rest)
    value = F.when(m == 1.0, F.lit(float("inf"))).otherwise(
        F.log(m) - s / (F.lit(1.0) - m)
    )
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(value)


def erp_confidence(p: Column | str) -> Column:
    """exp(edi) / (exp(edi) + K − 1), written as 1 / (1 + (K − 1) exp(−edi))
    so that an infinite EDI gives exactly 1."""
    p = _col(p)
    k = F.size(p).cast("double")
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(
        F.lit(1.0) / (F.lit(1.0) + (k - 1.0) * F.exp(-edi(p)))
    )


def erp_uncertainty(p: Column | str) -> Column:
    """1 − ERP confidence; the default acquisition score."""
    return F.lit(1.0) - erp_confidence(p)


def entropy(p: Column | str) -> Column:
    """−Σ p ln p; a one-hot vector scores +0.0, not −0.0."""
    p = _col(p)
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(
        F.lit(0.0) - _plogp_sum(p) + F.lit(0.0)
    )


def margin_uncertainty(p: Column | str) -> Column:
    """1 − (largest − second largest entry)."""
    p = _col(p)
    desc = F.sort_array(p, asc=False)
    return F.lit(1.0) - (F.get(desc, 0) - F.get(desc, 1))


def fill_undefined(score: Column | str, fill: float = UNDEFINED_SCORE) -> Column:
    """Replace NaN or null scores by ``fill`` (−0.1), so they rank last."""
    s = _col(score)
    return F.coalesce(F.nanvl(s, F.lit(fill)), F.lit(fill))


SCORES = {
    "erp_uncertainty": erp_uncertainty,
    "erp_confidence": erp_confidence,
    "entropy": entropy,
    "edi": edi,
    "margin": margin_uncertainty,
}


def score_by_name(name: str | Callable[[Column], Column]) -> Callable[[Column], Column]:
    """The score function for a setting name, ignoring case; a function is returned as it is."""
    if callable(name):
        return name
    key = name.strip().lower()
    if key not in SCORES:
        raise ValueError(f"unknown uncertainty measure {name!r}; known: {sorted(SCORES)}")
    return SCORES[key]
