"""Pairwise distances between two ``array<double>`` columns.

With ``dim`` given the sums are unrolled into scalar arithmetic that Spark
compiles with whole-stage code generation; without it they use array
lambdas. Infinite inputs give infinite or NaN distances, which sort after
every finite distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _sum(terms):
    return reduce(lambda a, b: a + b, terms)


def squared_l2(a, b, dim: int | None = None) -> Column:
    a, b = _c(a), _c(b)
    if dim:
        return _sum([(a.getItem(i) - b.getItem(i)) * (a.getItem(i) - b.getItem(i)) for i in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def l2(a, b, dim: int | None = None) -> Column:
    """Euclidean distance."""
    return F.sqrt(squared_l2(a, b, dim))


def manhattan(a, b, dim: int | None = None) -> Column:
    """Sum of absolute differences."""
    a, b = _c(a), _c(b)
    if dim:
        return _sum([F.abs(a.getItem(i) - b.getItem(i)) for i in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, v: s + v)


def chebyshev(a, b, dim: int | None = None) -> Column:
    """Largest absolute difference."""
    a, b = _c(a), _c(b)
    if dim:
        return F.greatest(*[F.abs(a.getItem(i) - b.getItem(i)) for i in range(dim)]) if dim > 1 else F.abs(a.getItem(0) - b.getItem(0))
    return F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x - y)))


def dot(a, b, dim: int | None = None) -> Column:
    a, b = _c(a), _c(b)
    if dim:
        return _sum([a.getItem(i) * b.getItem(i) for i in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def norm(a, dim: int | None = None) -> Column:
    return F.sqrt(dot(a, a, dim))


def abs_cosine_distance(a, b, dim: int | None = None) -> Column:
    """1 − |cos(a, b)|: an opposite vector is a perfect match; a zero-length
    vector has similarity 0, so distance 1."""
    den = norm(a, dim) * norm(b, dim)
    sim = F.when(den == 0.0, F.lit(0.0)).otherwise(F.abs(dot(a, b, dim) / den))
    return F.lit(1.0) - sim


def normalized(a, dim: int | None = None, length: Column | None = None) -> Column:
    """The vector divided by its length; the zero vector stays zero.

    Pass ``length`` as a column computed beforehand (``norm``) so the
    length is one expression per row rather than a copy inside every
    element of the result.
    """
    a = _c(a)
    n = norm(a, dim) if length is None else length
    if dim:
        return F.when(n == 0.0, a).otherwise(F.array(*[a.getItem(i) / n for i in range(dim)]))
    return F.when(n == 0.0, a).otherwise(F.transform(a, lambda x: x / n))


def abs_cosine_distance_of_units(u, v, dim: int | None = None) -> Column:
    """1 − |u·v| for vectors already divided by their length (zero stays zero)."""
    return F.lit(1.0) - F.abs(dot(u, v, dim))


def all_finite(a, dim: int | None = None) -> Column:
    """No element is null, NaN or infinite.

    Always one array predicate: a filter of many separate conjuncts makes
    Catalyst's constraint inference slow.
    """
    a = _c(a)
    inf = float("inf")
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != inf))


PAIR_DISTANCES = {
    "l2": l2,
    "manhattan": manhattan,
    "chebyshev": chebyshev,
    "cosine": abs_cosine_distance,
}
