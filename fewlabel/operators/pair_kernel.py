"""Vectorized per-task kernel of the nearest-row search.

Spark decides which probe rows meet which pool rows (the cells of
``neighbors``); inside a task NumPy computes the distances of one block of
probe rows against one block of pool rows and keeps, per probe, only the best
pair. Each distance is accumulated term by term in the same left-to-right
order as the SQL expressions of ``fewlabel.functions.distance``, so both
paths give bit-identical values and the same tie-breaks.

Pairs are ranked by class, then distance, then pool id: class 0 is a number
(including infinity), 1 is NaN, 2 is null (a missing element on either side).
This is the order Spark gives when it takes the least distance (nulls
ignored unless nothing else, NaN above every number).
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Metrics the kernel computes; others (user expressions) stay in SQL.
KERNEL_METRICS = ("l2", "manhattan", "cosine")
# Bytes of one distance matrix slice; probes are processed in chunks below it.
# A slice fits a core's cache, as each of its elements is read once per dimension.
CHUNK_BYTES = 1024 * 1024
_ID_MAX = np.iinfo(np.int64).max


def to_matrix(values: pd.Series, null: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack a column of arrays into an ``n x dim`` float matrix.

    Rows flagged null, missing, or of another length are marked in the
    returned mask (their distances are null) and filled with zeros.
    """
    n = len(values)
    out = np.zeros((n, dim), dtype=np.float64)
    bad = np.asarray(null, dtype=bool).copy()
    for i, v in enumerate(values.tolist()):
        if bad[i] or v is None or len(v) != dim:
            bad[i] = True
            continue
        out[i] = v
    return out, bad


def _distances(metric: str, q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``len(q) x len(x)`` distances, summed in element order."""
    if callable(metric):
        return metric(q[:, None, :], x[None, :, :])
    dim = q.shape[1]
    if metric == "cosine":
        acc = q[:, None, 0] * x[None, :, 0]
        for k in range(1, dim):
            acc += q[:, None, k] * x[None, :, k]
        return 1.0 - np.abs(acc)
    diff = q[:, None, 0] - x[None, :, 0]
    square = metric == "l2"
    acc = diff * diff if square else np.abs(diff)
    for k in range(1, dim):
        diff = q[:, None, k] - x[None, :, k]
        acc += diff * diff if square else np.abs(diff)
    return np.sqrt(acc) if square else acc


def best_pairs(
    metric: str,
    q: np.ndarray,
    q_bad: np.ndarray,
    q_ex: np.ndarray,
    x: np.ndarray,
    x_bad: np.ndarray,
    x_ex: np.ndarray,
    x_id: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best pool row for each probe row of one block.

    ``q_ex`` / ``x_ex`` are integer codes of the exclusion column (-1 for
    none); a pair with equal codes is not allowed. Returns
    ``(probe_rows, cls, distance, pool_id)`` for the probe rows that have at
    least one allowed pair; ``distance`` is 0 for classes 1 and 2.
    """
    rows_out, c_out, d_out, id_out = [], [], [], []
    if len(q) == 0 or len(x) == 0:
        return (np.zeros(0, np.int64), np.zeros(0, np.int8), np.zeros(0), np.zeros(0, np.int64))
    step = max(1, CHUNK_BYTES // (8 * (x.size if callable(metric) else len(x))))
    for lo in range(0, len(q), step):
        hi = min(len(q), lo + step)
        d = _distances(metric, q[lo:hi], x)
        cls = np.where(np.isnan(d), 1, 0).astype(np.int8)
        cls[q_bad[lo:hi], :] = 2
        cls[:, x_bad] = 2
        ex = q_ex[lo:hi, None]
        blocked = (ex >= 0) & (ex == x_ex[None, :])
        cls[blocked] = 9
        d = np.where(cls == 0, d, 0.0)
        cmin = cls.min(axis=1)
        valid = cls == cmin[:, None]
        dmin = np.where(valid, d, np.inf).min(axis=1)
        at = valid & (d == dmin[:, None])
        pid = np.where(at, x_id[None, :], _ID_MAX).min(axis=1)
        keep = cmin < 9
        rows_out.append(np.arange(lo, hi)[keep])
        c_out.append(cmin[keep])
        d_out.append(dmin[keep])
        id_out.append(pid[keep])
    return (np.concatenate(rows_out), np.concatenate(c_out), np.concatenate(d_out), np.concatenate(id_out))


def best_by_cell(
    metric: str,
    probe_cells: np.ndarray,
    q: np.ndarray,
    q_bad: np.ndarray,
    q_ex: np.ndarray,
    pool_cells: np.ndarray,
    x: np.ndarray,
    x_bad: np.ndarray,
    x_ex: np.ndarray,
    x_id: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``best_pairs`` restricted to probe rows and pool rows of equal cell."""
    parts = []
    for cell in np.intersect1d(np.unique(probe_cells), np.unique(pool_cells)):
        qi = np.nonzero(probe_cells == cell)[0]
        xi = np.nonzero(pool_cells == cell)[0]
        r, c, d, i = best_pairs(metric, q[qi], q_bad[qi], q_ex[qi], x[xi], x_bad[xi], x_ex[xi], x_id[xi])
        parts.append((qi[r], c, d, i))
    if not parts:
        return (np.zeros(0, np.int64), np.zeros(0, np.int8), np.zeros(0), np.zeros(0, np.int64))
    return tuple(np.concatenate([p[k] for p in parts]) for k in range(4))


def first_len(values: pd.Series) -> int:
    """Length of the first non-null array of a column (0 if none)."""
    for v in values.tolist():
        if v is not None:
            return len(v)
    return 0


def codes(a, b):
    """Integer codes of two columns over one dictionary (-1 for null)."""
    c, _ = pd.factorize(pd.Series(list(a) + list(b), dtype=object), use_na_sentinel=True)
    return c[: len(a)], c[len(a):]


def _emit(keys: pd.DataFrame, r, c, d, i) -> pd.DataFrame:
    out = keys.iloc[r].reset_index(drop=True)
    out["_c"] = c.astype("int32")
    out["_d"] = d
    out["_sid"] = i
    return out


def ship_probes(pdf: pd.DataFrame, keys: list[str], dim: int) -> dict:
    """The probe side of a search as arrays, to be broadcast to tasks."""
    q, bad = to_matrix(pdf["_v"], pdf["_null"].to_numpy(bool), dim)
    return {
        "keys": pdf[keys].reset_index(drop=True),
        "cells": pdf["_cell"].to_numpy(),
        "q": q,
        "bad": bad,
        "ex": pdf["_ex"].to_numpy(object),
    }


def pool_scan(shipped, metric: str, dim: int):
    """``mapInPandas`` function: each pool batch against the shipped probes.

    Input columns ``_sid, _cell, _v, _null, _ex``; output the probe keys and
    ``_c, _d, _sid`` per probe row that met the batch.
    """

    def run(batches):
        b = shipped.value
        for xdf in batches:
            x, x_bad = to_matrix(xdf["_v"], xdf["_null"].to_numpy(bool), dim)
            qe, xe = codes(b["ex"], xdf["_ex"].to_numpy(object))
            r, c, d, i = best_by_cell(
                metric, b["cells"], b["q"], b["bad"], qe,
                xdf["_cell"].to_numpy(), x, x_bad, xe, xdf["_sid"].to_numpy("int64"),
            )
            yield _emit(b["keys"], r, c, d, i)

    return run


def group_pairs(metric: str, dim: int | None, keys: list[str], names: list[str]):
    """``cogroup().applyInPandas`` function: one probe block against one
    pool block of the same cell."""

    def run(qdf: pd.DataFrame, xdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(xdf) == 0:
            return pd.DataFrame({n: pd.Series(dtype=object) for n in names})
        d0 = dim or first_len(qdf["_v"])
        q, q_bad = to_matrix(qdf["_v"], qdf["_null"].to_numpy(bool), d0)
        x, x_bad = to_matrix(xdf["_v"], xdf["_null"].to_numpy(bool), d0)
        qe, xe = codes(qdf["_ex"].to_numpy(object), xdf["_ex"].to_numpy(object))
        r, c, d, i = best_pairs(metric, q, q_bad, qe, x, x_bad, xe, xdf["_sid"].to_numpy("int64"))
        return _emit(qdf[keys].reset_index(drop=True), r, c, d, i)

    return run


def _nearest_pivot(metric: str, x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Index of each row's nearest pivot. For Euclidean distance one matrix
    product ranks the pivots (|x|^2 + |p|^2 - 2 x.p, the row term dropped);
    other metrics compare exact distances."""
    if metric == "l2":
        return ((pivots * pivots).sum(axis=1)[None, :] - 2.0 * (x @ pivots.T)).argmin(axis=1)
    return _distances(metric, x, pivots).argmin(axis=1)


def _row_distances(metric: str, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` to the same row of ``y``, summed in
    element order."""
    diff = x[:, 0] - y[:, 0]
    square = metric == "l2"
    acc = diff * diff if square else np.abs(diff)
    for k in range(1, x.shape[1]):
        diff = x[:, k] - y[:, k]
        acc += diff * diff if square else np.abs(diff)
    return np.sqrt(acc) if square else acc


def pivot_cells(shipped, metric: str, vector: str, dim: int):
    """``mapInPandas`` function: each row's nearest pivot as ``_cell`` and
    its exact distance to that pivot as ``_r``; other columns pass through.
    ``shipped`` holds the pivot matrix."""

    def run(batches):
        pivots = shipped.value
        for pdf in batches:
            n = len(pdf)
            if n:
                x, _ = to_matrix(pdf[vector], np.zeros(n, bool), dim)
                cell = _nearest_pivot(metric, x, pivots)
                # The radius needs the exact distance to the chosen pivot
                # only; any choice of cell keeps the pruning exact.
                r = _row_distances(metric, x, pivots[cell])
            else:
                cell, r = np.zeros(0, np.int64), np.zeros(0)
            pdf["_cell"] = cell.astype("int32")
            pdf["_r"] = r
            yield pdf

    return run
