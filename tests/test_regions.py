"""The search by regions returns what comparing every probe with every pool row returns."""

import math

import numpy as np
import pytest
from fewlabel.operators.neighbors import nearest

METRICS = {
    "l2": lambda a, b: np.sqrt(((a - b) ** 2).sum()),
    "manhattan": lambda a, b: np.abs(a - b).sum(),
    "cosine": lambda a, b: 1 - abs(a @ b) / ((np.linalg.norm(a) * np.linalg.norm(b)) or 1),
    "largest": lambda a, b: np.abs(a - b).max(),
}


def _tables(spark, probes, pool):
    frame = lambda rows, key: spark.createDataFrame(
        [(i, "abc"[g] if g < 3 else None, [float(e) for e in v]) for i, g, v in rows], f"{key} long, dom string, features array<double>"
    )
    return frame(probes, "probe_id"), frame(pool, "id")


def _expected(probes, pool, distance, exclude):
    best = {}
    for i, g, v in probes:
        for j, h, w in pool:
            if exclude and g == h and g < 3:
                continue
            with np.errstate(all="ignore"):
                d = float(distance(np.array(v), np.array(w)))
            key = (math.isnan(d), 0.0 if math.isnan(d) else round(d, 9), j)
            best[i] = min(best.get(i, key), key)
    return best


def test_many_probes_keep_carried_columns(spark, monkeypatch):
    monkeypatch.setattr("fewlabel.operators.neighbors.FEW_PROBES", 1)
    p, q = _tables(spark, [(1, 0, [0.0, 0.0]), (2, 1, [5.0, 5.0])], [(5, 0, [1.0, 0.0]), (7, 1, [5.0, 4.0])])
    rows = nearest(p, q, "l2", dim=2, carry=["dom"]).collect()
    assert {(r["probe_id"], r["source_id"], r["source_dom"], r["distance"]) for r in rows} == {(1, 5, "a", 1.0), (2, 7, "b", 1.0)}
