"""Nearest-row search: golden cases and agreement with brute force."""

import math

import numpy as np
import pytest

from fewlabel.functions import distance as D
from fewlabel.operators.neighbors import PoolIndex, custom_metric, nearest


def _frames(spark, probes, pool):
    p = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(probes)], "probe_id long, features array<double>")
    q = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(pool)], "id long, features array<double>")
    return p, q


def _nn(spark, probe, pool, metric, **kw):
    p, q = _frames(spark, [probe], pool)
    return nearest(p, q, metric, **kw).first()


GOLDEN = [
    ("l2", [1, 0, 0], [[0, 1, 0], [1, 0, 0], [0, 1, 1], [1, 1, 1]], 1),
    ("l2", [1, 5, 2, 4.5, 3], [[-1, 3.5, 4, 7, 0], [0, 9, 8, 5.5, 3.5], [1.5, 7, -1.1, 4, 3.2],
                               [0.5, 4.1, 5, 4, 3.8], [0.9, 4.3, 2.5, 4.1, 2.7], [3, 1, 7, 4.5, 7]], 4),
    ("cosine", [1, 1, 1], [[1, 0, 0], [0, 1, 1], [1, 1, 1], [2, 1, 1]], 2),
    ("cosine", [1, 1, 1], [[1, 0, 0], [0, 1, 1], [-1, -1, -1], [2, 1, 1]], 2),
    ("cosine", [1, 0], [[0, 1], [1, -1]], 1),
    ("manhattan", [1, -1, 2], [[1, -1, 2], [-3.5, 1, 1], [0, 0, 0], [-6, 2, -3]], 0),
]


@pytest.mark.parametrize("metric,probe,pool,expected", GOLDEN)
def test_golden(spark, metric, probe, pool, expected):
    for rows_per_cell in (1, 2, 1000):
        assert _nn(spark, probe, pool, metric, rows_per_cell=rows_per_cell)["source_id"] == expected


def test_ties_go_to_lower_id(spark):
    r = _nn(spark, [0, 0], [[1, 0], [0, 1], [-1, 0], [5, 5]], "l2", rows_per_cell=1)
    assert r["source_id"] == 0 and r["distance"] == 1.0


def test_zero_vector_has_similarity_zero(spark):
    r = _nn(spark, [0, 0], [[1, 0], [0, 2]], "cosine", rows_per_cell=1)
    assert r["source_id"] == 0 and r["distance"] == 1.0


def test_infinite_rows_rank_last(spark):
    inf = float("inf")
    r = _nn(spark, [0, 0], [[inf, 0], [3, 4], [inf, inf]], "l2", rows_per_cell=1)
    assert r["source_id"] == 1 and r["distance"] == 5.0
    # A probe with an infinite feature: finite rows give +inf, shared
    # infinities give NaN, so the lowest id at +inf wins.
    r = _nn(spark, [inf, 0], [[inf, 0], [3, 4], [1, 1]], "l2", rows_per_cell=1)
    assert r["source_id"] == 1 and math.isinf(r["distance"])


def _brute(probes, pool, metric):
    out = {}
    for i, q in enumerate(probes):
        best = None
        for j, x in enumerate(pool):
            if metric == "l2":
                d = float(np.sqrt(((q - x) ** 2).sum()))
            elif metric == "manhattan":
                d = float(np.abs(q - x).sum())
            elif metric == "chebyshev":
                d = float(np.abs(q - x).max())
            else:
                den = np.linalg.norm(q) * np.linalg.norm(x)
                d = 1.0 - (0.0 if den == 0 else abs(float(q @ x)) / den)
            if best is None or (d, j) < best:
                best = (d, j)
        out[i] = best
    return out


@pytest.mark.parametrize("metric", ["l2", "manhattan", "cosine", "chebyshev"])
def test_agrees_with_brute_force(spark, metric):
    rng = np.random.default_rng(7)
    # Clustered pool with duplicates and a zero row, so cells and ties matter.
    centers = rng.normal(size=(5, 6)) * 4
    pool = np.vstack([centers[i % 5] + rng.normal(size=6) for i in range(300)])
    pool[10] = pool[11]
    pool[20] = 0.0
    probes = np.vstack([centers[i % 5] + rng.normal(size=6) * 2 for i in range(40)])
    p, q = _frames(spark, probes, pool)
    m = custom_metric(lambda a, b: D.chebyshev(a, b, 6), "chebyshev", triangle=True) if metric == "chebyshev" else metric
    got = {r["probe_id"]: (r["distance"], r["source_id"]) for r in nearest(p, q, m, dim=6, rows_per_cell=20).collect()}
    want = _brute(probes, pool, metric)
    assert set(got) == set(want)
    for k, (d, j) in want.items():
        gd, gj = got[k]
        assert gj == j, (k, gd, d)
        assert abs(gd - d) < 1e-9


def test_removed_rows_and_exclusion(spark):
    pool = spark.createDataFrame(
        [(0, "a", [0.0, 0.0]), (1, "b", [0.1, 0.0]), (2, "b", [5.0, 5.0]), (3, "c", [0.2, 0.0])],
        "id long, dom string, features array<double>",
    )
    probes = spark.createDataFrame([(9, "a", [0.0, 0.0])], "probe_id long, dom string, features array<double>")
    idx = PoolIndex.build(pool, "l2", exclude_col="dom", rows_per_cell=1)
    assert idx.search(probes, ["probe_id"]).first()["source_id"] == 1
    assert idx.search(probes, ["probe_id"], removed_ids=[1]).first()["source_id"] == 3


def test_approximate_mode_reports_true_distance(spark):
    rng = np.random.default_rng(3)
    pool = rng.normal(size=(400, 5))
    probes = rng.normal(size=(30, 5))
    p, q = _frames(spark, probes, pool)
    idx = PoolIndex.build(q, "l2", dim=5, rows_per_cell=20)
    got = idx.search(p, ["probe_id"], max_probe_cells=4).collect()
    want = _brute(probes, pool, "l2")
    within = 0
    for r in got:
        true = float(np.linalg.norm(probes[r["probe_id"]] - pool[r["source_id"]]))
        assert abs(true - r["distance"]) < 1e-9
        within += r["distance"] <= 1.5 * want[r["probe_id"]][0] + 1e-12
    assert within >= 0.95 * len(got)


def _odd_pool(rng):
    """Clustered rows plus duplicates, a zero row, infinities and nulls."""
    pool = [[float(x) for x in rng.normal(size=4) * 3] for _ in range(120)]
    pool[5] = list(pool[6])
    pool[7] = [0.0] * 4
    pool[8] = [float("inf"), 1.0, 2.0, 3.0]
    pool[9] = [None, 1.0, 2.0, 3.0]
    pool[10] = [float("nan")] * 4
    return pool


def _odd_frames(spark, rng):
    pool = _odd_pool(rng)
    probes = [[float(x) for x in rng.normal(size=4) * 3] for _ in range(25)]
    probes[0] = list(pool[6])
    probes[1] = [float("inf"), 0.0, 0.0, 0.0]
    probes[2] = [None, 0.0, 0.0, 0.0]
    probes[3] = [0.0] * 4
    doms = ["a", "b", "c", None]
    p = spark.createDataFrame(
        [(i, doms[i % 4], v) for i, v in enumerate(probes)], "probe_id long, dom string, features array<double>"
    )
    q = spark.createDataFrame(
        [(i, doms[(i // 3) % 4], v) for i, v in enumerate(pool)], "id long, dom string, features array<double>"
    )
    return p, q


def _rows(df):
    out = {}
    for r in df.collect():
        d = r["distance"]
        out[r["probe_id"]] = (r["source_id"], "null" if d is None else ("nan" if d != d else d))
    return out


@pytest.mark.parametrize("metric", ["l2", "manhattan", "cosine"])
@pytest.mark.parametrize("exclude", [None, "dom"])
def test_vector_kernel_matches_sql_expressions(spark, metric, exclude, monkeypatch):
    """The NumPy pair kernel (broadcast and grid strategies) returns exactly
    what the SQL distance expressions return, odd rows included."""
    import fewlabel.operators.neighbors as N

    rng = np.random.default_rng(11)
    p, q = _odd_frames(spark, rng)
    fn = D.PAIR_DISTANCES[metric]
    as_sql = custom_metric(lambda a, b: fn(a, b, 4), "sql_" + metric, triangle=False)
    if metric == "cosine":
        # The cosine index works on unit vectors; compare with the same formula.
        as_sql = custom_metric(lambda a, b: D.abs_cosine_distance(a, b, 4), "sql_cosine", triangle=False)
    sql = _rows(PoolIndex.build(q, as_sql, dim=4, exclude_col=exclude).search(p, ["probe_id"]))
    idx = PoolIndex.build(q, metric, dim=4, exclude_col=exclude, rows_per_cell=10)
    broadcast = _rows(idx.search(p, ["probe_id"]))
    monkeypatch.setattr(N, "GROUP_ROWS", 7)
    grid = _rows(idx.search(p, ["probe_id"], broadcast_bytes=0))
    assert broadcast == grid
    assert set(broadcast) == set(sql)
    for k, (sid, d) in sql.items():
        got_sid, got_d = broadcast[k]
        assert got_sid == sid, (k, sid, got_sid, d, got_d)
        if isinstance(d, float):
            assert got_d == d or abs(got_d - d) <= 1e-12 * max(1.0, abs(d)), (k, d, got_d)
        else:
            assert got_d == d, (k, d, got_d)


def test_grid_strategy_agrees_with_brute_force(spark, monkeypatch):
    import fewlabel.operators.neighbors as N

    rng = np.random.default_rng(5)
    pool = rng.normal(size=(500, 6))
    pool[30] = pool[31]
    probes = rng.normal(size=(60, 6))
    p, q = _frames(spark, probes, pool)
    monkeypatch.setattr(N, "GROUP_ROWS", 16)
    idx = PoolIndex.build(q, "l2", dim=6, rows_per_cell=50)
    got = {r["probe_id"]: (r["distance"], r["source_id"]) for r in idx.search(p, ["probe_id"], broadcast_bytes=0).collect()}
    want = _brute(probes, pool, "l2")
    assert set(got) == set(want)
    for k, (d, j) in want.items():
        assert got[k][1] == j and abs(got[k][0] - d) < 1e-9


def test_user_metric_salted_join_agrees_with_brute_force(spark):
    """A user metric with the probe side over the broadcast limit takes the
    salted (cell, bucket) shuffle join."""
    rng = np.random.default_rng(9)
    pool = rng.normal(size=(200, 5))
    pool[3] = pool[4]
    probes = rng.normal(size=(30, 5))
    p, q = _frames(spark, probes, pool)
    m = custom_metric(lambda a, b: D.chebyshev(a, b, 5), "chebyshev", triangle=True)
    idx = PoolIndex.build(q, m, dim=5, rows_per_cell=25)
    got = {r["probe_id"]: (r["distance"], r["source_id"]) for r in idx.search(p, ["probe_id"], broadcast_bytes=0).collect()}
    want = _brute(probes, pool, "chebyshev")
    assert set(got) == set(want)
    for k, (d, j) in want.items():
        assert got[k][1] == j and abs(got[k][0] - d) < 1e-12


def test_broadcast_limit_follows_the_session(spark):
    from fewlabel.operators.neighbors import _broadcast_limit

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        for value, want in [("10MB", 10 << 20), ("1g", 1 << 30), ("2048", 2048), ("-1", 0)]:
            spark.conf.set(key, value)
            assert _broadcast_limit(spark) == want
    finally:
        spark.conf.set(key, before)
