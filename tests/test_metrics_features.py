"""Metrics and feature selection against direct computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from fewlabel.operators import metrics as M
from fewlabel.operators.domains import domain_class_counts, resolve_pool


def test_macro_f1_counts_classes_from_either_side(spark):
    rows = [(1, 0, 1, 1), (1, 0, 1, 5), (1, 0, 5, 5), (1, 0, 36, None), (1, 1, 1, 99)]
    df = spark.createDataFrame(rows, "run_id long, step int, label long, prediction long")
    f1 = {(r[0], r[1]): r[2] for r in M.macro_f1(df).collect()}
    # step 0 classes {1, 5}: F1(1) = 2/3, F1(5) = 2/3 → 2/3.
    assert f1[(1, 0)] == pytest.approx(2 / 3)
    # step 1: classes {1, 99}, both F1 0.
    assert f1[(1, 1)] == 0.0
    acc = {(r[0], r[1]): r[2] for r in M.accuracy(df).collect()}
    assert acc[(1, 0)] == 0.5 and acc[(1, 1)] == 0.0
    errs = {(r[0], r[1], r[2]): r[3] for r in M.named_metrics(df, M.METRICS).collect()}
    assert errs[(1, 0, "error_count")] == 2.0


def test_curve_summary_best_step_ties_to_lower(spark):
    m = spark.createDataFrame([(1, 0, 0.5), (1, 1, 0.7), (1, 2, 0.7), (1, 3, 0.6)], "run_id long, step int, accuracy double")
    r = M.curve_summary(m).first()
    assert (r["first_step"], r["last_step"], r["best_step"]) == (0, 3, 1)
    assert r["gain"] == pytest.approx(0.1)


def _anova(x, y):
    classes = sorted(set(y))
    n, c = len(y), len(classes)
    grand = x.mean()
    ssb = sum((y == k).sum() * (x[y == k].mean() - grand) ** 2 for k in classes)
    ssw = sum((y == k).sum() * x[y == k].var() for k in classes)
    if ssw == 0:
        return None if ssb == 0 else float("inf")
    return (ssb / (c - 1)) / (ssw / (n - c))


def test_domain_counts_fold_case(spark):
    rows = [(1, "Iowa", 1, 7), (2, "Iowa", 1, 7), (3, "IOWA", 1, 8), (4, "Iowa", 5, 9)]
    df = spark.createDataFrame(rows, "details_id long, domain string, label long, field_id long")
    got = {(r[0], r[1]): (r[2], r[3]) for r in domain_class_counts(df).collect()}
    assert got == {("Iowa", 1): (3, 2), ("Iowa", 5): (1, 1)}


def test_resolve_pool_modes(spark):
    runs = spark.createDataFrame(
        [(1, "Kansas", "t2t"), (2, "Kansas", "s2t_all"), (3, "Kansas", "s2t_north_dakota"),
         (4, "Kansas", "s2t_atlantis"), (5, "Kansas", "s2t_kansas"), (6, "Kansas", "mystery")],
        "run_id long, target_domain string, pool_source string",
    )
    rows = spark.createDataFrame([(1, "Kansas"), (2, "North Dakota"), (3, "north dakota"), (4, "Iowa")], "details_id long, domain string")
    got = {r[0]: (r[1], r[2]) for r in resolve_pool(runs, rows).collect()}
    assert got == {1: ("t2t", None), 2: ("s2t_all", 3), 3: ("s2t_domain", 2), 4: ("invalid", 0), 5: ("t2t", None), 6: ("invalid", None)}


def test_double_literals_round_trip_exactly(spark):
    from fewlabel.functions.literals import double_matrix

    rows = [[0.1, -2.5e-300, 1e308, 1 / 3], [float("inf"), float("-inf"), -0.0, 123456789.123456789]]
    got = spark.range(1).select(double_matrix(rows).alias("m")).first()["m"]
    assert [list(r) for r in got] == rows
    nan = spark.range(1).select(double_matrix([[float("nan")]]).alias("m")).first()["m"][0][0]
    assert nan != nan
