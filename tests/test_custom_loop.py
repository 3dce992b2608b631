"""The acquisition loop with user parts, against the same loop in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from fewlabel.functions.uncertainty import margin_uncertainty
from fewlabel.operators.metrics import accuracy_score, worst_recall

DIM, STEPS = 3, 12
SCHEMA = "details_id long, label long, domain string, features array<double>"


def made_up_rows(n=260, seed=4):
    rng = np.random.default_rng(seed)
    label = rng.choice([1, 5, 36], n)
    x = rng.normal(size=(n, DIM)).round(2) + label[:, None] * 0.02
    return np.arange(n), label, x


def plain_loop(ids, label, x, seeds, population, pool, test):
    """The definition, one distance at a time."""
    train, left, out = list(seeds), list(pool), []

    def model(rows):
        classes = sorted(set(label[train]))
        centres = np.array([x[[i for i in train if label[i] == c]].mean(0) for c in classes])
        d = ((x[rows][:, None] - centres) ** 2).sum(2)
        e = np.exp(-(d - d.min(1, keepdims=True)))
        return np.array(classes), e / e.sum(1, keepdims=True)

    def scores():
        classes, p = model(test)
        right = classes[p.argmax(1)] == label[test]
        return right.mean(), min(right[label[test] == c].mean() for c in set(label[test]))

    out.append((0, None, None, *scores()))
    for step in range(1, STEPS + 1):
        _, p = model(population)
        top = np.sort(p, axis=1)
        u = 1 - (top[:, -1] - top[:, -2])
        probe = min(zip(-u, ids[population]))[1]
        source = min((np.abs((x[probe] - x[i]) / [1, 2, 4]).sum(), i) for i in left)[1]
        left.remove(source)
        train.append(source)
        out.append((step, probe, source, *scores()))
    return out


def test_worst_recall_is_that_of_the_least_recognised_label(spark):
    rows = [(1, 1)] * 3 + [(1, 5)] + [(5, 5), (5, None), (5, 1)] + [(36, 36)]
    counts = spark.createDataFrame(rows, "label long, prediction long").groupBy("label", "prediction").count()
    entry = F.collect_list(F.struct("label", "prediction", F.col("count").alias("n")))
    got = counts.agg(entry.alias("c")).select(worst_recall(F.col("c")), accuracy_score(F.col("c"))).first()
    assert tuple(got) == pytest.approx((1 / 3, 5 / 8))
