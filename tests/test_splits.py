"""Seeded splits: exact sizes, disjoint roles, reproducible under repartitioning."""

import pytest
from pyspark.sql import functions as F

from fewlabel.operators import splits as S


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(1, 301).withColumnRenamed("id", "details_id")


def test_repeat_splits_invariants(spark, ids):
    out = S.repeat_splits(ids, iterations=4, test=50, train=20, population=60, seed=42)
    rows = out.collect()
    assert len(rows) == 4 * 300
    for it in range(4):
        part = [r for r in rows if r["iteration"] == it]
        roles = [r["role"] for r in part]
        assert roles.count("test") == 50 and roles.count("seed") == 20 and roles.count("pool") == 230
        pop = [r for r in part if r["in_population"]]
        assert len(pop) == 60 and all(r["role"] == "pool" for r in pop)
    seeds = [frozenset(r["details_id"] for r in rows if r["iteration"] == it and r["role"] == "seed") for it in range(4)]
    assert len(set(seeds)) == 4  # iterations are independent draws


def test_splits_ignore_partitioning(spark, ids):
    a = S.repeat_splits(ids, iterations=2, test=10, train=5, population=7, seed=1)
    b = S.repeat_splits(ids.repartition(7).orderBy(F.rand(1)), iterations=2, test=10, train=5, population=7, seed=1)
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(a) == key(b)


def test_split_target_matches_iteration_zero(spark, ids):
    one = {r["details_id"]: r["role"] for r in S.split_target(ids, test=10, train=5, seed=3).collect()}
    rep = {r["details_id"]: r["role"] for r in S.repeat_splits(ids, iterations=1, test=10, train=5, population=0, seed=3).collect()}
    assert one == rep


def test_too_few_rows_go_to_test_first(spark):
    small = spark.range(1, 8).withColumnRenamed("id", "details_id")
    roles = [r["role"] for r in S.split_target(small, test=5, train=5, seed=1).collect()]
    assert roles.count("test") == 5 and roles.count("seed") == 2


def test_sample_rows_exact_and_capped(spark, ids):
    assert S.sample_rows(ids, size=40, seed=9).count() == 40
    assert S.sample_rows(ids, size=1000, seed=9).count() == 300


def test_shuffle_order_is_permutation(spark, ids):
    order = S.shuffle_order(ids.repartition(5), seed=42)
    ranks = sorted(r["pool_order"] for r in order.collect())
    assert ranks == list(range(1, 301))
    again = {r["details_id"]: r["pool_order"] for r in S.shuffle_order(ids, seed=42).collect()}
    assert again == {r["details_id"]: r["pool_order"] for r in order.collect()}
    assert S.take_next(order, 25).count() == 25


def test_holdout_sizes(spark):
    seed = spark.range(1, 41).withColumnRenamed("id", "details_id")
    acquired = spark.range(100, 120).withColumnRenamed("id", "details_id")
    splits = S.holdout_rounds(seed, rounds=5, seed=42)
    ext = S.extend_holdout(splits, acquired).collect()
    for r in range(5):
        part = [x for x in ext if x["round"] == r]
        val = [x for x in part if x["is_validation"]]
        assert len(val) == 8 and len(part) - len(val) == 52
        assert len({x["details_id"] for x in part}) == 60
        assert not any(x["details_id"] >= 100 for x in val)
    assert S.holdout_rounds(seed, rounds=5, seed=42).collect() == splits.collect()


def test_empty_holdout_rejected(spark):
    with pytest.raises(ValueError):
        S.holdout_rounds(spark.range(1, 5).withColumnRenamed("id", "details_id"), rounds=3, seed=1)
