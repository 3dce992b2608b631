"""Experiment splits: sizes, capacity, storage by iteration."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fewlabel.jobs import experiment
from fewlabel.jobs import files as files_jobs
from fewlabel.plans.experiment import SplitSettings
from fewlabel.schema import SplitCapacityError
from fewlabel.sources.experiments import ExperimentStore, files_version


def test_every_iteration_has_exact_sizes_and_its_own_draw(spark, sf001):
    rows = experiment.prepare_experiment(spark, sf001).persist()
    sizes = {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy("iteration", "role").agg(
        F.count("*"), F.count(F.when(F.col("in_population"), 1))).collect()}
    n = experiment.split_target(spark, sf001).count()
    for i in range(30):
        assert sizes[i, "test"] == (500, 0) and sizes[i, "seed"] == (20, 0) and sizes[i, "pool"] == (n - 520, 1000)
    seeds = rows.where("role = 'seed'").groupBy("iteration").agg(F.sort_array(F.collect_list("details_id")).alias("ids"))
    assert seeds.select("ids").distinct().count() == 30
    assert rows.where("role = 'source' and lower(domain) = 'nebraska'").count() == 0 < sizes[None, "source"][0]


def test_a_target_that_is_too_small_fails(spark, sf001, monkeypatch):
    monkeypatch.setattr(experiment, "TARGET", "Kansas")
    with pytest.raises(SplitCapacityError):
        experiment.split_target(spark, sf001)


def test_holdout_rounds_grow_on_their_training_side(spark, sf001):
    rows = experiment.extend_holdout(spark, sf001).collect()
    assert Counter((r["round"], r["is_validation"]) for r in rows) == Counter(
        {(k, v): n for k in range(20) for v, n in ((True, 8), (False, 62))})
    assert len({r["details_id"] for r in rows}) == 70


def test_acquired_rows_follow_the_seed_with_their_own_features(spark, sf001):
    rows = experiment.append_acquired(spark, sf001).collect()
    steps = Counter(r["step"] for r in rows)
    assert steps.pop(0) == 20 and set(steps.values()) == {1} and len({r["details_id"] for r in rows}) == len(rows)
    clean = experiment.clean_delivered(spark, sf001, require_domain=False).select("details_id", "label", "features")
    own = {r[0]: tuple(r) for r in clean.collect()}
    assert all((r["details_id"], r["label"], r["features"]) == own[r["details_id"]] for r in rows)


def test_one_stored_iteration_equals_its_split(spark, sf001):
    stored = experiment.read_split(spark, sf001).collect()
    split = experiment.repeat_splits(spark, sf001).where("iteration = 7").collect()
    want = {(r["role"], r["details_id"]) for r in split} | {("population", r["details_id"]) for r in split if r["in_population"]}
    assert {(r["role"], r["details_id"]) for r in stored} == want and len(stored) == len(want)
    assert all(len(r["features"]) == 35 for r in stored)


def test_store_writes_only_missing_iterations_and_scans_only_what_is_read(spark, tmp_path):
    source = tmp_path / "input"
    spark.range(3).write.parquet(str(source))
    store = ExperimentStore(spark, str(tmp_path / "kept"), SplitSettings(), files_version(spark, [str(source)]))
    built = []

    def build(iterations):
        built.append(iterations)
        rows = [(i, i * 10 + k, "a", 1, "pool", k == 0, [0.5]) for i in iterations for k in range(2)]
        return spark.createDataFrame(rows, "iteration int, details_id long, domain string, label long, role string, in_population boolean, features array<double>")

    store.ensure([7], build)
    store.ensure([7], build)
    store.ensure([6, 7, 8], build)
    assert built == [[7], [6, 8]]
    read = store.read([7])
    assert sorted((r["role"], r["details_id"]) for r in read.collect()) == [("pool", 70), ("pool", 71), ("population", 70)]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(iteration" in plan or "PartitionFilters: [iteration" in plan
    spark.range(4).write.mode("overwrite").parquet(str(source))
    assert files_version(spark, [str(source)]) != store.inputs


def test_study_files_load_by_discovery_and_by_name(spark, sf001):
    names = {r["file_id"]: r["file_name"] for r in files_jobs.table(spark, sf001, "study_files").collect()}
    of = lambda df: {role: {names[r["file_id"]] for r in rows} for role, rows in
                     ((role, df.where(F.col("role") == role).select("file_id").distinct().collect())
                      for role in ("training", "testing", "population", "pooled"))}
    found = of(files_jobs.load_role_files(spark, sf001))
    assert found["training"] == {"usa_Kansas_sparse_feature10_iter1_unit.csv"}
    assert found["testing"] == {"usa_Kansas_test_feature10_iter1_unit.csv"} and len(found["pooled"]) > 1
    named = of(files_jobs.load_named_role_files(spark, sf001))
    assert named["training"] == set(files_jobs.NAMED_FILES["training"]) and named["pooled"] == set(files_jobs.NAMED_FILES["pooled"])
    assert named["testing"] == found["testing"] and named["population"] == found["population"]
    renamed = files_jobs.rename_features(spark, sf001)
    assert {names[r[0]].lower().count("kansas") for r in renamed.select("file_id").distinct().collect()} == {1}
