"""Forests with non-contiguous labels, persistence, and the acquisition loops."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from fewlabel.models.centroid import Centroids
from fewlabel.models.forest import Forest, ForestSettings, draw_candidates, fit_forest, grid, to_settings

LABELS = (1, 5, 36)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    out = []
    for i in range(240):
        y = LABELS[i % 3]
        f = rng.normal(size=4) + np.array([LABELS.index(y) * 2.0, 0, 0, 0])
        out.append((i, y, "d%d" % (i % 2), [float(v) for v in f]))
    return spark.createDataFrame(out, "details_id long, label long, domain string, features array<double>")


def test_forest_uses_original_labels(spark, rows):
    model = fit_forest(rows.where("details_id < 120"), ForestSettings(num_trees=10, seed=1), id_col="details_id")
    test = rows.where("details_id >= 120")
    preds = model.predict(test)
    assert {r[0] for r in preds.select("prediction").distinct().collect()} <= set(LABELS)
    acc = preds.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.6
    probs = model.predict_proba(test).select("probs").collect()
    assert all(len(p[0]) == 3 and abs(sum(p[0]) - 1) < 1e-9 for p in probs)


def test_fits_and_predictions_make_no_objects_for_single_trees(spark, rows):
    forest = fit_forest(rows.where("details_id < 60"), ForestSettings(num_trees=7, seed=1), id_col="details_id")
    assert forest.predict(rows).count() == 240
    assert "trees" not in vars(forest.model)
    assert len(forest.model.trees) == 7 and all(tree.numNodes > 0 for tree in forest.model.trees)


def test_save_and_load_predict_the_same(spark, rows, tmp_path):
    model = fit_forest(rows.where("details_id < 120"), ForestSettings(num_trees=5, seed=2), id_col="details_id")
    path = str(tmp_path / "forest")
    model.save(path)
    loaded = Forest.load(spark, path)
    a = model.predict(rows).orderBy("details_id").select("prediction").collect()
    b = loaded.predict(rows).orderBy("details_id").select("prediction").collect()
    assert a == b and loaded.labels == list(LABELS)


def test_search_space():
    assert len(grid()) == 108
    picks = draw_candidates(30, 42)
    assert len(set(picks)) == 30 and picks == draw_candidates(30, 42)
    s = to_settings((100, None, "sqrt", 2, 10), 42)
    assert (s.max_depth, s.min_instances) == (30, 5)


def test_centroid_probabilities(spark, rows):
    model = Centroids.fit(rows, 4)
    p = model.probabilities(rows.limit(5)).select("probs").collect()
    assert all(abs(sum(r[0]) - 1) < 1e-12 for r in p)


def _counted(spark, rows):
    """``rows``, and an accumulator of how many of them were derived."""
    seen = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return rows.mapInPandas(run, rows.schema), seen


def test_a_fit_derives_its_rows_once(spark, rows):
    train, seen = _counted(spark, rows.where("details_id < 120"))
    fit_forest(train, ForestSettings(num_trees=3, seed=1), id_col="details_id")
    assert seen.value == 120


def test_fits_over_many_rows_note_the_node_of_each_row_and_grow_the_same_trees(spark):
    rows = spark.range(0, 600, 1, 2).select(
        array_to_vector(F.array((F.col("id") % 7).cast("double"), (F.col("id") % 31).cast("double"))).alias("_vec"),
        (F.col("id") * F.col("id") % 3).cast("double").alias("_y"),
    )
    settings = ForestSettings(num_trees=3)
    noted, plain = settings.estimator(partitions=2), settings.estimator()
    assert noted.getCacheNodeIds() and not plain.getCacheNodeIds()
    trees = lambda model: [t.toDebugString.split("\n", 1)[1] for t in model.trees]
    assert trees(noted.fit(rows)) == trees(plain.fit(rows))
