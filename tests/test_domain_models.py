"""Scoring with many models at once, and the crop map of fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fewlabel.jobs import models as jobs
from fewlabel.models.forest import ForestSettings, fit_forest, predict_with_all
from fewlabel.operators.metrics import majority_by_group


def test_all_models_in_one_pass_predict_as_each_alone(spark):
    rows = spark.createDataFrame(
        [(i, [1, 5, 36][i % 3], [float(i % 3), float(i % 7)]) for i in range(90)], "id long, label long, features array<double>"
    )
    models = {n: fit_forest(rows.where(w), ForestSettings(num_trees=5)) for n, w in (("a", "id < 40"), ("b", "label != 36"))}
    together = predict_with_all(models | {"c": 5}, rows)
    assert together.count() == 270
    for name, model in models.items():
        alone = {(r["id"], r["prediction"]) for r in model.predict(rows).collect()}
        assert {(r["id"], r["prediction"]) for r in together.where(F.col("source") == name).collect()} == alone
    assert {r[0] for r in together.where("source = 'c'").select("prediction").distinct().collect()} == {5}


def test_a_field_gets_its_most_frequent_crop_and_ties_the_lower(spark):
    rows = [(1, 5, 5), (1, None, 5), (1, 1, 1), (2, None, 36), (2, None, 1)]
    got = majority_by_group(spark.createDataFrame(rows, "f long, label long, prediction long"), "f").orderBy("f").collect()
    assert [tuple(r) for r in got] == [(1, 3, 1, 5, pytest.approx(2 / 3)), (2, 2, 2, 1, 0.5)]


def test_fields_of_the_target_are_mapped_with_their_unlabelled_pixels(spark, sf001):
    fields = jobs.classify_fields(spark, sf001).persist()
    total = fields.agg(F.sum("n_pixels"), F.sum("n_unlabelled"), F.count("*"), F.countDistinct("field_id")).first()
    assert total[0] > total[1] > 0 and total[2] == total[3]
    clean = jobs.target_rows(jobs.clean_delivered(spark, sf001), "Nebraska")
    assert total[0] - total[1] == clean.count()
    own = majority_by_group(clean.withColumn("prediction", F.col("label")), "field_id").select("field_id", "majority")
    assert fields.join(own, "field_id").agg(F.avg((F.col("crop") == F.col("majority")).cast("int"))).first()[0] > 0.5


def test_transfer_matrix_has_every_ordered_pair(spark, sf001):
    rows = jobs.domain_transfer_matrix(spark, sf001, num_trees=3).collect()
    domains = {r["source_key"] for r in rows}
    assert len(rows) == len({(r["source_key"], r["target_key"]) for r in rows}) == len(domains) * (len(domains) - 1)
    assert all(0 <= r["accuracy"] <= 1 and 0 <= r["macro_f1"] <= 1 and r["source_key"] != r["target_key"] for r in rows)


def test_forests_learn_from_rows_with_infinite_features(spark):
    rows = spark.createDataFrame([(i, i % 2, [float("inf") if i % 2 else float(i)]) for i in range(40)], "id long, label long, features array<double>")
    assert fit_forest(rows, ForestSettings(num_trees=5)).predict(rows).where("prediction != label").count() == 0


class SeenGroups:
    """A model for tests: right about rows of groups that it was fitted on, else 0."""

    def __init__(self, train):
        self.seen = {r["g"] for r in train.select("g").distinct().collect()}
        self.ids = {r["id"] for r in train.select("id").collect()}

    def predict(self, rows):
        assert not self.ids & {r["id"] for r in rows.select("id").collect()}
        return rows.withColumn("prediction", F.when(F.col("g").isin(*self.seen), F.col("label")).otherwise(0))


def test_field_gap_covers_every_clean_row(spark, sf001):
    rows = jobs.field_holdout_gap(spark, sf001, num_trees=3).collect()
    clean = jobs.wanted_rows(jobs.clean_delivered(spark, sf001))
    assert sum(r["n_rows"] for r in rows) == clean.count()
    assert all(0 <= r["field_accuracy"] <= 1 and r["gap"] == r["pixel_accuracy"] - r["field_accuracy"] for r in rows)
