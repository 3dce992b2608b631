"""Uncertainty scores: published golden values and edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from fewlabel.functions import uncertainty as U

GOLDEN = [
    ("edi", [0.5, 0.5, 0.0, 0.0], 0.0, 3),
    ("edi", [0.5, 0.3, 0.1, 0.1], 0.9503, 3),
    ("edi", [0.5, 0.2, 0.2, 0.1], 1.0549, 3),
    ("edi", [0.7, 0.3, 0.0, 0.0], 0.8473, 3),
    ("edi", [0.7, 0.2, 0.1, 0.0], 1.4838, 3),
    ("edi", [0.7, 0.1, 0.1, 0.1], 1.9459, 3),
    ("edi", [0.5, 0.25, 0.25, 0.0], 0.6931, 3),
    ("edi", [0.5, 1 / 6, 1 / 6, 1 / 6], 1.0986, 3),
    ("edi", [0.7, 0.15, 0.15, 0.0], 1.54, 2),
    ("edi", [0.8, 0.2, 0.0, 0.0], 1.39, 2),
    ("edi", [0.8, 0.1, 0.1, 0.0], 2.08, 2),
    ("erp_confidence", [0.7, 0.1, 0.1, 0.1], 0.7, 3),
    ("erp_confidence", [0.51, 0.48, 0.05, 0.05], 0.39136153, 3),
    ("erp_confidence", [0.5, 0.2, 0.2, 0.1], 0.48907871, 3),
    ("entropy", [0.7, 0.1, 0.1, 0.1], 0.94044799, 5),
    ("entropy", [0.51, 0.48, 0.05, 0.05], 0.99528415, 5),
    ("entropy", [0.5, 0.2, 0.2, 0.1], 1.22060726, 5),
    ("entropy", [0.25, 0.25, 0.25, 0.25], 1.38629436, 5),
    ("erp_uncertainty", [0.7, 0.1, 0.1, 0.1], 0.3, 3),
]


def _score(spark, name, probs):
    df = spark.createDataFrame([(probs,)], "p array<double>")
    return df.select(U.SCORES[name](F.col("p"))).first()[0]


@pytest.mark.parametrize("name,probs,expected,places", GOLDEN)
def test_golden_values(spark, name, probs, expected, places):
    assert round(_score(spark, name, probs), places) == round(expected, places)


def test_certain_vector_limits(spark):
    one_hot = [1.0, 0.0, 0.0]
    assert math.isinf(_score(spark, "edi", one_hot))
    assert _score(spark, "erp_confidence", one_hot) == 1.0
    assert _score(spark, "erp_uncertainty", one_hot) == 0.0
    e = _score(spark, "entropy", one_hot)
    assert e == 0.0 and math.copysign(1.0, e) == 1.0


def test_zero_entries_count_as_zero(spark):
    # 0 ln 0 = 0: a split between two classes is uncertain, not undefined.
    assert round(_score(spark, "entropy", [0.5, 0.5, 0.0]), 6) == round(math.log(2), 6)


def test_null_array_gives_null(spark):
    df = spark.createDataFrame([(None,)], "p array<double>")
    row = df.select(*[f(F.col("p")).alias(n) for n, f in U.SCORES.items() if n != "margin"]).first()
    assert all(v is None for v in row)


def test_fill_undefined(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (0.5,), (float("inf"),)], "s double")
    got = [r[0] for r in df.select(U.fill_undefined("s")).collect()]
    assert got == [-0.1, -0.1, 0.5, float("inf")]


def test_margin(spark):
    assert round(_score(spark, "margin", [0.2, 0.5, 0.3]), 9) == 0.8


def test_unknown_measure_rejected():
    with pytest.raises(ValueError):
        U.score_by_name("confidence_of_the_crowd")
    assert U.score_by_name("Entropy") is U.entropy
