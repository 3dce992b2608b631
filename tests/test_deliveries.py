"""Pixels of the sample table and of a further delivery, classified once for all readers."""

import itertools

import pytest

from fewlabel.jobs import tables
from fewlabel.operators import cleaning as C
from fewlabel.schema import FEATURE_COLUMNS, RAW_SCHEMA
from tests.test_cleaning import made_up_rows, row

ONES = [1.0] * len(FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up rows: some pixels are sent in one table, some in both, and two without an id.
    path = str(tmp_path_factory.mktemp("deliveries"))
    more = [row(1, value=5, t=9), row(2), row(3, value=None, t=1), row(5, t=3), row(7, t=-1), row(20), row(21, name=None), row(22, value=None), row(None, feats=ONES)]
    spark.createDataFrame([*made_up_rows(), row(None, value=5, feats=ONES)], RAW_SCHEMA).write.parquet(f"{path}/crop_samples.parquet")
    spark.createDataFrame(more, RAW_SCHEMA).write.parquet(f"{path}/target_samples.parquet")
    return path


def test_both_deliveries_are_classified_as_one_table(spark, folder):
    both = tables.raw_samples(spark, folder).unionByName(spark.read.parquet(f"{folder}/target_samples.parquet"))
    same = lambda a, b: sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    for domain, label in itertools.product((True, False), repeat=2):
        got, want = tables.ingest_delivered(spark, folder, domain, label), C.ingest(both, domain, label)
        assert same(got.clean, want.clean) and same(got.quarantine, want.quarantine)


def test_readers_with_different_needs_share_the_stored_pixels(spark, folder):
    spark.catalog.clearCache()
    stored = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = stored()
    assert tables.clean(spark, folder, require_domain=False).count() > tables.clean(spark, folder).count()
    assert stored() == before + 1
