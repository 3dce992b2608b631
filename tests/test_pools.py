"""What the pool's domains and labels gave to acquisitions."""

import pytest
from fewlabel.operators.pools import contributions


def test_contributions_fold_spellings_and_keep_groups_that_gave_nothing(spark):
    pool = spark.createDataFrame(
        [(1, "Iowa", 1), (2, "iowa ", 1), (3, "South Dakota", 5), (4, "south dakota", 36)], "details_id long, domain string, label long")
    acquired = spark.createDataFrame(
        [(1, "Iowa", 1), (1, "Iowa", 1), (2, "iowa ", 1), (3, "South Dakota", 5)], "source_id long, source_domain string, source_label long")
    got = {(r[0], r[1]): tuple(r)[2:] for r in contributions(pool, acquired).collect()}
    assert got == {("iowa", 1): (2, 3, 2, 1.5), ("south_dakota", 5): (1, 1, 1, 1.0), ("south_dakota", 36): (1, 0, 0, 0.0)}
    assert {r["lift"] for r in contributions(pool, acquired.limit(0)).collect()} == {None}
