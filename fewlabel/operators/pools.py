"""Moving rows between the pool and the training set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fewlabel.operators.cleaning import domain_key


def select_by_ids(rows: DataFrame, ids: DataFrame, key: str = "details_id", ids_key: str | None = None) -> DataFrame:
    """Rows whose key appears in ``ids`` (each matching row once)."""
    k = ids.select(F.col(ids_key or key).alias(key))
    return rows.join(k, key, "left_semi")


def remove_acquired(pool: DataFrame, acquired: DataFrame, key: str = "details_id", acquired_key: str | None = None) -> DataFrame:
    """Pool rows whose key is not among the acquired keys."""
    k = acquired.select(F.col(acquired_key or key).alias(key))
    return pool.join(k, key, "left_anti")


def append_acquired(training: DataFrame, acquired: DataFrame) -> DataFrame:
    """Training rows at step 0 followed by acquired rows at their step."""
    t = training.withColumn("step", F.lit(0)) if "step" not in training.columns else training
    return t.unionByName(acquired.select(*t.columns))


@dataclass(frozen=True)
class Moved:
    training: DataFrame
    pool: DataFrame
    moved_fields: DataFrame


def pool_to_training(training: DataFrame, pool: DataFrame, field_ids: DataFrame, field_col: str = "field_id") -> Moved:
    """Move every pool row of the given fields into training.

    Unknown field ids do nothing. ``moved_fields`` lists the field ids that
    actually moved rows.
    """
    f = field_ids.select(F.col(field_col)).distinct()
    moving = pool.join(f, field_col, "left_semi")
    return Moved(
        training=training.unionByName(moving),
        pool=pool.join(f, field_col, "left_anti"),
        moved_fields=moving.select(field_col).distinct(),
    )


def contributions(pool: DataFrame, acquired: DataFrame) -> DataFrame:
    """How much each domain and label of the pool gave to the acquisitions.

    ``acquired`` has one row per acquisition: the ``source_id``, ``source_domain``
    and ``source_label`` of a pool row, which may be acquired repeatedly. ``lift``
    is the share of the acquisitions divided by the share of the pool, null
    without acquisitions. Groups that gave nothing stay.
    """
    groups = pool.groupBy(domain_key("domain").alias("domain_key"), "label").agg(F.count("*").alias("n_pool"))
    given = acquired.groupBy(domain_key("source_domain").alias("domain_key"), F.col("source_label").alias("label")).agg(
        F.count("*").alias("n_acquired"), F.countDistinct("source_id").alias("n_distinct")
    )
    counted = groups.join(given, ["domain_key", "label"], "left").fillna(0, ["n_acquired", "n_distinct"])
    # One row per domain and label is left here, so totals over all of them are cheap.
    total = lambda c: F.sum(c).over(Window.partitionBy())
    lift = F.try_divide(F.try_divide("n_acquired", total("n_acquired")), F.col("n_pool") / total("n_pool"))
    return counted.withColumn("lift", lift)
