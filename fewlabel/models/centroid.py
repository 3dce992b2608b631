"""Nearest-centroid classifier written with DataFrame aggregations.

Per label the centroid is the mean of each feature over the training rows;
a row's class probabilities are the softmax of minus its squared Euclidean
distance to each centroid, labels ascending. It is deterministic, so a whole
active-learning curve built on it has fixed acquisitions and scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fewlabel.functions.literals import sql_double


@dataclass
class Centroids:
    labels: list
    centers: list  # one list of floats per label

    @classmethod
    def fit(cls, train: DataFrame, dim: int, label: str = "label", features: str = "features") -> "Centroids":
        """One aggregation; the result has one row per class, sorted here."""
        f = F.col(features)
        rows = train.groupBy(label).agg(*[F.avg(f.getItem(i)).alias(f"m{i}") for i in range(dim)]).collect()
        rows = sorted(rows, key=lambda r: r[label])
        return cls([r[label] for r in rows], [[float(r[f"m{i}"]) for i in range(dim)] for r in rows])

    def _sq(self, features: str) -> Column:
        """Squared distances to every centroid, as one SQL expression.

        The sum is written out term by term, in feature order, and parsed
        once; building it node by node from Python would cost one gateway
        call per node at every refit.
        """
        f = "`" + features.replace("`", "``") + "`"

        def sq(center):
            return " + ".join(
                f"(({f}[{i}] - {sql_double(v)}) * ({f}[{i}] - {sql_double(v)}))" for i, v in enumerate(center)
            )

        return F.expr("array(" + ", ".join(sq(c) for c in self.centers) + ")")

    def probabilities(self, df: DataFrame, features: str = "features", out: str = "probs") -> DataFrame:
        """Adds the softmax of −squared distance (shifted by the least
        distance, which leaves the softmax unchanged and avoids underflow)."""
        d = self._sq(features)
        tmp = df.withColumn("_d", d).withColumn("_dmin", F.array_min("_d"))
        e = F.transform(F.col("_d"), lambda x: F.exp(F.col("_dmin") - x))
        tmp = tmp.withColumn("_e", e)
        total = F.aggregate(F.col("_e"), F.lit(0.0), lambda s, x: s + x)
        return tmp.withColumn(out, F.transform(F.col("_e"), lambda x: x / total)).drop("_d", "_dmin", "_e")

    def predict(self, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
        """Label of the highest probability (the nearest centroid; ties to the lower label)."""
        d = self._sq(features)
        lab = F.array(*[F.lit(v) for v in self.labels])
        tmp = df.withColumn("_d", d)
        pos = F.array_position(F.col("_d"), F.array_min(F.col("_d")))
        return tmp.withColumn(out, F.element_at(lab, pos.cast("int"))).drop("_d")

