"""Boosted trees as data: their paths and their score as a column expression."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF = re.compile(r"Predict: (\S+)")


@dataclass(frozen=True)
class Leaf:
    value: float


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    below: "Split | Leaf"
    above: "Split | Leaf"


@dataclass(frozen=True)
class Trees:
    """Weighted trees; ``score`` maps feature columns to a probability."""

    weighted: tuple[tuple[float, Split | Leaf], ...]

    def score(self, feature: Callable[[int], Column]) -> Column:
        total = F.lit(0.0)
        for weight, tree in self.weighted:
            total = total + F.lit(weight) * _value(tree, feature)
        return 1 / (1 + F.exp(-2 * total))

    def paths(self) -> Iterator[tuple[tuple[int, str, float], ...]]:
        """The conditions from each root to every node below it."""
        for _, tree in self.weighted:
            yield from _paths(tree, ())


def _value(node: Split | Leaf, feature: Callable[[int], Column]) -> Column:
    if isinstance(node, Leaf):
        return F.lit(node.value)
    return F.when(feature(node.feature) <= node.threshold, _value(node.below, feature)).otherwise(_value(node.above, feature))


def _paths(node: Split | Leaf, above: tuple) -> Iterator[tuple]:
    if above:
        yield above
    if isinstance(node, Split):
        yield from _paths(node.below, (*above, (node.feature, "<=", node.threshold)))
        yield from _paths(node.above, (*above, (node.feature, ">", node.threshold)))


def _read(lines: Iterator[str]) -> Split | Leaf:
    """One node and all below it, from the lines of a model's description."""
    line = next(lines)
    if leaf := _LEAF.search(line):
        return Leaf(float(leaf[1]))
    feature, threshold = _SPLIT.search(line).groups()
    below = _read(lines)
    next(lines)  # "Else"
    return Split(int(feature), float(threshold), below, _read(lines))


def fit_trees(rows: DataFrame, features: str, label: str, trees: int, depth: int, seed: int = 7) -> Trees:
    """Gradient-boosted trees over an array column of features and a 0/1 label."""
    data = rows.select(array_to_vector(features).alias("features"), F.col(label).cast("double").alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, minInstancesPerNode=5).fit(data)
    lines = iter(x for x in model.toDebugString.splitlines() if _SPLIT.search(x) or _LEAF.search(x) or "Else" in x)
    return Trees(tuple((w, _read(lines)) for w in model.treeWeights))
