"""Experiment preparation: clean rows → repeated splits and a cross-domain pool."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.operators.domains import other_domain_pool, target_rows, wanted_rows
from fewlabel.operators.splits import repeat_splits
from fewlabel.schema import WANTED_CROPS, SplitCapacityError


@dataclass(frozen=True)
class SplitSettings:
    target: str = "Nebraska"
    test: int = 500
    train: int = 20
    population: int = 1000
    iterations: int = 30
    seed: int = 42
    wanted: tuple = WANTED_CROPS


@dataclass(frozen=True)
class Experiment:
    splits: DataFrame  # iteration, details_id, domain, label, role, in_population
    source: DataFrame  # details_id, domain, label (non-target wanted rows)


def check_capacity(target: DataFrame, s: SplitSettings) -> int:
    n = target.count()
    need = s.test + s.train + s.population
    if need > n:
        raise SplitCapacityError(
            f"target {s.target!r} holds {n} clean rows; test {s.test} + seed {s.train} + population {s.population} = {need}"
        )
    return n


def draw_splits(target: DataFrame, s: SplitSettings, first_iteration: int = 0) -> DataFrame:
    """Roles of the target's rows in ``s.iterations`` iterations from the first one on."""
    return repeat_splits(
        target,
        iterations=s.iterations,
        first_iteration=first_iteration,
        test=s.test,
        train=s.train,
        population=s.population,
        seed=s.seed,
        carry=("domain", "label"),
    ).select("iteration", "details_id", "domain", "label", "role", "in_population")


def prepare(clean: DataFrame, s: SplitSettings = SplitSettings()) -> Experiment:
    """Splits of the target domain for every iteration and the source pool.

    Fails before writing anything when the target cannot hold the split.
    """
    rows = wanted_rows(clean, s.wanted)
    target = target_rows(rows, s.target)
    check_capacity(target, s)
    splits = draw_splits(target, s)
    source = other_domain_pool(rows, s.target).select("details_id", "domain", "label")
    return Experiment(splits, source)


def as_one_table(exp: Experiment) -> DataFrame:
    """Splits and source rows in one table; source rows have no iteration."""
    src = exp.source.select(
        F.lit(None).cast("int").alias("iteration"),
        "details_id",
        "domain",
        "label",
        F.lit("source").alias("role"),
        F.lit(False).alias("in_population"),
    )
    return exp.splits.unionByName(src)


def split_with_features(splits: DataFrame, clean: DataFrame) -> DataFrame:
    """Split rows with the clean row's features (equi-join on details_id)."""
    return splits.join(clean.select("details_id", "features"), "details_id")

