"""Choosing uncertain population rows: top-n per group and a seeded draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.functions.random import seeded_key
from fewlabel.operators.splits import top_k_per_group


def top_uncertain(scored: DataFrame, n: int, group_cols=("run_id", "step"), score="score", tie_cols=("sample_id",)) -> DataFrame:
    """The ``n`` highest-scoring rows per group with their rank 1..n.

    Ties go to the lower ``tie_cols``. Scores must already be filled (NaN
    sorts above every number in Spark).
    """
    return top_k_per_group(
        scored, list(group_cols), [F.col(score).desc(), *[F.col(c).asc() for c in tie_cols]], n, "rank"
    ).withColumn("rank", F.col("rank").cast("int"))


def pick_probe(top: DataFrame, seed: int, group_cols=("run_id", "step"), how_many: int = 1, key_cols=("run_id", "step")) -> DataFrame:
    """``how_many`` of each group's top rows, uniformly at random and seeded.

    The draw orders a group's rows by ``seeded_key(seed, group, 'probe',
    rank)``; a group has at most n rows, so this ranks small groups only.
    """
    gkey = F.concat_ws("/", *[F.col(c).cast("string") for c in key_cols])
    keyed = top.withColumn("_u", seeded_key(seed, gkey, "probe", F.col("rank")))
    return top_k_per_group(keyed, list(group_cols), ["_u", "rank"], how_many, "_pick").drop("_u", "_pick")
