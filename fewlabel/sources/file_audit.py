"""Audit of experiment files: complete roles, and test pixels kept out of training.

An experiment is a domain, a number of features and an iteration that some role
file names. It trains on its domain's ``sparse`` files and tests on its domain's
``test`` files; the ``population`` and ``train`` files of every domain with the
same numbers serve it too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fewlabel.sources.role_files import parse_lines, value_of, with_headers

ROLE_FILE_NAME = r"(?i)^usa_(.+)_(sparse|test|population|train)_feature(\d+)_iter(\d+)_unit\.csv$"
SETTING = ("n_features", "iteration")
EXPERIMENT = ("domain", *SETTING)


def named_roles(listing: DataFrame) -> DataFrame:
    """``file_id``, ``domain`` (lower case, no '_'), ``role``, ``n_features`` and ``iteration`` of role files.

    Entries of any other name are left out.
    """
    part = lambda i: F.regexp_extract("file_name", ROLE_FILE_NAME, i)
    return listing.where(F.col("file_name").rlike(ROLE_FILE_NAME)).select(
        "file_id",
        F.replace(F.lower(part(1)), F.lit("_"), F.lit("")).alias("domain"),
        F.lower(part(2)).alias("role"),
        part(3).try_cast("int").alias("n_features"),
        part(4).try_cast("int").alias("iteration"),
    )


def audit_files(*studies: tuple[DataFrame, DataFrame], id_column: str = "details_id") -> DataFrame:
    """One row per experiment: files per role, whether it is complete, and its leaked test pixels.

    Each study is a listing and the lines of its files; file ids may repeat
    between studies. ``n_test`` counts the distinct pixels of the testing files and
    ``n_leaked`` those that training or pooled files hold too. Pixels without an id
    do not count.
    """
    named = [(named_roles(listing), lines) for listing, lines in studies]
    files = reduce(DataFrame.unionByName, (n.drop("file_id") for n, _ in named))
    pixels = reduce(DataFrame.unionByName, (_pixels(n, lines, id_column) for n, lines in named))

    n_files = lambda role: F.count_if(F.col("role") == role)
    own = files.groupBy(*EXPERIMENT).agg(n_files("sparse").alias("training_files"), n_files("test").alias("testing_files"))
    shared = files.groupBy(*SETTING).agg(n_files("population").alias("population_files"), n_files("train").alias("pooled_files"))

    holds = lambda role: F.bool_or(F.col("role") == role)
    held = pixels.groupBy(*EXPERIMENT, "pixel").agg(*(holds(r).alias(r) for r in ("sparse", "test", "train")))
    pooled = F.bool_or("train").over(Window.partitionBy(*SETTING, "pixel"))
    tested = held.withColumn("leaked", F.col("sparse") | pooled).where("test")
    leaks = tested.groupBy(*EXPERIMENT).agg(F.count("*").alias("n_test"), F.count_if("leaked").alias("n_leaked"))

    roles = ("training_files", "testing_files", "population_files", "pooled_files")
    return own.join(shared, list(SETTING)).join(leaks, list(EXPERIMENT), "left").select(
        *EXPERIMENT,
        *roles,
        F.expr("training_files > 0 and testing_files > 0 and pooled_files > 0").alias("complete"),
        *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_test", "n_leaked")),
    )


def _pixels(files: DataFrame, lines: DataFrame, id_column: str) -> DataFrame:
    """The pixel ids in the lines of role files, with what the file names say."""
    data = with_headers(parse_lines(lines.join(files.select("file_id"), "file_id", "left_semi")))
    ids = data.select("file_id", value_of(id_column).try_cast("bigint").alias("pixel")).where("pixel is not null")
    return ids.join(files, "file_id").drop("file_id")
