"""Jobs that prepare experiments: domains, pools, splits and their storage."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.jobs.tables import clean, clean_delivered, clean_wanted, ingest_delivered, table
from fewlabel.operators import domains as D
from fewlabel.operators import splits as S
from fewlabel.operators.pools import append_acquired as _append
from fewlabel.operators.pools import pool_to_training as _pool_to_training
from fewlabel.plans import experiment as E
from fewlabel.session import kept_path, work_path
from fewlabel.sources import sinks
from fewlabel.sources.experiments import ExperimentStore, files_version

log = logging.getLogger(__name__)

TARGET = "Nebraska"
SEED = 42
SPLIT = E.SplitSettings(target=TARGET, test=500, train=20, population=1000, iterations=30, seed=SEED)


def target_rows(spark: SparkSession, folder: str) -> DataFrame:
    return D.target_rows(clean(spark, folder), TARGET).select("details_id", "domain", "label")


def other_pool_rows(spark: SparkSession, folder: str, target: str = TARGET) -> DataFrame:
    """Clean wanted rows of every other domain; rows without a domain are kept."""
    rows = D.wanted_rows(clean(spark, folder, require_domain=False))
    return D.other_domain_pool(rows, target)


def other_domain_pool(spark: SparkSession, folder: str) -> DataFrame:
    return other_pool_rows(spark, folder).select("details_id", "domain", "label")


def single_domain_pool(spark: SparkSession, folder: str, source: str = "South Dakota", target: str = TARGET) -> DataFrame:
    """Rows of one source domain; the target itself means its t2t pool rows."""
    rows = clean_wanted(spark, folder)
    if source.strip().lower() == target.strip().lower():
        split = S.split_target(D.target_rows(rows, target), test=SPLIT.test, train=SPLIT.train, seed=SEED)
        pool_ids = split.where(F.col("role") == "pool")
        return D.target_rows(rows, target).join(pool_ids, "details_id", "left_semi").select("details_id", "domain", "label")
    return D.single_domain_pool(rows, source).select("details_id", "domain", "label")


def _target(spark, folder):
    return D.target_rows(D.wanted_rows(clean_delivered(spark, folder)), TARGET)


def split_target(spark: SparkSession, folder: str, train: int = SPLIT.train) -> DataFrame:
    """Test, seed and pool rows of the target; fails if it cannot hold the test and seed sets."""
    rows = _target(spark, folder)
    E.check_capacity(rows, replace(SPLIT, train=train, population=0))
    return S.split_target(rows, test=SPLIT.test, train=train, seed=SEED)


def sample_population(spark: SparkSession, folder: str) -> DataFrame:
    pool = split_target(spark, folder).where(F.col("role") == "pool")
    return S.sample_rows(pool, size=SPLIT.population, seed=SEED)


def repeat_splits(spark: SparkSession, folder: str) -> DataFrame:
    return S.repeat_splits(
        _target(spark, folder),
        iterations=SPLIT.iterations,
        test=SPLIT.test,
        train=SPLIT.train,
        population=SPLIT.population,
        seed=SEED,
    )


def shuffle_pool(spark: SparkSession, folder: str) -> DataFrame:
    return S.shuffle_order(other_pool_rows(spark, folder), seed=SEED)


def holdout_splits(spark: SparkSession, folder: str, rounds: int = 20) -> DataFrame:
    seed_rows = split_target(spark, folder, train=40).where(F.col("role") == "seed")
    return S.holdout_rounds(seed_rows, rounds=rounds, seed=SEED)


def extend_holdout(spark: SparkSession, folder: str) -> DataFrame:
    acquired = shuffle_pool(spark, folder).where(F.col("pool_order") <= 30).select("details_id")
    return S.extend_holdout(holdout_splits(spark, folder), acquired)


def take_next(spark: SparkSession, folder: str, budget: int = 2000) -> DataFrame:
    return S.take_next(shuffle_pool(spark, folder), budget)


def append_acquired(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_delivered(spark, folder, require_domain=False).select("details_id", "label", "features")
    seed_ids = split_target(spark, folder).where(F.col("role") == "seed").select("details_id")
    training = c.join(seed_ids, "details_id", "left_semi").withColumn("step", F.lit(0))
    acquired = take_next(spark, folder).join(c, "details_id")
    return _append(training.select("details_id", "step", "label", "features"), acquired)


def pool_to_training(spark: SparkSession, folder: str, field_ids: DataFrame, target: str = "Kansas") -> DataFrame:
    """Move whole fields from the pool (other domains) into training (the target).

    Output: one row per clean pixel with its side after the move and
    whether it moved.
    """
    c = clean(spark, folder)
    training = D.target_rows(c, target).select("details_id", "field_id")
    pool = c.where(~F.coalesce(F.lower("domain") == target.lower(), F.lit(False))).select("details_id", "field_id")
    moved = _pool_to_training(training, pool, field_ids)
    moved_ids = moved.training.join(training, "details_id", "left_anti").select("details_id", F.lit(True).alias("moved"))
    sides = moved.training.withColumn("side", F.lit("training")).unionByName(moved.pool.withColumn("side", F.lit("pool")))
    return sides.join(moved_ids, "details_id", "left").select(
        "details_id", "field_id", "side", F.coalesce(F.col("moved"), F.lit(False)).alias("moved")
    )


def large_pool_fields(spark: SparkSession, folder: str, min_rows: int = 40, target: str = "Kansas") -> DataFrame:
    """Field ids with at least ``min_rows`` clean pool rows."""
    c = clean(spark, folder)
    pool = c.where(~F.coalesce(F.lower("domain") == target.lower(), F.lit(False)))
    return pool.groupBy("field_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_rows).select("field_id")


def split_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return D.split_capacity(table(spark, folder, "experiment_runs"), clean_wanted(spark, folder))


def resolve_pool(spark: SparkSession, folder: str) -> DataFrame:
    return D.resolve_pool(table(spark, folder, "experiment_runs"), clean(spark, folder))


def effective_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Budgets cut to their pools; the log warns of the runs whose budget was cut."""
    runs = table(spark, folder, "experiment_runs")
    resolved = D.resolve_pool(runs, clean(spark, folder))
    budgets = D.effective_budget(runs, resolved, clean_wanted(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    cut = budgets.where("truncated").agg(F.count("*"), F.min("run_id"), F.max("run_id")).first()
    if cut[0]:
        log.warning("the budgets of %d runs, from run %d to run %d, were cut to the size of their pools", *cut)
    return budgets


# ------------------------------------------------------------------ storage
def prepare_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Splits and source pool, written partitioned, returned as one table.

    Splits are written by iteration and role, the source pool by domain key,
    and rejected pixels to a quarantine with their reasons. Nothing is written
    when the split does not fit.
    """
    ingested = ingest_delivered(spark, folder)
    exp = E.prepare(ingested.clean, SPLIT)
    base = work_path(spark, "experiment")
    ingested.quarantine.write.parquet(f"{base}/quarantine")
    sinks.write_partitioned(exp.splits, f"{base}/splits", ["iteration", "role"])
    sinks.write_pools(exp.source, f"{base}/source")
    splits = sinks.read_back(spark, f"{base}/splits", exp.splits)
    source = spark.read.parquet(f"{base}/source").select("details_id", "domain", "label")
    return E.as_one_table(E.Experiment(splits, source))


def stored_splits(spark: SparkSession, folder: str, iterations: range) -> DataFrame:
    """Split rows with features of the iterations, from storage; missing ones are written first."""
    inputs = [f"{folder.rstrip('/')}/{name}.parquet" for name in ("crop_samples", "target_samples")]
    store = ExperimentStore(spark, kept_path(spark, "experiments"), SPLIT, files_version(spark, inputs))

    def build(missing: list[int]) -> DataFrame:
        rows = clean_delivered(spark, folder)
        target = D.target_rows(D.wanted_rows(rows), TARGET)
        E.check_capacity(target, SPLIT)
        first, last = missing[0], missing[-1]
        drawn = E.draw_splits(target, replace(SPLIT, iterations=last - first + 1), first)
        return E.split_with_features(drawn.where(F.col("iteration").isin(missing)), rows)

    store.ensure(iterations, build)
    return store.read(iterations)


def write_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Every iteration's test, seed, pool and population rows, read back from storage."""
    rows = stored_splits(spark, folder, range(SPLIT.iterations))
    return rows.select("iteration", "role", "details_id", "domain", "label", "features")


def read_split(spark: SparkSession, folder: str, iteration: int = 7) -> DataFrame:
    """One iteration's test, seed, pool and population rows from stored splits."""
    rows = stored_splits(spark, folder, range(iteration, iteration + 1))
    return rows.select("role", "details_id", "domain", "label", "features")


def write_pools(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_wanted(spark, folder).select("details_id", "domain", "label", "features")
    path = work_path(spark, "pools")
    sinks.write_pools(rows, path)
    return spark.read.parquet(path).select("domain_key", "details_id", "domain", "label", "features")
