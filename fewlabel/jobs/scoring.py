"""Jobs over model outputs: uncertainty scores, top-n, probes and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.functions import uncertainty as U
from fewlabel.jobs.tables import table
from fewlabel.operators import metrics as M
from fewlabel.operators.domains import T2T_NAMES
from fewlabel.operators.ranking import pick_probe as _pick
from fewlabel.operators.ranking import top_uncertain as _top
from fewlabel.session import work_path
from fewlabel.sources import sinks

SEED = 42


def _probs(spark, folder):
    return table(spark, folder, "class_probabilities")


def score_edi(spark: SparkSession, folder: str) -> DataFrame:
    return _probs(spark, folder).select("prob_id", U.edi("probs").alias("edi"))


def score_erp_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return _probs(spark, folder).select("prob_id", U.erp_confidence("probs").alias("erp_confidence"))


def score_erp_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return _probs(spark, folder).select("prob_id", U.erp_uncertainty("probs").alias("erp_uncertainty"))


def score_entropy(spark: SparkSession, folder: str) -> DataFrame:
    return _probs(spark, folder).select("prob_id", U.entropy("probs").alias("entropy"))


def fill_scores(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Scores with NaN or null replaced by −0.1."""
    return scores.withColumn(score_col, U.fill_undefined(score_col))


def scored_probs(spark: SparkSession, folder: str, score_fn=U.erp_uncertainty) -> DataFrame:
    """Distinct probability rows with a filled score."""
    return _probs(spark, folder).dropDuplicates(["prob_id"]).withColumn("score", U.fill_undefined(score_fn("probs")))


def top_uncertain(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    top = _top(scored_probs(spark, folder), n, ("run_id", "step"), "score", ("sample_id", "prob_id"))
    return top.select("run_id", "step", "rank", "prob_id", "sample_id", "score")


def pick_probe(spark: SparkSession, folder: str) -> DataFrame:
    return _pick(top_uncertain(spark, folder), SEED).select("run_id", "step", "rank", "sample_id", "score")


def custom_uncertainty(spark: SparkSession, folder: str, score_fn=U.margin_uncertainty, n: int = 10) -> DataFrame:
    """Top ``n`` rows per run and step under a user-supplied score."""
    rows = _probs(spark, folder).dropDuplicates(["prob_id"]).where(F.col("probs").isNotNull())
    scored = rows.withColumn("score", score_fn(F.col("probs")))
    return _top(scored, n, ("run_id", "step"), "score", ("sample_id", "prob_id")).select(
        "run_id", "step", "rank", "prob_id", "score"
    )


def uncertainty_by_run_step(spark: SparkSession, folder: str) -> DataFrame:
    rows = _probs(spark, folder).dropDuplicates(["prob_id"]).where(F.col("probs").isNotNull())
    u = U.erp_uncertainty("probs")
    return rows.groupBy("run_id", "step").agg(
        F.count("*").alias("n_rows"), F.avg(u).alias("mean_uncertainty"), F.max(u).alias("max_uncertainty")
    )


def _preds(spark, folder):
    return table(spark, folder, "test_predictions")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return M.accuracy(_preds(spark, folder))


def macro_f1(spark: SparkSession, folder: str) -> DataFrame:
    return M.macro_f1(_preds(spark, folder))


def metrics_by_run_step(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics_by_group(_preds(spark, folder))


def custom_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.named_metrics(_preds(spark, folder), M.METRICS)


def compare_run_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Learning curves averaged over runs with equal target, pool, uncertainty score and distance."""
    source = F.col("pool_source")
    settings = {
        "target_domain": F.col("target_domain"),
        "pool": F.when(source.isin(*T2T_NAMES), "t2t").otherwise(source),
        "uncertainty": F.lower("uncertainty"),
        "distance": F.col("distance"),
    }
    runs = table(spark, folder, "experiment_runs").select("run_id", *(c.alias(n) for n, c in settings.items()))
    return M.replicate_means(metrics_by_run_step(spark, folder).join(runs, "run_id"), list(settings))


def curve_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.curve_summary(metrics_by_run_step(spark, folder))


def write_curve(spark: SparkSession, folder: str) -> DataFrame:
    long = sinks.unpivot_metrics(metrics_by_run_step(spark, folder))
    path = work_path(spark, "curves")
    sinks.write_curve(long, path)
    return sinks.read_back(spark, path, long)
