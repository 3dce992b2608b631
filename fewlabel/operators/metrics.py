"""Scores of predictions against labels, per group (run and step).

All metrics are aggregations with map-side combining: accuracy is one
average; macro F1 first counts (group, label, prediction) pairs, so its
shuffle carries one row per distinct pair instead of one per prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy(preds: DataFrame, group_cols=("run_id", "step"), label="label", prediction="prediction") -> DataFrame:
    """Share of rows predicted correctly; a null prediction counts as wrong."""
    correct = F.coalesce((F.col(label) == F.col(prediction)), F.lit(False)).cast("double")
    return preds.groupBy(*group_cols).agg(F.avg(correct).alias("accuracy"))


def macro_f1(preds: DataFrame, group_cols=("run_id", "step"), label="label", prediction="prediction") -> DataFrame:
    """Mean over classes (seen as label or prediction) of 2tp / (2tp + fp + fn).

    Rows with a null prediction are dropped first; a class with a zero
    denominator scores 0.
    """
    g = list(group_cols)
    pairs = (
        preds.where(F.col(prediction).isNotNull())
        .groupBy(*g, F.col(label).alias("_y"), F.col(prediction).alias("_p"))
        .agg(F.count("*").alias("_n"))
    )
    # Each pair contributes to the class of its label and of its prediction.
    per_class = pairs.select(
        *g,
        F.explode(
            F.array(
                F.struct(F.col("_y").alias("cls"), F.when(F.col("_y") == F.col("_p"), F.col("_n")).otherwise(0).alias("tp"),
                         F.lit(0).cast("long").alias("fp"), F.when(F.col("_y") != F.col("_p"), F.col("_n")).otherwise(0).alias("fn")),
                F.struct(F.col("_p").alias("cls"), F.lit(0).cast("long").alias("tp"),
                         F.when(F.col("_y") != F.col("_p"), F.col("_n")).otherwise(0).alias("fp"), F.lit(0).cast("long").alias("fn")),
            )
        ).alias("c"),
    ).groupBy(*g, F.col("c.cls").alias("cls")).agg(
        F.sum("c.tp").alias("tp"), F.sum("c.fp").alias("fp"), F.sum("c.fn").alias("fn")
    )
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(den == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / den)
    return per_class.groupBy(*g).agg(F.avg(f1).alias("macro_f1"))


# A metric is an expression over ``counts``, an array of (label, prediction, n)
# with one entry per distinct pair, so any number of metrics costs one count.
Metric = Callable[[Column], Column]


def counts_by_group(preds: DataFrame, group_cols=("run_id", "step"), label="label", prediction="prediction") -> DataFrame:
    """``counts`` per group: how often each label got each prediction (null for none)."""
    g = list(group_cols)
    pairs = preds.groupBy(*g, F.col(label).alias("_y"), F.col(prediction).alias("_p")).agg(F.count("*").alias("_n"))
    entry = F.struct(F.col("_y").alias("label"), F.col("_p").alias("prediction"), F.col("_n").alias("n"))
    return pairs.groupBy(*g).agg(F.sort_array(F.collect_list(entry)).alias("counts"))


def _total(counts: Column, where: Callable[[Column], Column] | None = None) -> Column:
    kept = F.filter(counts, where) if where else counts
    return F.aggregate(kept, F.lit(0).cast("long"), lambda s, c: s + c["n"])


def _mean(values: Column) -> Column:
    """Mean of an array of doubles; null for an empty one."""
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda s, v: s + v), F.size(values))


def row_count(counts: Column) -> Column:
    return _total(counts)


def error_count(counts: Column) -> Column:
    """Rows whose prediction is null or differs from the label."""
    return _total(counts, lambda c: ~c["label"].eqNullSafe(c["prediction"]) | c["prediction"].isNull())


def accuracy_score(counts: Column) -> Column:
    """Share of rows predicted correctly; a null prediction counts as wrong."""
    return F.try_divide(_total(counts) - error_count(counts), _total(counts)).cast("double")


def macro_f1_score(counts: Column) -> Column:
    """As :func:`macro_f1`: rows without a prediction are left out; null if none remains."""
    kept = F.filter(counts, lambda c: c["prediction"].isNotNull())
    classes = F.array_union(F.transform(kept, lambda c: c["label"]), F.transform(kept, lambda c: c["prediction"]))

    def f1(k: Column) -> Column:
        hits = _total(kept, lambda c: (c["label"] == k) & (c["prediction"] == k))
        sides = _total(kept, lambda c: c["label"] == k) + _total(kept, lambda c: c["prediction"] == k)
        return 2 * hits / sides

    return _mean(F.transform(classes, f1))


def worst_recall(counts: Column) -> Column:
    """The least share of a label's rows that are predicted correctly, over all labels."""
    labels = F.array_distinct(F.transform(counts, lambda c: c["label"]))
    recall = lambda k: _total(counts, lambda c: (c["label"] == k) & (c["prediction"] == k)) / _total(counts, lambda c: c["label"] == k)
    return F.array_min(F.transform(labels, recall))


METRICS: dict[str, Metric] = {"accuracy": accuracy_score, "macro_f1": macro_f1_score, "error_count": error_count}


def metrics_by_group(preds: DataFrame, group_cols=("run_id", "step"), label="label", prediction="prediction") -> DataFrame:
    """``n_rows``, accuracy and macro F1 per group (macro F1 null when every
    prediction of the group is null)."""
    counts = counts_by_group(preds, group_cols, label, prediction)
    measured = {"n_rows": row_count, "accuracy": accuracy_score, "macro_f1": macro_f1_score}
    return counts.select(*group_cols, *(m(F.col("counts")).alias(n) for n, m in measured.items()))


def named_metrics(preds: DataFrame, metrics: Mapping[str, Metric], group_cols=("run_id", "step")) -> DataFrame:
    """Long table ``group_cols, metric, score`` of any metrics, from one count of the predictions.

    Groups where a metric is null are left out.
    """
    counts = counts_by_group(preds, group_cols)
    scored = [F.struct(F.lit(n).alias("metric"), m(F.col("counts")).cast("double").alias("score")) for n, m in metrics.items()]
    rows = counts.select(*group_cols, F.explode(F.array(*scored)).alias("_s"))
    return rows.select(*group_cols, "_s.metric", "_s.score").where(F.col("score").isNotNull())


def majority_by_group(preds: DataFrame, group_col: str, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Per group: rows, rows without a label, the most frequent prediction (ties: the lowest) and its share.

    Predictions are counted first, so a group of any size brings a row per class to its vote.
    """
    votes = preds.groupBy(group_col, F.col(prediction).alias("_p")).agg(
        F.count("*").alias("_n"), F.count(F.when(F.col(label).isNull(), 1)).alias("_u")
    )
    first = F.min(F.struct((-F.col("_n")).alias("n"), F.col("_p").alias("p"))).alias("_first")
    return votes.groupBy(group_col).agg(F.sum("_n").alias("n_rows"), F.sum("_u").alias("n_unlabelled"), first).select(
        group_col, "n_rows", "n_unlabelled", F.col("_first.p").alias("majority"), (-F.col("_first.n") / F.col("n_rows")).alias("agreement")
    )


def replicate_means(curves: DataFrame, settings) -> DataFrame:
    """Mean scores per settings and step over runs; each run weighs the same, whatever it predicted."""
    return curves.groupBy(*settings, "step").agg(
        F.count("*").alias("n_runs"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_samp("accuracy").alias("sd_accuracy"),
        F.avg("macro_f1").alias("mean_macro_f1"),
    )


def curve_summary(metrics: DataFrame, run_col="run_id") -> DataFrame:
    """Per run: first and last step, their accuracies, best step, gain."""
    agg = metrics.groupBy(run_col).agg(
        F.min(F.struct("step", "accuracy")).alias("_first"),
        F.max(F.struct("step", "accuracy")).alias("_last"),
        F.max(F.struct(F.col("accuracy"), (-F.col("step")).alias("neg_step"))).alias("_best"),
    )
    return agg.select(
        run_col,
        F.col("_first.step").alias("first_step"),
        F.col("_last.step").alias("last_step"),
        F.col("_first.accuracy").alias("first_accuracy"),
        F.col("_last.accuracy").alias("last_accuracy"),
        (-F.col("_best.neg_step")).cast("int").alias("best_step"),
        (F.col("_last.accuracy") - F.col("_first.accuracy")).alias("gain"),
    )
