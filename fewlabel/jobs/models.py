"""Jobs that fit, tune, apply and store forests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.jobs.experiment import SPLIT, extend_holdout, other_pool_rows, split_target
from fewlabel.jobs.tables import clean, clean_delivered, ingest_delivered
from fewlabel.models.forest import SMALL_TREES, Forest, ForestSettings, fit_forest, predict_with_all, tune
from fewlabel.operators import metrics as M
from fewlabel.operators import splits as S
from fewlabel.operators.cleaning import domain_key, same_domain
from fewlabel.operators.domains import other_domain_pool, target_rows, wanted_rows
from fewlabel.plans.learning import ForestModels, holdout_score as _holdout_score
from fewlabel.plans.validation import holdout_gap
from fewlabel.session import work_path

SEED = 42


def _rows(spark, folder, domain):
    return wanted_rows(clean(spark, folder)).where(same_domain("domain", domain)).select(
        "details_id", "label", "domain", "features"
    )


def fitted_kansas(spark: SparkSession, folder: str, num_trees: int = 100) -> Forest:
    return fit_forest(_rows(spark, folder, "Kansas"), ForestSettings(num_trees=num_trees, seed=SEED), id_col="details_id")


def fit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_kansas(spark, folder)
    return model.predict(_rows(spark, folder, "Iowa")).select("details_id", "label", "prediction")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_kansas(spark, folder)
    rows = wanted_rows(clean(spark, folder)).select("details_id", "features")
    return model.predict(rows).select("details_id", "prediction")


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_kansas(spark, folder)
    rows = wanted_rows(clean(spark, folder)).select("details_id", "features")
    return model.predict_proba(rows).select("details_id", "probs")


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on Kansas, save, load back and score Iowa with both models."""
    train = clean(spark, folder).where(same_domain("domain", "Kansas") & F.col("label").isin(1, 5, 36))
    model = fit_forest(train.select("details_id", "label", "features"), ForestSettings(num_trees=100, seed=SEED), id_col="details_id")
    path = work_path(spark, "model")
    model.save(path)
    loaded = Forest.load(spark.newSession(), path)
    iowa = clean(spark, folder).where(same_domain("domain", "Iowa")).select("details_id", "features")
    before = model.predict(iowa).select("details_id", F.col("prediction").alias("prediction_before"))
    after = loaded.predict(iowa).select("details_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "details_id")


def tuning_rows(spark: SparkSession, folder: str, extra: int = 200) -> DataFrame:
    """Seed rows of the Nebraska split plus the first ``extra`` rows of the
    shuffled cross-domain pool."""
    c = wanted_rows(clean_delivered(spark, folder, require_domain=False))
    seed_ids = split_target(spark, folder).where(F.col("role") == "seed")
    order = S.shuffle_order(other_pool_rows(spark, folder), seed=SEED)
    first = order.where(F.col("pool_order") <= extra).select("details_id")
    ids = seed_ids.select("details_id").unionByName(first)
    return c.join(ids, "details_id", "left_semi").select("details_id", "label", "features")


def tune_forest(spark: SparkSession, folder: str, trees=(100, 250, 500)) -> DataFrame:
    """Random search results: one row per distinct evaluated candidate."""
    search = tune(tuning_rows(spark, folder), n_candidates=30, folds=5, seed=SEED, trees=trees, id_col="details_id", refit=True)
    rows = {}
    for point, settings, acc in search.results:
        key = (point[0], settings.max_depth, point[3], point[4])
        rows.setdefault(key, (acc, settings == search.best))
    ordered = sorted(rows.items(), key=lambda kv: (-kv[1][0], kv[0]))
    chosen_key = next(k for k, (a, best) in ordered if best)
    out = [(k[0], k[1], k[2], k[3], float(a), k == chosen_key) for k, (a, _) in rows.items()]
    return spark.createDataFrame(out, "num_trees int, max_depth int, min_leaf int, min_split int, cv_accuracy double, chosen boolean")


def tune_then_refit(spark: SparkSession, folder: str, sizes=(50, 100, 200)) -> DataFrame:
    """Search once on the seed plus 200 pool rows (small forests), then refit
    the winner on the seed plus the first 50, 100 and 200 pool rows."""
    c = wanted_rows(clean_delivered(spark, folder, require_domain=False))
    seed_ids = split_target(spark, folder).where(F.col("role") == "seed").select("details_id")
    order = S.shuffle_order(other_pool_rows(spark, folder), seed=SEED)
    search = tune(tuning_rows(spark, folder), n_candidates=30, folds=5, seed=SEED, trees=SMALL_TREES, id_col="details_id", refit=False)
    iowa = c.where(same_domain("domain", "Iowa")).select("details_id", "features")
    out = None
    for size in sizes:
        ids = seed_ids.unionByName(order.where(F.col("pool_order") <= size).select("details_id"))
        train = c.join(ids, "details_id", "left_semi").select("details_id", "label", "features")
        model = fit_forest(train, search.best, id_col="details_id")
        part = model.predict(iowa).select(F.lit(size).alias("size"), "details_id", "prediction")
        out = part if out is None else out.unionByName(part)
    return out


def holdout_score(spark: SparkSession, folder: str, rounds: int = 20, num_trees: int = 20) -> DataFrame:
    """Validation accuracy per holdout round (seed of 40 plus 30 acquired
    rows on the training side), and their mean under round null."""
    splits = extend_holdout(spark, folder)
    training = clean_delivered(spark, folder, require_domain=False).select("details_id", "label", "features")
    res = _holdout_score(ForestModels(ForestSettings(num_trees=num_trees, seed=SEED)), training, splits)
    vals = [a for _, a in res if a is not None]
    rows = [(int(r), a) for r, a in res] + [(None, sum(vals) / len(vals) if vals else None)]
    return spark.createDataFrame(rows, "round int, score double")


def domain_transfer_matrix(spark: SparkSession, folder: str, num_trees: int = 20, parallelism: int = 8) -> DataFrame:
    """Scores of a forest fitted on each domain over the rows of every other domain.

    One pass scores every row with all forests, and only counts per (source,
    target, label, prediction) are shuffled. A domain with a single label
    predicts that label everywhere.
    """
    rows = wanted_rows(clean(spark, folder)).select("details_id", domain_key("domain").alias("target_key"), "label", "features").persist()
    held = rows.groupBy("target_key").agg(F.count("*").alias("n"), F.collect_set("label").alias("labels")).collect()

    def fit(domain) -> Forest | int:
        if len(domain["labels"]) == 1:
            return domain["labels"][0]
        train = rows.where(F.col("target_key") == domain["target_key"])
        return fit_forest(train, ForestSettings(num_trees=num_trees, seed=SEED), id_col="details_id")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = dict(zip([d["target_key"] for d in held], pool.map(fit, held)))
    scored = predict_with_all(models, rows).where("source != target_key")
    measured = M.metrics_by_group(scored, ("source", "target_key"))
    sizes = spark.createDataFrame([(d["target_key"], d["n"]) for d in held], "source string, n_train long")
    return measured.join(sizes, "source").select(
        F.col("source").alias("source_key"), "target_key", "n_train", F.col("n_rows").alias("n_test"), "accuracy", "macro_f1"
    )


def classify_fields(spark: SparkSession, folder: str, target: str = SPLIT.target, num_trees: int = 50) -> DataFrame:
    """The majority crop of every field of the target, over all its pixels with or without a label.

    The forest learns from the clean rows of all other domains, every crop.
    """
    train = other_domain_pool(clean_delivered(spark, folder), target)
    model = fit_forest(train.select("details_id", "label", "features"), ForestSettings(num_trees=num_trees, seed=SEED), id_col="details_id")
    pixels = target_rows(ingest_delivered(spark, folder, require_label=False).clean, target)
    fields = M.majority_by_group(model.predict(pixels.select("field_id", "label", "features")), "field_id")
    return fields.select("field_id", F.col("n_rows").alias("n_pixels"), "n_unlabelled", F.col("majority").alias("crop"), "agreement")


def field_holdout_gap(spark: SparkSession, folder: str, num_trees: int = 20) -> DataFrame:
    """How far accuracy drops per domain when whole fields are held out instead of single pixels.

    Pixels of one field look alike, so a model that trains on some of them is
    flattered by a test on the others.
    """
    rows = wanted_rows(clean_delivered(spark, folder))
    rows = rows.select("details_id", "field_id", domain_key("domain").alias("domain_key"), "label", "features")
    fit = lambda train: fit_forest(train, ForestSettings(num_trees=num_trees, seed=SEED), id_col="details_id")
    gap = holdout_gap(rows, fit, row_id="details_id", group="field_id", by="domain_key", seed=SEED)
    return gap.withColumnsRenamed({"n_groups": "n_fields", "row_accuracy": "pixel_accuracy", "group_accuracy": "field_accuracy"})
