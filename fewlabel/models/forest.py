"""Random-forest classifiers over ``features array<double>`` with any labels.

MLlib takes the class count as the largest label + 1, so crop codes such as
1, 5 and 36 are first indexed densely in sorted order at every fit (new
classes can arrive as a training set grows) and mapped back on prediction.
The label list is part of the fitted model and is saved with it.

Fits are deterministic for a seed: training rows are hash-partitioned by id
into a number of partitions that follows from their count, and sorted by id,
since a seeded forest depends on the partitioning of its input.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.session import checkpoint_root

PARTITION_ROWS = 50_000  # rows per partition of small sets that loops read
FIT_ROWS = 10_000  # training rows per fitting task, up to FIT_TASKS tasks
FIT_TASKS = 24  # every task sends counts for every node of a pass, so more tasks would send more for the same rows
MAX_DEPTH = 30  # MLlib's cap; deeper settings (50 or unlimited) map here
LARGEST = 1e300  # stands for infinity in training, as MLlib fits finite values only and trees just compare


class LeanModel(RandomForestClassificationModel):
    """A fitted forest whose trees get Python objects only when they are asked for.

    Listing the parameters of a model reads all its attributes but properties. The
    base class keeps its trees in an attribute, so every fit and every use would
    make one object with some twenty parameters per tree, which takes longer than
    growing the trees of a small training set.
    """

    @property
    def trees(self):
        return [DecisionTreeClassificationModel(tree) for tree in self._call_java("trees")]


class LeanClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> LeanModel:
        return LeanModel(java_model)


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 100
    max_depth: int = MAX_DEPTH
    min_instances: int = 1
    subset: str = "sqrt"
    seed: int = 42

    def estimator(self, partitions: int = 1) -> LeanClassifier:
        """The forest to fit on rows in so many partitions.

        Over many rows it notes the node that each row has reached in each tree,
        in place of finding it from the root in every pass, and grows more nodes
        in a pass. Neither changes the kind of trees.
        """
        large = {"cacheNodeIds": True, "checkpointInterval": 50, "maxMemoryInMB": 512} if partitions > 1 else {}
        return LeanClassifier(
            **large,
            featuresCol="_vec",
            labelCol="_y",
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_instances,
            featureSubsetStrategy=self.subset,
            seed=self.seed,
        )


@dataclass
class Forest:
    """A fitted forest and the sorted training labels its classes stand for."""

    model: RandomForestClassificationModel
    labels: list
    settings: ForestSettings = field(default_factory=ForestSettings)
    label_type: str = "bigint"

    def _prepare(self, df: DataFrame, features: str) -> DataFrame:
        return df.withColumn("_vec", array_to_vector(F.col(features)))

    def predict_proba(self, df: DataFrame, features: str = "features", out: str = "probs") -> DataFrame:
        """Adds ``probs``: one probability per training label, sorted order."""
        res = self.model.transform(self._prepare(df, features))
        return res.withColumn(out, vector_to_array(F.col("probability"))).drop(
            "_vec", "rawPrediction", "probability", "prediction"
        )

    def predict(self, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
        """Adds the predicted label (one of the training labels)."""
        lab = F.array(*[F.lit(v).cast(self.label_type) for v in self.labels])
        res = self.model.transform(self._prepare(df, features))
        mapped = F.element_at(lab, F.col("prediction").cast("int") + 1)
        return res.withColumn("_pred", mapped).drop("_vec", "rawPrediction", "probability", "prediction").withColumnRenamed(
            "_pred", out
        )

    def save(self, path: str) -> None:
        """Write the model and its label order under ``path``."""
        self.model.write().overwrite().save(f"{path}/model")
        spark = SparkSession.getActiveSession()
        meta = {"labels": self.labels, "settings": self.settings.__dict__, "label_type": self.label_type}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/labels"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        model = RandomForestClassificationModel.load(f"{path}/model")
        meta = json.loads(spark.read.text(f"{path}/labels").first()[0])
        return cls(model, meta["labels"], ForestSettings(**meta["settings"]), meta["label_type"])


def predict_with_all(models: Mapping[str, "Forest | int"], df: DataFrame, features: str = "features") -> DataFrame:
    """One row per row of ``df`` and model, with its ``source`` (the model's name) and ``prediction``.

    All models score a row in one pass. A bare label stands for a model that
    always predicts it.
    """
    scored = df.withColumn("_vec", array_to_vector(F.col(features)))
    each = []
    for i, (name, forest) in enumerate(models.items()):
        if isinstance(forest, Forest):
            # Only the class is needed, so probabilities are not written out.
            model = forest.model.copy().setRawPredictionCol("").setProbabilityCol("").setPredictionCol(f"_p{i}")
            scored = model.transform(scored)
            labels = F.array(*[F.lit(v).cast(forest.label_type) for v in forest.labels])
            prediction = F.element_at(labels, F.col(f"_p{i}").cast("int") + 1)
        else:
            prediction = F.lit(forest)
        each.append(F.struct(F.lit(name).alias("source"), prediction.cast("long").alias("prediction")))
    kept = [c for c in df.columns if c != features]
    return scored.select(*kept, F.explode(F.array(*each)).alias("_m")).select(*kept, "_m.source", "_m.prediction")


def training_vector(features: str) -> Column:
    """The features as a vector to fit on; an infinite one counts as the largest."""
    finite = lambda x: F.when(x == float("inf"), LARGEST).when(x == -float("inf"), -LARGEST).otherwise(x)
    return array_to_vector(F.transform(features, finite))


def training_labels(df: DataFrame, label: str = "label") -> tuple[list, int]:
    """Distinct labels of a training set, sorted (a short list: the classes), and the
    number of partitions to fit its rows in."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    return sorted(counts), min(FIT_TASKS, max(1, math.ceil(sum(counts.values()) / FIT_ROWS)))


def class_index(labels: list, label: str) -> Column:
    """Place of the label among ``labels``, as ``_y``. It carries the number of classes, so that
    a fit need not read all rows to find it."""
    place = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label)) - 1
    return place.cast("double").alias("_y", metadata={"ml_attr": {"type": "nominal", "num_vals": len(labels)}})


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` persisted in as few partitions as their number needs, for loops that read them
    again and again: a small set in hundreds of partitions costs hundreds of tasks each time.

    The checkpoint cuts the plan that the rows derive from, which Spark would
    analyse anew for every model.
    """
    checkpoint_root(rows.sparkSession)
    derived = rows.persist()
    kept = derived.repartition(max(1, math.ceil(derived.count() / PARTITION_ROWS))).checkpoint().persist()
    derived.unpersist()
    return kept


def indexed(df: DataFrame, labels: list, partitions: int, label: str = "label", features: str = "features", id_col: str | None = None) -> DataFrame:
    out = df.where(F.col(label).isNotNull()).select(
        *([id_col] if id_col else []),
        training_vector(features).alias("_vec"),
        class_index(labels, label),
        *[c for c in df.columns if c in ("_fold",)],
    )
    if id_col:
        out = out.repartition(partitions, id_col).sortWithinPartitions(id_col)
    return out


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings(), *, label: str = "label",
               features: str = "features", id_col: str | None = "id") -> Forest:
    """Fit a forest on ``train`` (``features``, ``label`` and an id column)."""
    id_col = id_col if id_col in train.columns else None
    # Fitting reads its rows many times, and what they derive from only once.
    kept = train.select(*dict.fromkeys([*([id_col] if id_col else []), label, features])).persist()
    try:
        labels, partitions = training_labels(kept, label)
        if not labels:
            raise ValueError("cannot fit a classifier on an empty training set")
        data = indexed(kept, labels, partitions, label, features, id_col)
        return Forest(settings.estimator(partitions).fit(data), labels, settings, train.schema[label].dataType.simpleString())
    finally:
        kept.unpersist()


# ----------------------------------------------------------------- tuning
GRID_TREES = (100, 250, 500)
SMALL_TREES = (10, 20, 50)
GRID_DEPTH = (50, None)
GRID_MAX_FEATURES = ("auto", "sqrt")
GRID_LEAF = (1, 2, 4)
GRID_SPLIT = (2, 5, 10)


def grid(trees=GRID_TREES):
    """The 108-point search space, in a fixed order."""
    return [
        (t, d, f, leaf, split)
        for t in trees
        for d in GRID_DEPTH
        for f in GRID_MAX_FEATURES
        for leaf in GRID_LEAF
        for split in GRID_SPLIT
    ]


def draw_candidates(n: int, seed: int, trees=GRID_TREES):
    """``n`` grid points drawn without replacement, by a seeded hash order."""
    import hashlib

    pts = grid(trees)
    key = lambda i: hashlib.md5(f"{seed}:candidate:{i}".encode()).hexdigest()
    order = sorted(range(len(pts)), key=key)
    return [pts[i] for i in order[: min(n, len(pts))]]


def to_settings(point, seed: int) -> ForestSettings:
    """MLlib settings of a grid point. MLlib has no minimum split size, so a
    node must keep ``ceil(split / 2)`` rows per child, which is at least as
    strict; depth is capped at MLlib's maximum."""
    trees, depth, _features, leaf, split = point
    return ForestSettings(
        num_trees=trees,
        max_depth=MAX_DEPTH if depth is None or depth > MAX_DEPTH else depth,
        min_instances=max(leaf, math.ceil(split / 2)),
        seed=seed,
    )


def stratified_folds(rows: DataFrame, k: int, seed: int, label: str = "label", id_col: str = "id") -> DataFrame:
    """Adds ``_fold``: rows of each label dealt round-robin in a seeded order.

    Training sets are small (seed plus budget), so the window per label is cheap.
    """
    from pyspark.sql import Window

    from fewlabel.functions.random import seeded_key

    w = Window.partitionBy(label).orderBy(seeded_key(seed, 0, "fold", F.col(id_col)), F.col(id_col))
    return rows.withColumn("_fold", ((F.row_number().over(w) - 1) % k).cast("int"))


@dataclass
class Search:
    """Result of a random search: one score per distinct candidate."""

    results: list  # (point, settings, cv_accuracy)
    best: ForestSettings
    forest: Forest | None


def tune(train: DataFrame, *, n_candidates: int = 30, folds: int = 5, seed: int = 42, trees=GRID_TREES,
         label: str = "label", features: str = "features", id_col: str = "id", parallelism: int = 8,
         refit: bool = True) -> Search:
    """Cross-validated random search; the winner is refitted on all rows.

    Candidates that map to the same MLlib settings are evaluated once. Each
    (settings, fold) fit is an independent Spark job; up to ``parallelism``
    run at once from a thread pool, as MLlib's own cross-validator does.
    """
    from concurrent.futures import ThreadPoolExecutor

    points = draw_candidates(n_candidates, seed, trees)
    distinct = {}
    for p in points:
        distinct.setdefault(to_settings(p, seed), []).append(p)
    train = gathered(train)
    labels, partitions = training_labels(train, label)
    data = stratified_folds(train, folds, seed, label, id_col)
    data = data.select(
        id_col,
        training_vector(features).alias("_vec"),
        class_index(labels, label),
        "_fold",
    ).repartition(partitions, id_col).sortWithinPartitions(id_col).persist()
    data.count()

    def run(job):
        s, f = job
        tr = data.where(F.col("_fold") != f)
        va = data.where(F.col("_fold") == f)
        model = s.estimator().fit(tr)
        acc = model.transform(va).agg(F.avg((F.col("prediction") == F.col("_y")).cast("double"))).first()[0]
        return s, f, acc

    jobs = [(s, f) for s in distinct for f in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as ex:
        done = list(ex.map(run, jobs))
    data.unpersist()
    score = {}
    for s, _f, acc in done:
        score.setdefault(s, []).append(acc if acc is not None else 0.0)
    mean = {s: sum(v) / len(v) for s, v in score.items()}
    order = sorted(mean, key=lambda s: (-mean[s], s.num_trees, s.min_instances))
    best = order[0]
    results = [(p, s, mean[s]) for s, ps in distinct.items() for p in ps]
    forest = fit_forest(train, best, label=label, features=features, id_col=id_col) if refit else None
    train.unpersist()
    return Search(results, best, forest)
