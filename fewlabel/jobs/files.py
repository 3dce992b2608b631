"""Jobs over experiment role files: discovery, parsing and standardizing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.jobs.tables import raw_samples, table
from fewlabel.schema import CLASS, FEATURE, FIELD, OMIT
from fewlabel.session import work_path
from fewlabel.sources import role_files as R
from fewlabel.sources.file_audit import audit_files

log = logging.getLogger(__name__)

DISCOVER_PATTERNS = ("kansas", "feature10", "iter1")
REPORTED = 20  # entries that the log names; the written report has all

STUDY = {"target": "Kansas", "iteration": 1, "num_features": 10}
NAMED_FILES = {
    "training": ["usa_Kansas_sparse_feature10_iter10_unit.csv"],
    "pooled": ["usa_Kansas_train_feature10_iter1_unit.csv", "usa_Kansas_train_feature10_iter10_unit.csv"],
}


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files that match every pattern; other matching entries are written to a report of their own."""
    found = R.discover_files(table(spark, folder, "role_files"), DISCOVER_PATTERNS)
    report = work_path(spark, "not_csv")
    found.not_csv.write.parquet(report)
    entries = [r["file_name"] for r in spark.read.parquet(report).orderBy("file_id").limit(REPORTED).collect()]
    if entries:
        log.warning("not CSV files, listed in %s: %s", report, entries)
    return found.files


def _role_tables(spark: SparkSession, folder: str, named=None) -> DataFrame:
    return R.load_role_files(
        table(spark, folder, "study_files"),
        table(spark, folder, "study_lines"),
        table(spark, folder, "column_roles"),
        **STUDY,
        named=named,
    ).rows


def load_role_files(spark: SparkSession, folder: str) -> DataFrame:
    """Training, testing, population and pooled rows of the Kansas study, from discovered files."""
    return _role_tables(spark, folder)


def load_named_role_files(spark: SparkSession, folder: str) -> DataFrame:
    """The same study with training and pooled rows from files that the user names."""
    return _role_tables(spark, folder, NAMED_FILES)


def audit_experiment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each experiment in the file folders has all its files, and keeps its test pixels out of training."""
    studies = (("role_files", "csv_lines"), ("study_files", "study_lines"))
    return audit_files(*((table(spark, folder, files), table(spark, folder, lines)) for files, lines in studies))


def csv_entries(listing: DataFrame) -> DataFrame:
    return listing.where(R.is_csv(F.col("file_name")))


def union_files(spark: SparkSession, folder: str) -> DataFrame:
    files = csv_entries(table(spark, folder, "role_files"))
    return R.union_files(files, table(spark, folder, "csv_lines"))


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    roles = R.roles_from_table(table(spark, folder, "column_roles"))
    return R.standardize(raw_samples(spark, folder), roles)


def derive_pixel_id(spark: SparkSession, folder: str) -> DataFrame:
    std = standardize_columns(spark, folder)
    return R.derive_pixel_id(std).select("FieldID", "PixelID", "Class")


def rename_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the Kansas study files with features renamed by the training
    file's header order (looked up by name in every file)."""
    roles = R.roles_from_table(table(spark, folder, "column_roles"))
    listing = table(spark, folder, "study_files").where(R.names_domain(F.col("file_name"), STUDY["target"]))
    files = R.find_role_files(listing, **STUDY)
    lines = table(spark, folder, "study_lines").join(files.select("file_id"), "file_id", "left_semi")
    parsed = R.with_headers(R.parse_lines(lines))
    names = R.feature_mapping(R.training_header(parsed, files), roles)
    return parsed.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        *[R.value_of(src).try_cast("double").alias(dst) for src, dst in names.items()],
    )


def sin_cos_rule(name: str):
    """Naming rule: sin/cos columns are features, details_id the field, value the class."""
    if "sin" in name or "cos" in name:
        return FEATURE
    if name == "details_id":
        return FIELD
    if name == "value":
        return CLASS
    return OMIT


def custom_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return R.standardize_with_features(raw_samples(spark, folder), sin_cos_rule)
