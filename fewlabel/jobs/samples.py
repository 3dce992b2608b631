"""Jobs over the raw and clean sample tables: ingestion, audits, columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.jobs.tables import clean, raw_samples, table
from fewlabel.operators import cleaning as C
from fewlabel.operators import features as FT
from fewlabel.operators.domains import domain_class_counts as _domain_class_counts
from fewlabel.operators.domains import other_domain_pool as _other_pool
from fewlabel.operators.domains import wanted_rows
from fewlabel.operators.pools import remove_acquired as _remove
from fewlabel.operators.pools import select_by_ids as _select
from fewlabel.schema import FEATURE_COLUMNS, N_FEATURES, SchemaMismatchError, UNUSED_COLUMNS
from fewlabel.session import work_path
from fewlabel.sources.samples import read_samples as _read_samples
from fewlabel.streaming.ingest import StreamPaths, ingest_stream

LATE_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def ingest_crop_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all raw samples, write the clean table and the quarantine,
    and return the clean table read back (one current row per pixel)."""
    out = work_path(spark, "ingest")
    classified = C.classify_state(C.sample_state(raw_samples(spark, folder)))
    # One pass writes both outcomes; the status partition separates them.
    classified.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")).write.mode(
        "overwrite"
    ).partitionBy("status").parquet(out)
    return spark.read.parquet(f"{out}/status=clean").select(*C.CLEAN_COLUMNS)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return C.ingest(raw_samples(spark, folder)).quarantine


def upsert_late_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table from rows before the cut-off, then merge the later rows.

    The merged table and the rejected rows of the batch are written; the table is read back.
    """
    raw = raw_samples(spark, folder)
    cutoff = F.lit(LATE_CUTOFF).cast("timestamp")
    base = work_path(spark, "upsert")
    C.clean_rows(raw.where(F.col("ingested_at") < cutoff)).write.parquet(f"{base}/before")
    existing = spark.read.parquet(f"{base}/before")
    merged = C.upsert(existing, raw.where(F.col("ingested_at") >= cutoff))
    merged.quarantine.write.parquet(f"{base}/quarantine")
    merged.clean.write.parquet(f"{base}/merged")
    return spark.read.parquet(f"{base}/merged")


def stream_ingest_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sample table through the state merge and return the clean rows."""
    base = work_path(spark, "stream")
    paths = StreamPaths(state=f"{base}/state", checkpoint=f"{base}/checkpoint")
    return ingest_stream(spark, f"{folder.rstrip('/')}/crop_samples.parquet", paths).clean


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _read_samples(spark, f"{folder.rstrip('/')}/crop_samples.parquet")


def filter_classes(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_samples(spark, folder)
    return raw.where(C.is_wanted("category")).select("details_id", "category", "value")


def drop_named_columns(df: DataFrame, names) -> DataFrame:
    """Drop columns, failing when one is absent (Spark would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaMismatchError(f"cannot drop absent columns {missing}")
    return df.drop(*names)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    return drop_named_columns(raw_samples(spark, folder), UNUSED_COLUMNS)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_samples(spark, folder)
    return raw.where(~C.any_missing(FEATURE_COLUMNS)).select("details_id", "ingested_at")


def cast_features(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_samples(spark, folder)
    return raw.select("details_id", "ingested_at", F.array(*[F.col(c).cast("float") for c in FEATURE_COLUMNS]).alias("features"))


def feature_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return FT.feature_completeness(raw_samples(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected pixels per reason and domain, with the share of the domain's ids."""
    raw = raw_samples(spark, folder)
    q = C.ingest(raw).quarantine
    per = q.groupBy("reason", "domain").agg(F.count("*").alias("n_ids"))
    ids = raw.groupBy(C.trimmed("details_name").alias("domain")).agg(F.countDistinct("details_id").alias("_ids"))
    j = per.join(ids, per["domain"].eqNullSafe(ids["domain"]), "left")
    return j.select("reason", per["domain"], "n_ids", (F.col("n_ids") / F.col("_ids")).alias("share"))


def domain_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _domain_class_counts(clean(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return FT.approx_quantiles(clean(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    c = clean(spark, folder)
    return c.select(F.col("details_id").alias("id"), "domain", "label", "features")


PROJECTED_POSITIONS = (34, 0, 5, 5, 40, 12)


def project_features(spark: SparkSession, folder: str) -> DataFrame:
    c = clean(spark, folder)
    return c.select(F.col("details_id").alias("id"), FT.project("features", PROJECTED_POSITIONS).alias("features"))


def select_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    ids = table(spark, folder, "test_predictions").select(F.col("sample_id").alias("details_id"))
    return _select(clean(spark, folder), ids).select("details_id", "domain", "label")


def remove_acquired(spark: SparkSession, folder: str) -> DataFrame:
    pool = _other_pool(wanted_rows(clean(spark, folder, require_domain=False)), "Nebraska")
    acquired = table(spark, folder, "test_predictions").select(F.col("sample_id").alias("details_id"))
    return _remove(pool, acquired).select("details_id")


def select_k_best(spark: SparkSession, folder: str, k: int = 10, target: str = "Kansas") -> DataFrame:
    rows = wanted_rows(clean(spark, folder)).where(C.same_domain("domain", target))
    return FT.select_k_best(rows, k, N_FEATURES)
