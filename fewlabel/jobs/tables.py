"""Loading the input tables of a job folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fewlabel.operators.cleaning import Ingested, classify_state, require, sample_state, split_classified
from fewlabel.operators.domains import wanted_rows
from fewlabel.sources.samples import read_raw_samples


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_samples(spark, f"{folder.rstrip('/')}/crop_samples.parquet")


def delivered_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of both deliveries: the sample table and the further rows of the target domain."""
    more = read_raw_samples(spark, f"{folder.rstrip('/')}/target_samples.parquet")
    return raw_samples(spark, folder).unionByName(more)


def _classified(raw: DataFrame) -> DataFrame:
    """Every pixel's current row with its reason for rejection, if no label or domain is needed.

    Jobs read these rows many times (per step of a loop, per side of a split)
    and with different needs, so they are persisted (memory, spilling to disk).
    Spark's cache manager recognises the same plan, so jobs of one session share
    them; lost blocks are recomputed from the source.
    """
    pixels = classify_state(sample_state(raw), require_domain=False, require_label=False)
    return pixels.persist(StorageLevel.MEMORY_AND_DISK)


def ingest_delivered(spark: SparkSession, folder: str, require_domain: bool = True, require_label: bool = True) -> Ingested:
    """Clean and rejected pixels of both deliveries."""
    pixels = _classified(delivered_samples(spark, folder))
    return split_classified(require(pixels, domain=require_domain, label=require_label))


def clean_delivered(spark: SparkSession, folder: str, require_domain: bool = True) -> DataFrame:
    """Clean current rows of both deliveries (one per pixel)."""
    return ingest_delivered(spark, folder, require_domain).clean


def clean(spark: SparkSession, folder: str, require_domain: bool = True) -> DataFrame:
    """Clean current rows of the sample table (one per pixel)."""
    return split_classified(require(_classified(raw_samples(spark, folder)), domain=require_domain)).clean


def clean_wanted(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the wanted crops."""
    return wanted_rows(clean(spark, folder))
