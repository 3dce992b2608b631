"""Continuous ingestion: one current valid row per pixel, whatever the chunking.

Each micro-batch is reduced to per-pixel states (newest arrival time, lowest
and highest newest row; see :mod:`fewlabel.operators.cleaning`) and appended
to a state table partitioned by a hash bucket of the pixel id, so a batch
costs its own size, not the size of the table. Reading the table merges the
appended states with the same max/min aggregation (partial, map-side), and
every ``compact_every`` batches the table is rewritten as one merged state
per pixel. The merge is associative, commutative and idempotent: late rows
with an older arrival time never win, and a batch replayed after a restart
from the streaming checkpoint changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.operators.cleaning import Ingested, classify_state, merge_states, sample_state, split_classified
from fewlabel.schema import RAW_SCHEMA
from fewlabel.session import checkpoint_root
from fewlabel.sources.sinks import write_partitioned

BUCKETS = 64
# Batches between rewrites of the state table into one state per pixel.
COMPACT_EVERY = 16


def bucket_of(id_col: str = "details_id", buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int")


def _fs_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def append_state(batch: DataFrame, state_path: str, buckets: int = BUCKETS) -> None:
    """Append the per-pixel states of raw rows to the state table."""
    incoming = sample_state(batch).withColumn("bucket", bucket_of(buckets=buckets))
    incoming.write.mode("append").partitionBy("bucket").parquet(state_path)


def compact_state(spark: SparkSession, state_path: str, buckets: int = BUCKETS) -> None:
    """Rewrite the state table as one merged state per pixel."""
    if not _table_exists(spark, state_path):
        return
    merged = merge_states(spark.read.parquet(state_path).drop("bucket")).withColumn(
        "bucket", bucket_of(buckets=buckets)
    )
    # Cut lineage from the files about to be replaced before overwriting them.
    merged = merged.checkpoint(eager=True)
    write_partitioned(merged, state_path, ["bucket"])


def merge_into_state(
    spark: SparkSession,
    batch: DataFrame,
    state_path: str,
    buckets: int = BUCKETS,
    batch_id: int = 0,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Merge raw rows into the state table at ``state_path``: append their
    states, and compact after every ``compact_every``-th batch."""
    append_state(batch, state_path, buckets)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_state(spark, state_path, buckets)


@dataclass(frozen=True)
class StreamPaths:
    state: str
    checkpoint: str


def ingest_stream(
    spark: SparkSession,
    source_path: str,
    paths: StreamPaths,
    *,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
    compact_every: int = COMPACT_EVERY,
) -> Ingested:
    """Process every file available under ``source_path`` and return the
    clean rows and quarantine of the resulting state.

    The query runs with an available-now trigger and a checkpoint, so calling
    this again after new files arrive, or after a failure, continues where
    the last committed batch ended.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source_path):
        # A file stream watches a folder: watch the file's folder, this name only.
        folder, name = source_path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source_path)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: merge_into_state(spark, df, paths.state, buckets, batch_id, compact_every)
        )
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_state(spark, paths.state)


def current_state(spark: SparkSession, state_path: str) -> Ingested:
    if not _table_exists(spark, state_path):
        empty = spark.createDataFrame([], RAW_SCHEMA)
        return split_classified(classify_state(sample_state(empty)))
    return split_classified(classify_state(merge_states(spark.read.parquet(state_path).drop("bucket"))))
