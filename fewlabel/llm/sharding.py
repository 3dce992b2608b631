"""Global shuffle of a table of records into numbered shards of equal row counts.

The shuffle takes two passes, as one of a table larger than memory must. The
first scatters records uniformly into buckets by a seeded hash, with as many
buckets as keep each within a task's memory. The second shuffles every bucket
by Fisher-Yates and writes it. The buckets in a row are one random order of all
records, which is cut into shards of equal length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fewlabel.session import work_path

#: Bytes of records that one task shuffles at a time.
BUCKET_BYTES = 32 << 20


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of a record's text and eight for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shuffle_into_shards(
    records: DataFrame, shards: int, size: Column, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every record as ``row``, with its ``shard`` (from 0) and ``slot`` (its place there, from 0).

    Row counts of shards differ by one at most. The result is written to a new
    folder with one subfolder a shard, and read back. The same records, seed and
    sizes give the same order on any cluster. ``size`` is a record's weight in
    bytes. Columns may have any name and hold nulls, but maps cannot be hashed.
    An empty table gives an empty result. Rows that are equal in every column
    count as separate records; they share a bucket, so a table of which a large
    part repeats one full row should be made distinct before.
    """
    columns = [F.col(f"`{c}`") for c in records.columns]
    total = records.agg(F.count("*").alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    rows, buckets = total["n"], max(1, math.ceil(total["bytes"] / bucket_bytes))
    drawn = records.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), *columns).alias("draw"))
    scattered = drawn.withColumn("bucket", F.pmod("draw", F.lit(buckets)))

    # One row per bucket: where it starts in the order of all records.
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))

    def shuffled(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        # Sorted first, so that the order does not depend on how records arrived.
        order = np.argsort(bucket["draw"].to_numpy(), kind="stable")
        np.random.default_rng([seed, key[0].as_py()]).shuffle(order)
        place = bucket["start"][0].as_py() + np.arange(len(order))
        shard = place * shards // rows
        slot = place + (-shard * rows) // shards  # less the rows of earlier shards, rounded up
        return pa.table({"row": bucket["row"].take(pa.array(order)), "slot": slot, "shard": shard.astype("int32")})

    schema = T.StructType([drawn.schema["row"], T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    placed = scattered.join(starts, "bucket").groupBy("bucket").applyInArrow(shuffled, schema)
    path = work_path(records.sparkSession, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(schema).parquet(path)
