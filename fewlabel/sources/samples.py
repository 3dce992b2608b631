"""Reading the raw sample table with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fewlabel.schema import FEATURE_COLUMNS, RAW_SCHEMA, SchemaMismatchError


def check_schema(actual: T.StructType, declared: T.StructType = RAW_SCHEMA) -> None:
    """Raise unless ``actual`` has exactly the declared names and types, in order."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        wrong = [
            f"{n}: {dict(got)[n].simpleString()} != {t.simpleString()}"
            for n, t in want
            if n in dict(got) and dict(got)[n] != t
        ]
        raise SchemaMismatchError(
            f"sample table does not match the declared schema; missing={missing} "
            f"extra={extra} wrong_types={wrong}"
        )


def read_raw_samples(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw samples with the declared schema, never inferring types.

    Parquet files carry their own schema; it is compared with the declared one
    first (a footer read, no data scan), because a columnar read with a
    supplied schema would silently turn a missing column into nulls. CSV files
    are read with the declared schema and a header; a malformed line fails the
    read instead of being guessed at.
    """
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema)
        return spark.read.schema(RAW_SCHEMA).parquet(path)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        if list(header) != RAW_SCHEMA.names:
            raise SchemaMismatchError(f"CSV header {header} != {RAW_SCHEMA.names}")
        return (
            spark.read.schema(RAW_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("nullValue", "NA")
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def features_array(columns=FEATURE_COLUMNS) -> F.Column:
    """The feature columns gathered into one array<double>, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def read_samples(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw rows as stored, with the 35 features gathered into one array.

    One output row per input row; nothing is cast, dropped or deduplicated.
    """
    raw = read_raw_samples(spark, path, fmt)
    return raw.select(
        "details_id",
        "details_name",
        "value",
        "category",
        "field_id",
        "ingested_at",
        features_array().alias("features"),
    )
