"""Column names, declared schemas and fixed vocabularies of the crop tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Spectral bands and harmonic-regression terms of the feature columns. Feature
# columns are named <band>_<term>; table order is band-major in this order.
BANDS = ("xbl", "x2gr", "x3rd", "x6re", "x4ni", "x5sw", "gcvi")
TERMS = ("intercept", "cos_t1", "sin_t1", "cos_t2", "sin_t2")

FEATURE_COLUMNS: tuple[str, ...] = tuple(f"{b}_{t}" for b in BANDS for t in TERMS)
N_FEATURES = len(FEATURE_COLUMNS)

# Key columns of the raw sample table, in table order, before the features.
KEY_FIELDS = (
    ("details_id", T.LongType()),
    ("details_name", T.StringType()),
    ("value", T.LongType()),
    ("category", T.StringType()),
    ("cropland", T.StringType()),
    ("coi", T.StringType()),
    ("field_id", T.LongType()),
    ("ingested_at", T.TimestampType()),
)
KEY_COLUMNS = tuple(name for name, _ in KEY_FIELDS)

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in KEY_FIELDS]
    + [T.StructField(c, T.DoubleType(), True) for c in FEATURE_COLUMNS]
)

# Crops kept for the experiments, and their crop codes (Corn 1, Soybeans 5,
# Alfalfa 36).
WANTED_CROPS = ("Soybeans", "Corn", "Alfalfa")
WANTED_LABELS = (1, 5, 36)

# Columns the experiments never read.
UNUSED_COLUMNS = ("category", "cropland", "coi")

# Schema of a clean sample table: one current valid row per pixel.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("details_id", T.LongType(), True),
        T.StructField("field_id", T.LongType(), True),
        T.StructField("domain", T.StringType(), True),
        T.StructField("label", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("features", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

# Column roles of the standardized (role-file) layout.
FEATURE, PIXEL, FIELD, CLASS, OMIT = "FEATURE", "PIXEL", "FIELD", "CLASS", "OMIT"
ROLES = (FEATURE, PIXEL, FIELD, CLASS, OMIT)


class SchemaMismatchError(ValueError):
    """A table does not carry the declared columns and types."""


class ColumnMapError(ValueError):
    """Column roles do not name exactly one FIELD and one CLASS column."""


class NotCSVError(ValueError):
    """A file chosen for a role is not a CSV file."""


class SplitCapacityError(ValueError):
    """A target domain holds too few rows for the requested split sizes."""
