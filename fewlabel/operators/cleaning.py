"""Validation, deduplication and merging of raw sample rows.

A pixel (``details_id``) may arrive several times. Its current value is the
set of rows with the greatest ``ingested_at``; if those rows differ in any
column the pixel is in conflict. The per-pixel state kept here is a
semilattice: the newest arrival time together with the lowest and highest
newest row. Merging two states is a plain ``max`` / ``min`` aggregation, so
the result does not depend on row order, on partitioning, on how input is
cut into batches, or on a batch being applied twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fewlabel.schema import FEATURE_COLUMNS, WANTED_CROPS

REASONS = ("conflict", "no_label", "no_domain", "incomplete")


# White space as in Java and SQL regular expressions (the class \s): space,
# tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def trimmed(col: Column | str) -> Column:
    """The string with leading and trailing white space removed (a plain
    character trim, cheaper per row than a regular expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def domain_key(col: Column | str) -> Column:
    """Partition key of a domain: trimmed, lower-cased, '_' for spaces."""
    return F.translate(F.lower(trimmed(col)), " ", "_")


def same_domain(col: Column | str, name: str) -> Column:
    """Trimmed domain equals ``name``, ignoring case; null never matches."""
    return F.lower(trimmed(col)) == F.lit(name.strip().lower())


def is_wanted(category: Column | str, wanted=WANTED_CROPS) -> Column:
    """Category, trimmed and compared ignoring case, is one of ``wanted``."""
    return F.lower(trimmed(category)).isin([w.strip().lower() for w in wanted])


def any_missing(columns, struct: str | None = None) -> Column:
    """True if any of the double columns is null or NaN (infinity is kept).

    Written as one array predicate rather than many ORs, which keeps
    Catalyst's constraint inference cheap.
    """
    refs = [F.col(f"{struct}.{c}" if struct else c) for c in columns]
    return F.exists(F.array(*refs), lambda x: x.isNull() | F.isnan(x))


def sample_state(raw: DataFrame) -> DataFrame:
    """Per pixel: the highest and lowest row among its newest arrivals.

    Output: ``details_id, hi struct<ts, row>, lo struct<neg_ts, row>``. The
    aggregation combines map-side, so a pixel sent many times costs no more
    than one row per map task in the shuffle.
    """
    rest = [c for c in raw.columns if c not in ("details_id", "ingested_at")]
    micros = F.unix_micros(F.col("ingested_at"))
    row = F.struct(*[F.col(c) for c in rest])
    return raw.groupBy("details_id").agg(
        F.max(F.struct(micros.alias("ts"), row.alias("row"))).alias("hi"),
        F.min(F.struct((-micros).alias("neg_ts"), row.alias("row"))).alias("lo"),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine pixel states; associative, commutative and idempotent."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("details_id").agg(
        F.max("hi").alias("hi"), F.min("lo").alias("lo")
    )


def classify_state(state: DataFrame, feature_columns=FEATURE_COLUMNS, require_domain: bool = True,
                   require_label: bool = True) -> DataFrame:
    """Attach the rejection reason (null when accepted) to each pixel state.

    Reasons, first match wins: 'conflict' (newest rows differ), 'no_label'
    (skipped when ``require_label`` is false),
    'no_domain' (null or blank after trimming; skipped when
    ``require_domain`` is false), 'incomplete' (a null or NaN feature).
    Output columns: ``details_id, field_id, domain, label,
    category, features, ingested_at, reason``.
    """
    conflict = ~F.col("hi.row").eqNullSafe(F.col("lo.row"))
    reason = F.when(conflict, "conflict").when(any_missing(feature_columns, "hi.row"), "incomplete")
    pixels = state.select(
        "details_id",
        F.col("hi.row.field_id").alias("field_id"),
        trimmed(F.col("hi.row.details_name")).alias("domain"),
        F.col("hi.row.value").alias("label"),
        F.col("hi.row.category").alias("category"),
        F.array(*[F.col(f"hi.row.{c}") for c in feature_columns]).alias("features"),
        F.timestamp_micros(F.col("hi.ts")).alias("ingested_at"),
        reason.alias("reason"),
    )
    return require(pixels, domain=require_domain, label=require_label)


def require(classified: DataFrame, *, domain: bool = True, label: bool = True) -> DataFrame:
    """Pixels classified without need of a domain or a label, with the reasons that hold if these are needed.

    So one classified table serves readers with different needs.
    """
    reason = F.when(F.col("reason") == "conflict", "conflict")
    if label:
        reason = reason.when(F.col("label").isNull(), "no_label")
    if domain:
        reason = reason.when(F.col("domain").isNull() | (F.col("domain") == ""), "no_domain")
    return classified.withColumn("reason", reason.otherwise(F.col("reason")))


CLEAN_COLUMNS = ("details_id", "field_id", "domain", "label", "category", "features", "ingested_at")


@dataclass(frozen=True)
class Ingested:
    """Accepted rows (one per pixel) and rejected pixels with their reason."""

    clean: DataFrame
    quarantine: DataFrame


def split_classified(classified: DataFrame) -> Ingested:
    clean = classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "details_id", "reason", "domain", "ingested_at"
    )
    return Ingested(clean, quarantine)


def ingest(raw: DataFrame, require_domain: bool = True, require_label: bool = True) -> Ingested:
    """Validate raw rows: one clean current row per pixel, plus a quarantine."""
    state = sample_state(raw)
    return split_classified(classify_state(state, require_domain=require_domain, require_label=require_label))


def clean_rows(raw: DataFrame, require_domain: bool = True) -> DataFrame:
    """Only the accepted current rows of :func:`ingest`."""
    return ingest(raw, require_domain).clean


def upsert(existing: DataFrame, batch_raw: DataFrame) -> Ingested:
    """Merge newly arrived raw rows into a clean table, newest arrival winning.

    Per pixel, the batch's newest rows are validated on their own. An
    accepted batch row replaces the existing row only when it is strictly
    newer (or the pixel is new); a rejected batch row removes nothing. So
    applying the same batch twice changes nothing.
    """
    batch = ingest(batch_raw)
    e = existing.select(*CLEAN_COLUMNS).alias("e")
    b = batch.clean.alias("b")
    joined = e.join(b, F.col("e.details_id") == F.col("b.details_id"), "full_outer")
    take_b = F.col("b.details_id").isNotNull() & (
        F.col("e.details_id").isNull() | (F.col("b.ingested_at") > F.col("e.ingested_at"))
    )
    merged = joined.select(
        *[F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in CLEAN_COLUMNS]
    )
    return Ingested(merged, batch.quarantine)
