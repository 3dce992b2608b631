"""Experiment role files: discovery, CSV parsing by header name, standardizing.

An experiment keeps its tables as CSV files whose names carry the domain,
the role, the feature count and the iteration, e.g.
``usa_North_Dakota_test_feature10_iter3_unit.csv``. Here the folder listing
and the file lines arrive as tables (``role_files`` and ``csv_lines``), so
discovery is a filter on names and parsing is a distributed CSV parse of
the line text, with values aligned to columns by each file's own header.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fewlabel.schema import CLASS, FEATURE, FIELD, OMIT, PIXEL, ColumnMapError, NotCSVError

# One field of a CSV line and the comma after it; quoted fields may hold commas and doubled quotes.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
MISSING_TOKENS = ("", "NA")


def exact_number(pattern: str) -> str:
    """Make a trailing number match only itself: 'iter1' must not match 'iter10'."""
    return pattern + r"(?!\d)" if re.search(r"\d$", pattern) else pattern


def visible(name: Column) -> Column:
    """Listing entries other than hidden files and markers ('.x', '_SUCCESS')."""
    return ~(name.startswith("_") | name.startswith("."))


def is_csv(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def matches_all(name: Column, patterns) -> Column:
    cond = F.lit(True)
    for p in patterns:
        cond = cond & name.rlike("(?i)" + exact_number(p))
    return cond


@dataclass(frozen=True)
class Discovered:
    files: DataFrame  # file_id, folder, file_name
    not_csv: DataFrame  # entries that match every pattern but are not CSV


def discover_files(listing: DataFrame, patterns) -> Discovered:
    """Entries whose name contains a match of every pattern, ignoring case."""
    name = F.col("file_name")
    hit = listing.where(visible(name) & matches_all(name, patterns)).select("file_id", "folder", "file_name")
    return Discovered(hit.where(is_csv(name)), hit.where(~is_csv(name)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split CSV line text into an array of all its fields, honouring double quotes.

    'NA' and empty fields become null. Output: ``file_id, line_no, fields``.
    """
    raw = F.regexp_extract_all(F.concat("text", F.lit(",")), F.lit(FIELD_PATTERN), F.lit(1))

    def unquoted(v: Column) -> Column:
        inner = F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))
        return F.when(v.startswith('"') & v.endswith('"') & (F.length(v) > 1), inner).otherwise(v)

    fields = F.transform(F.transform(raw, unquoted), lambda v: F.when(~trimmed_in(v, MISSING_TOKENS), v))
    return lines.select("file_id", "line_no", fields.alias("fields"))


def trimmed_in(v: Column, tokens) -> Column:
    return v.isNull() | F.trim(v).isin(*tokens)


def with_headers(parsed: DataFrame) -> DataFrame:
    """Data lines of each file paired with that file's header names.

    The header table has one row per file; Spark broadcasts it at run time
    when it is small and otherwise co-partitions both sides by file_id.
    """
    headers = parsed.where(F.col("line_no") == 0).select(
        "file_id", F.transform("fields", lambda v: F.trim(v)).alias("header")
    )
    data = parsed.where(F.col("line_no") > 0)
    return data.join(headers, "file_id")


def value_of(name: str) -> Column:
    """The field under header ``name`` (null when the header lacks it)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


RAW_ROLE_COLUMNS = (
    ("details_id", "bigint"),
    ("value", "bigint"),
    ("category", "string"),
    ("details_name", "string"),
    ("x2gr_sin_t1", "double"),
    ("x3rd_sin_t1", "double"),
    ("x6re_cos_t1", "double"),
    ("x6re_cos_t2", "double"),
    ("x4ni_cos_t1", "double"),
    ("x4ni_cos_t2", "double"),
    ("x5sw_sin_t1", "double"),
    ("x5sw_cos_t2", "double"),
    ("gcvi_sin_t1", "double"),
    ("gcvi_cos_t2", "double"),
)


def union_files(files: DataFrame, lines: DataFrame, columns=RAW_ROLE_COLUMNS) -> DataFrame:
    """Stack files aligned by header name: one row per data line.

    A column absent from a file's header is null, and a field that does not
    parse as its type is null.
    """
    chosen = lines.join(files.select("file_id"), "file_id", "left_semi")
    aligned = with_headers(parse_lines(chosen))
    return aligned.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        *[value_of(n).try_cast(t).alias(n) for n, t in columns],
    )


def roles_from_table(column_roles: DataFrame) -> dict:
    """Column-name → role mapping from a role table (one row per known name)."""
    return {r["column_name"]: r["role"] for r in column_roles.collect()}


def role_of(mapping: Mapping | Callable, name: str):
    if callable(mapping):
        return mapping(name)
    return mapping.get(name)


def plan_columns(columns, mapping, feature_names: Mapping[str, str] | None = None):
    """The standardized select list for ``columns`` under a role mapping.

    OMIT columns are dropped; the FIELD column becomes FieldID, CLASS becomes
    Class, PIXEL becomes PixelID; FEATURE columns keep their names unless
    ``feature_names`` renames them; other columns pass through. Exactly one
    FIELD and one CLASS column are required, and at most one PIXEL column.
    """
    roles = {c: role_of(mapping, c) for c in columns}
    fields = [c for c, r in roles.items() if r == FIELD]
    classes = [c for c, r in roles.items() if r == CLASS]
    pixels = [c for c, r in roles.items() if r == PIXEL]
    if len(fields) != 1 or len(classes) != 1:
        raise ColumnMapError(f"need exactly one FIELD and one CLASS column, got {fields} and {classes}")
    if len(pixels) > 1:
        raise ColumnMapError(f"several PIXEL columns: {pixels}")
    out = []
    for c in columns:
        r = roles[c]
        if r == OMIT:
            continue
        if r == FIELD:
            out.append(F.col(c).alias("FieldID"))
        elif r == CLASS:
            out.append(F.col(c).alias("Class"))
        elif r == PIXEL:
            out.append(F.col(c).alias("PixelID"))
        elif r == FEATURE and feature_names:
            out.append(F.col(c).alias(feature_names[c]))
        else:
            out.append(F.col(c))
    return out, bool(pixels)


def standardize(df: DataFrame, mapping) -> DataFrame:
    """Rename and drop columns by role, keeping column order."""
    cols, _ = plan_columns(df.columns, mapping)
    return df.select(*cols)


def derive_pixel_id(df: DataFrame) -> DataFrame:
    """Append PixelID as a copy of FieldID unless a PixelID column exists."""
    if "PixelID" in df.columns:
        return df
    return df.withColumn("PixelID", F.col("FieldID"))


def feature_mapping(columns, mapping) -> dict:
    """FEATURE columns in the given order → Feature0..n."""
    feats = [c for c in columns if role_of(mapping, c) == FEATURE]
    return {c: f"Feature{i}" for i, c in enumerate(feats)}


def standardize_with_features(df: DataFrame, mapping, names: Mapping[str, str] | None = None) -> DataFrame:
    """Standardize, rename features to Feature0..n and derive PixelID."""
    names = names or feature_mapping(df.columns, mapping)
    cols, _ = plan_columns(df.columns, mapping, names)
    return derive_pixel_id(df.select(*cols))


ROLE_PATTERNS = {
    "training": ("sparse", True),
    "testing": ("test", True),
    "population": ("population", False),
    "pooled": ("train", False),
}
OPTIONAL_ROLES = ("population",)


def names_domain(name: Column, domain: str) -> Column:
    """A file name that holds the domain, ignoring case: 'Kansas' is not in 'Arkansas'.

    Spaces of the domain are underscores in file names, or missing.
    """
    words = "_?".join(re.escape(w) for w in domain.split())
    return name.rlike(f"(?i)(?<![a-z]){words}(?![a-z])")


@dataclass(frozen=True)
class RoleTables:
    """Standardized tables of one experiment, as one long DataFrame by role."""

    rows: DataFrame
    feature_names: dict


def find_role_files(
    listing: DataFrame,
    *,
    target: str,
    iteration: int,
    num_features: int,
    sources=None,
    named: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """``role`` and ``file_id`` of the files of one experiment.

    A file is discovered for a role when its name ends '.csv', is not hidden,
    and contains (ignoring case) ``feature<num_features>`` and
    ``iter<iteration>`` (with no further digit), the role word and a domain: the
    target for training and testing, any of ``sources`` (default: any domain)
    for the others. A role in ``named`` holds the entries with exactly those
    file names instead, whatever these contain. A name that is not listed, or a
    required role without files, is an error.
    """
    named = dict(named or {})
    unknown = [r for r in named if r not in ROLE_PATTERNS]
    if unknown:
        raise ValueError(f"unknown roles {unknown}; known are {list(ROLE_PATTERNS)}")
    name = F.col("file_name")
    wanted = sorted({n for names in named.values() for n in names})
    listed = {r[0] for r in listing.where(name.isin(wanted)).select("file_name").distinct().collect()} if wanted else set()
    if set(wanted) - listed:
        raise FileNotFoundError(f"named files are not listed: {sorted(set(wanted) - listed)}")

    ok = visible(name) & is_csv(name) & matches_all(name, [f"feature{num_features}", f"iter{iteration}"])
    discovered = F.lit(None).cast("string")
    for role, (word, target_only) in reversed(ROLE_PATTERNS.items()):
        domains = [target] if target_only else list(sources or [])
        fits = name.rlike("(?i)" + word)
        if domains:
            fits = fits & reduce(or_, (names_domain(name, d) for d in domains))
        discovered = F.when(fits, role).otherwise(discovered)
    discovered = F.when(ok & ~discovered.isin(*named), discovered) if named else F.when(ok, discovered)
    by_name = [F.when(name.isin(*names), role) for role, names in named.items() if names]
    roles = F.array_compact(F.array(discovered, *by_name))
    files = listing.select("file_id", F.explode(roles).alias("role"))
    present = {r["role"] for r in files.select("role").distinct().collect()}
    missing = [r for r in ROLE_PATTERNS if r not in present and r not in OPTIONAL_ROLES]
    if missing:
        raise FileNotFoundError(f"no files for required roles {missing} (target {target}, iteration {iteration})")
    return files


def training_header(parsed: DataFrame, files: DataFrame) -> list[str]:
    """Column names of the training file with the lowest id, which fixes the order of features."""
    first = files.where(F.col("role") == "training").agg(F.min("file_id")).first()[0]
    header = parsed.where(F.col("file_id") == first).select("header").first()
    if header is None:
        raise NotCSVError(f"training file {first} has no data lines")
    return [h for h in header["header"] if h is not None]


def load_role_files(
    listing: DataFrame,
    lines: DataFrame,
    column_roles,
    *,
    target: str,
    iteration: int,
    num_features: int,
    sources=None,
    named: Mapping[str, Sequence[str]] | None = None,
) -> RoleTables:
    """Find, parse and standardize the training, testing, population and
    pooled files of one experiment.

    :func:`find_role_files` tells which files belong to a role. Feature columns
    are numbered in the header order of the training file with the lowest id;
    every file is aligned by header name, so reordered headers map to the same
    FeatureN.
    """
    mapping = roles_from_table(column_roles) if isinstance(column_roles, DataFrame) else column_roles
    files = find_role_files(
        listing, target=target, iteration=iteration, num_features=num_features, sources=sources, named=named
    )
    parsed = with_headers(parse_lines(lines.join(files.select("file_id").distinct(), "file_id", "left_semi")))
    header_names = training_header(parsed, files)
    names = feature_mapping(header_names, mapping)
    if len(names) != num_features:
        raise ColumnMapError(f"training header has {len(names)} features, expected {num_features}")
    field = [c for c in header_names if role_of(mapping, c) == FIELD]
    klass = [c for c in header_names if role_of(mapping, c) == CLASS]
    pixel = [c for c in header_names if role_of(mapping, c) == PIXEL]
    if len(field) != 1 or len(klass) != 1 or len(pixel) > 1:
        raise ColumnMapError(f"FIELD {field}, CLASS {klass}, PIXEL {pixel}")
    pid = value_of(pixel[0]) if pixel else value_of(field[0])
    out = parsed.join(files, "file_id").select(
        "role",
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        value_of(field[0]).try_cast("bigint").alias("FieldID"),
        pid.try_cast("bigint").alias("PixelID"),
        value_of(klass[0]).try_cast("bigint").alias("Class"),
        *[value_of(src).try_cast("double").alias(dst) for src, dst in names.items()],
    )
    return RoleTables(out, names)
