"""Comparison helpers: DuckDB over the same Parquet tables, frame equality."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("crop_samples", "experiment_runs", "class_probabilities", "test_predictions",
          "role_files", "csv_lines", "column_roles", "study_files", "study_lines")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)
