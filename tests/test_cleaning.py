"""Ingestion rules on small hand-built rows, and the batch/stream/upsert laws."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fewlabel.operators import cleaning as C
from fewlabel.schema import FEATURE_COLUMNS, RAW_SCHEMA, SchemaMismatchError
from fewlabel.sources.samples import read_raw_samples
from fewlabel.streaming.ingest import StreamPaths, ingest_stream

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)
NAN = float("nan")
INF = float("inf")


def row(i, name="Kansas", value=1, t=0, feats=None, category="Corn", field=7):
    f = feats if feats is not None else [float(i)] * len(FEATURE_COLUMNS)
    return (i, name, value, category, "crop", "1", field, T0 + dt.timedelta(days=t), *f)


def made_up_rows():
    # Made-up sample rows covering every validation outcome.
    bad_feat = [1.0] * len(FEATURE_COLUMNS)
    bad_feat[3] = NAN
    inf_feat = [2.0] * len(FEATURE_COLUMNS)
    inf_feat[0] = INF
    return [
        row(1),                                 # plain
        row(2), row(2),                          # exact repeat → one row
        row(3, t=0), row(3, value=5, t=1),       # later arrival wins
        row(4, t=2), row(4, value=5, t=2),       # newest rows differ → conflict
        row(5, value=None),                      # no label
        row(6, name="  "), row(7, name=None),    # no domain
        row(8, feats=bad_feat),                  # incomplete
        row(9, feats=inf_feat),                  # +inf is kept
        row(10, name=" Iowa  "),                 # trimmed, case kept
        row(11, t=5, value=None), row(11, t=0),  # newest row invalid → rejected
    ]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(made_up_rows(), RAW_SCHEMA)


def test_ingest_outcomes(spark, raw):
    got = C.ingest(raw)
    clean = {r["details_id"]: r for r in got.clean.collect()}
    reasons = {r["details_id"]: r["reason"] for r in got.quarantine.collect()}
    assert sorted(clean) == [1, 2, 3, 9, 10]
    assert clean[3]["label"] == 5
    assert clean[10]["domain"] == "Iowa"
    assert clean[9]["features"][0] == INF
    assert reasons == {4: "conflict", 5: "no_label", 6: "no_domain", 7: "no_domain", 8: "incomplete", 11: "no_label"}


def test_ingest_ignores_order_and_partitioning(spark, raw):
    a = sorted(map(tuple, C.clean_rows(raw).collect()), key=repr)
    b = sorted(map(tuple, C.clean_rows(raw.repartition(5).orderBy(F.rand(3))).collect()), key=repr)
    assert repr(a) == repr(b)


def test_keep_blank_domain_variant(spark, raw):
    ids = {r["details_id"] for r in C.clean_rows(raw, require_domain=False).collect()}
    assert {6, 7} <= ids and 8 not in ids


def test_upsert_law_and_idempotence(spark, raw):
    cutoff = T0 + dt.timedelta(days=1)
    old = raw.where(F.col("ingested_at") < F.lit(cutoff))
    new = raw.where(F.col("ingested_at") >= F.lit(cutoff))
    existing = C.clean_rows(old)
    merged = C.upsert(existing, new).clean
    again = C.upsert(merged, new).clean
    key = lambda df: sorted(map(repr, df.orderBy("details_id").collect()))
    assert key(merged) == key(again)
    whole = {r["details_id"]: r for r in C.clean_rows(raw).collect()}
    got = {r["details_id"]: r for r in merged.collect()}
    rejected_in_batch = {r["details_id"] for r in C.ingest(new).quarantine.collect()}
    for i in set(whole) | set(got):
        if i in rejected_in_batch:
            continue
        assert repr(whole.get(i)) == repr(got.get(i))
    # Pixel 11's newest batch row has no label: the existing row stays.
    assert got[11]["label"] == 1


@pytest.mark.parametrize("compact_every", [0, 2])
def test_stream_in_chunks_equals_batch(spark, raw, compact_every):
    src = tempfile.mkdtemp(prefix="stream-src-")
    # Several files, each a chunk; rows of one pixel fall into different
    # chunks, so states appended by different batches must be merged.
    chunk = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    for k, part in enumerate([raw.where(chunk == k) for k in range(3)]):
        part.write.parquet(os.path.join(src, f"chunk{k}"))
    files = []
    for k in range(3):
        d = os.path.join(src, f"chunk{k}")
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.rename(os.path.join(d, f), os.path.join(src, f"c{k}-{f}"))
    base = tempfile.mkdtemp(prefix="stream-out-")
    paths = StreamPaths(f"{base}/state", f"{base}/ck")
    got = ingest_stream(spark, src, paths, max_files_per_trigger=1, compact_every=compact_every).clean
    want = C.clean_rows(raw)
    key = lambda df: sorted(map(repr, df.select(*C.CLEAN_COLUMNS).orderBy("details_id").collect()))
    assert key(got) == key(want)
    # A restart with nothing new changes nothing.
    again = ingest_stream(spark, src, paths, max_files_per_trigger=1, compact_every=compact_every).clean
    assert key(again) == key(want)


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, "x")], "details_id long, details_name string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_raw_samples(spark, path)


def test_real_tables_one_row_per_pixel(spark, odd):
    clean = C.clean_rows(read_raw_samples(spark, os.path.join(odd, "crop_samples.parquet")))
    assert clean.count() == clean.select("details_id").distinct().count()


def test_trimmed_removes_only_outer_white_space(spark):
    values = [" Kansas ", "\tNorth Dakota\r\n", "\x0bIowa\x0c", "   ", "", None, "New  York", "\xa0Ohio"]
    # A no-break space is not in the white space class, so it stays.
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.trimmed("s")).collect()]
    assert got == ["Kansas", "North Dakota", "Iowa", "", "", None, "New  York", "\xa0Ohio"]
