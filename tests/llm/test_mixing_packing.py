"""Mixing, packing and the whole pipeline on small tables."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fewlabel.llm import common, mixing, packing, queries


def test_targets_stop_at_the_repeat_bound():
    found = mixing.share_targets({"a": 10, "b": 500, None: 490}, (5, 2, 1), 3)
    assert found == {"a": 30.0, "b": pytest.approx(970 * 2 / 3), None: pytest.approx(970 / 3)}


def test_overlapping_sources_share_documents_where_it_is_cheapest():
    flow = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110}, 3)
    assert flow == {("a",): 100, ("a", "b"): 100, ("b",): 10}


def test_mix_comes_near_its_targets(spark, sf001):
    rows = queries.mix_sources(spark, sf001)
    for r in rows.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.02)
    assert rows.where("taken > 3 * size").isEmpty()


def test_packing_is_a_gapless_round_trip(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id is not null")
    docs = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(None).cast("string")}))
    pieces = packing.cut_pieces(docs, path)
    rows = packing.pack(pieces, shard_tokens=200_000).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count()
    for _, s in rows.groupby("sequence_id"):
        assert (s["offset"] == s["length"].cumsum() - s["length"]).all() and s["length"].sum() <= 4096
    assert rows["sequence_id"].nunique() <= 1.02 * -(-rows["length"].sum() // 4096) + 1
    tokenizer, texts = Tokenizer.from_file(path), {r["doc_id"]: r["text"] for r in docs.collect()}
    for doc, s in rows.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        s = s.sort_values("piece")
        assert s["length"].sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(s["start"], s["length"])] == s["ids_crc32"].tolist()


def test_packing_keeps_ids_beside_nulls(spark):
    rows = [((1 << 60) + 1, 3, "a"), (None, 3, None), ((1 << 60) + 3, 4, "b"), (7, 1, "c"), (7, 1, "c")]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long, note string"), size=4).collect()
    assert sorted(map(str, [(r["doc_id"], r["length"], r["note"]) for r in placed])) == sorted(map(str, rows))
    assert len({r["sequence_id"] for r in placed}) == 3


def test_texts_reach_workers_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": [b.num_rows]})

    with common.small_batches(spark, rows=100):
        found = [r["n"] for r in spark.range(0, 950, 1, 1).mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 950 and max(found) <= 100
    assert spark.conf.get(key) == before


def test_crossover_packs_what_best_fit_alone_does_not():
    improved = 0
    for seed in range(40):
        lengths = np.random.default_rng(seed).integers(20, 50, 60).tolist()
        packer = packing.Packer(lengths, 100, seed)
        first, best = packer.first(0), packer.evolve([], population=6, generations=40)
        assert sorted(i for g in best for i in g) == list(range(60)) and max(map(packer.fill, best)) <= 100
        improved += len(best) < len(first)
    assert improved


def test_pipeline_stages_keep_clashing_columns_and_odd_rows(spark, sf001):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, words, "a", 0, 1), (2, words + " more", "a", 0, 2), (2, words + " more", "a", 0, 2), (3, None, None, None, 3), (None, "", "b", 0, 4),
        (4, "write to someone@example.com for the list of places", "b", 51, 5), (None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, row long")
    assert corpus_pipeline.drop_toxic(spark, docs, sf001).count() == len(rows)
    single = corpus_pipeline.drop_near_copies(spark, docs, sf001)
    assert single.columns == docs.columns and single.count() == 5
    clean = {r["row"]: r for r in corpus_pipeline.redact_personal_data(spark, docs, sf001).collect()}
    assert clean[5]["text"] == "write to [email] for the list of places" and clean[5]["n_chars"] == 39
    assert clean[1]["text"] == words and clean[3]["text"] is None
    assert corpus_pipeline.mix_to_targets(spark, docs, sf001).columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).isEmpty()
