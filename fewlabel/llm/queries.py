"""The corpus operators applied to a folder of tables.

Each function takes a Spark session and the folder with the input tables
(``<folder>/documents.parquet`` and so on) and returns one row per document,
page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.llm import mixing, near_vectors, ngram_join, packing, pii, quality_ledger, rule_ensemble, sharding, token_counts, toxicity, url_rules
from fewlabel.llm.common import stored, table
from fewlabel.session import kept_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """doc_id and one 0/1 label of the rows that models may learn from."""
    rows = table(spark, folder, "labels").where(~held_out() & F.col(name).isNotNull())
    return rows.groupBy("doc_id").agg(F.max(name).alias(name))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), kept_path(spark, "token_counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; ``rule`` names the site rule that decided."""
    judged = url_rules.judge_urls(table(spark, folder, "pages"), url_rules.SITE_RULES + url_rules.TOPIC_RULES)
    return judged.select("page_id", "host", "path", F.when(F.col("tier") == 1, F.col("rule")).alias("rule"), "verdict")


def rate_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document and the verdict of the current policy."""
    q = quality_ledger
    judged = q.apply_policy(q.build_ledger(table(spark, folder, "documents")), q.POLICIES["web-1"])
    base_failed = F.col("failures").bitwiseAND(F.lit(q.mask(q.POLICIES["base"]))) != 0
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept", "failures",
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, by weighted rules over its statistics."""
    r = rule_ensemble
    stats = stored(r.statistics(table(spark, folder, "documents")), "statistics")
    model = r.fit_rules(stats.join(training_labels(spark, folder, "quality"), "doc_id"), "quality")
    score = model.score(list(r.STATISTICS))
    return stats.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind and written out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = stored(pii.candidates(docs).drop("text"), "pii_candidates")
    spans = pii.chosen(F.col("strict"), F.col("proposals"), pii.fit_selector(found))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in pii.STRICT), F.sha2(pii.written(F.col("strict")), 256).alias("base_sha256"),
        pii.written(spans).alias("spans"),
    )


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, by weak supervision and a linear model."""
    docs = table(spark, folder, "documents")
    scored = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic")).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def plan_source_mix(docs: DataFrame) -> tuple[DataFrame, dict, dict, mixing.Mix]:
    """The mix whose sources weigh 5, 2 and 1 in turn, with up to three copies of a document.

    Returns the sized documents, the sizes and targets of the sources, and the mix.
    """
    m = mixing
    rows = stored(m.sized(docs, F.array("source")), "sizes")
    sizes = m.source_sizes(rows)
    targets = m.share_targets(sizes, (5, 2, 1), repeats=3)
    return rows, sizes, targets, m.plan_mix(rows, targets)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    rows, sizes, targets, mix = plan_source_mix(table(spark, folder, "documents"))
    source = F.get("sources", F.lit(0))
    of = lambda values, kind: _by_source(source, values).cast(kind)
    return rows.select(
        "doc_id", "size", of(sizes, "long").alias("source_size"), of(targets, "double").alias("target"),
        (F.col("size") * mix.copies(F.col("sources"), F.col("size"), F.col("doc_id"))).cast("long").alias("taken"),
    )


def _by_source(source: Column, values: dict) -> Column:
    """The value of each document's source."""
    found = F.lit(None)
    for name, value in values.items():
        found = F.when(source.eqNullSafe(F.lit(name)), F.lit(value)).otherwise(found)
    return found


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(packing.stored_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document under shingle similarity, named by its smallest doc_id."""
    return ngram_join.similarity_classes(table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every vector at a cosine of 0.95; the first of each class is kept."""
    found = near_vectors.near_duplicates(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shuffled shards of equal row counts."""
    size = sharding.record_size("text")
    placed = sharding.shuffle_into_shards(table(spark, folder, "documents"), 24, size)
    return placed.select("row.*", "shard", "slot").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
