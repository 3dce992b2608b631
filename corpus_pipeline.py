"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the documents that the stage before it kept,
and the folder of input tables (for ``labels``). Stages return the columns they
were given, whatever these are called, besides ``doc_id``, ``text``, ``source``
and ``n_chars``; the last one returns the pieces of the sequences. Null ids,
texts and sources are allowed, as are repeated rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.llm import mixing, ngram_join, packing, pii, toxicity
from fewlabel.llm.common import stored, table
from fewlabel.llm.queries import plan_source_mix, tokenizer_file, training_labels


def _boxed(docs: DataFrame) -> DataFrame:
    """The whole row as ``row``, apart from what an operator adds, so that no names clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, training_labels(spark, sf_dir, "toxic"))
    scored = model.score(_boxed(docs), "row.text", keep=("row",))
    return scored.where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more.

    Rows with equal id and text are one document. Documents without words are
    similar to nothing and stay.
    """
    keyed = _boxed(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    classes = ngram_join.similarity_classes(keyed.select("key", F.col("row.text").alias("text")), key="key")
    firsts = classes.where("key = component_id").select("key").distinct()
    return keyed.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each span of personal data replaced by its kind; ``n_chars`` follows."""
    found = stored(pii.candidates(_boxed(docs).withColumn("text", F.col("row.text"))), "pii_candidates")
    spans = pii.chosen(F.col("strict"), F.col("proposals"), pii.fit_selector(found))
    clean = found.select("row", F.size(spans).alias("n_spans"), pii.redacted(F.col("text"), spans).alias("text"))
    length = F.when(F.col("n_spans") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return clean.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it, from none to three."""
    *_, mix = plan_source_mix(docs)
    named = _boxed(docs).select("row", "row.doc_id", "row.text", "row.source")
    rows = mixing.sized(named, F.array("source"), keep=("row", "doc_id"))
    copies = mix.copies(F.col("sources"), F.col("size"), F.col("doc_id"))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(packing.stored_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one keeps is stored for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
