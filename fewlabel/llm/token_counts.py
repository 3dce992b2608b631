"""Token counts of documents, kept in a cache that is keyed by content.

The cache is a Parquet table of (content digest, token count), partitioned by
run, so that runs at the same time don't meet, and by the digest of the
tokenizer's file. Documents meet it by a join on the digest:
equal texts are encoded once, texts counted in an earlier run not at all, and
a new tokenizer version starts a partition of its own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import worker_memo

CACHE_SCHEMA = "digest binary, n_tokens long, run string, tokenizer string"
#: The split pattern of the byte-level tokenizers that ``_byte_level`` recognises.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level(spec: dict) -> bool:
    """True for a plain byte-level BPE whose ids follow the order of its merges."""
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    special = all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    return (
        model["type"] == "BPE" and plain and special and spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
    )


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_counter(content: bytes, kind: str):
    """A function from texts to token counts, for a tokenizer file's content.

    ``kind`` is ``json`` (tokenizers) or ``model`` (sentencepiece). Neither
    adds begin or end tokens; special strings inside a text count as the
    library's defaults have it.
    """
    if kind == "model":
        import sentencepiece

        p = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in p.encode(texts, num_threads=1)]
    spec = json.loads(content)
    if _byte_level(spec):
        # The same merges and split in a faster encoder; ranks are the ids.
        import tiktoken

        letters = byte_letters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        e = tiktoken.Encoding("cached", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=added)

        def count(text: str) -> int:
            try:
                return len(e.encode(text, allowed_special="all", disallowed_special=()))
            except ValueError:  # its split gives up on very long runs of white space
                return library_counter(content)([text])[0]

        return lambda texts: [count(t) for t in texts]
    return library_counter(content)


def library_counter(content: bytes):
    """The tokenizers library's own counts for a tokenizer file's content."""
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(content.decode())
    t.no_truncation()
    t.no_padding()
    return lambda texts: [len(t.encode(x, add_special_tokens=False).ids) for x in texts]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of each document with ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizers ``.json`` or sentencepiece
    ``.model`` file on the machine that calls this; ``cache`` is the folder of
    the shared cache table, created if absent. A null text counts as empty.
    Every input row gives one output row, repeated rows and null keys too;
    other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        content = f.read()
    version, kind = hashlib.sha256(content).hexdigest(), tokenizer.rpartition(".")[2]
    shipped = spark.sparkContext.broadcast(base64.b64encode(content))

    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(*keep, F.octet_length(body).cast("long").alias("n_bytes"), F.unhex(F.sha2(body, 256)).alias("_digest"))
    distinct = docs.select(F.unhex(F.sha2(body, 256)).alias("digest"), body.alias("_body")).groupBy("digest").agg(F.first("_body").alias("_body"))
    known = _read(spark, cache, version)
    if known is not None:
        distinct = distinct.join(known, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = worker_memo(("counter", version), lambda: load_counter(base64.b64decode(shipped.value), kind))
        for b in batches:
            counts = count(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    counted = distinct.mapInArrow(encode, "digest binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.partitionBy("tokenizer").parquet(
        f"{cache}/runs/run={uuid.uuid4().hex}"
    )
    counts = _read(spark, cache, version).withColumnRenamed("digest", "_digest")
    missing = F.raise_error(F.lit("a text has no count in the cache, which another job may have changed")).cast("long")
    found = keyed.join(counts, "_digest", "left")
    return found.select(*keep, "n_bytes", F.coalesce("n_tokens", missing).alias("n_tokens"))


def _read(spark, cache: str, version: str) -> DataFrame | None:
    """The cached counts of one tokenizer version; None before the first run.

    Two runs at the same time may both add a text; they agree on its count.
    """
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(f"{cache}/runs")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
