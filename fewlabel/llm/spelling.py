"""Grouping the spelling variants of a corpus's vocabulary.

Words one edit apart have almost the same letters: the squared distance of
their letter counts is at most two. Words are therefore dealt to blocks by
length and by how many letters they hold of two different halves of the
alphabet, and only blocks that differ by at most one in each are compared. A product of the two
blocks' count matrices gives all squared distances at once; the few pairs that
stay are checked letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import stored

#: A to Z in both cases and the accented letters of Latin-1 (with its two signs).
LETTERS = "A-Za-zÀ-ÿ"
#: Bytes of text whose words a task counts before it passes the counts on.
COUNTED_BYTES = 32 << 20
#: Words of a block, or of a part of a larger one, that are compared at a time.
PART = 4096
#: Two halves of the lower-case alphabet: every second letter, and every second pair of letters.
HALVES = tuple("".join(chr(c) for c in [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)] if c & bit) for bit in (1, 2))
#: What names a block: the length of its words and their letters in each half.
BLOCK = ("length", "ones", "twos")
#: How block names can differ for words one edit apart; each difference or its opposite is here.
AHEAD = ((0, 0, 0), (0, 0, 1), *((0, 1, k) for k in (-1, 0, 1)), *((1, i, k) for i in (0, 1) for k in (0, 1)))


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts: letter runs, A-Z lower-cased."""
    run = re.compile(f"[{LETTERS}]+")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, size = Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                if not value.is_valid:
                    continue
                # Lower-casing bytes leaves letters beyond ASCII alone.
                body = value.as_py().encode().lower()
                seen.update(w for w in run.findall(body.decode()) if len(w) >= min_length)
                size += len(body)
                if size > COUNTED_BYTES:
                    yield counts(seen)
                    seen, size = Counter(), 0
        yield counts(seen)

    def counts(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    parts = docs.select(text).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word with how often it holds each letter."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    letter = np.where(codes < 128, codes - ord("a"), codes - 0xC0 + 26)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * 90 + letter, minlength=len(words) * 90).reshape(-1, 90).astype(np.float64)


def one_edit(a: str, b: str) -> bool:
    """True if one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[at + 1 :] == (b[at + 1 :] if len(a) == len(b) else b[at:])


def close_pairs(a: list[str], b: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of all words of ``a`` and ``b`` that are one edit apart."""
    x, y = letter_counts(a), letter_counts(b)
    squares = (y * y).sum(1)
    for first in range(0, len(a), 512):
        rows = x[first : first + 512]
        distance = (rows * rows).sum(1)[:, None] + squares - 2 * (rows @ y.T)
        for i, j in zip(*np.nonzero((distance > 0) & (distance <= 2))):
            if one_edit(a[first + i], b[j]):
                yield first + i, j


def _blocks_to_compare(sizes: DataFrame) -> DataFrame:
    """Pairs ``left``, ``right`` of block parts, each once; a part has its block's name and a number."""
    parts = sizes.select(*BLOCK, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    right = parts.select(*BLOCK, F.struct(*BLOCK, "part").alias("right"))
    steps = F.array(*(F.struct(*(F.lit(n).alias(c) for c, n in zip(BLOCK, step))) for step in AHEAD))
    left = right.select(F.col("right").alias("left"), F.explode(steps).alias("by"))
    left = left.select("left", *((F.col(f"left.{c}") + F.col(f"by.{c}")).alias(c) for c in BLOCK))
    return left.join(right, list(BLOCK)).where("left <= right").select("left", "right")


def near_words(words: DataFrame, part: int = PART) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) one edit apart, both ways: ``word``, ``other``, ``other_n``."""
    held = [F.length("word") - F.length(F.translate("word", half, "")) for half in HALVES]
    words = words.select("word", "n", *(c.alias(name) for c, name in zip([F.length("word"), *held], BLOCK)))
    sizes = words.groupBy(*BLOCK).agg(F.ceil(F.count("*") / part).alias("parts"))
    own = F.struct(*BLOCK, F.pmod(F.xxhash64("word"), F.col("parts")).alias("part"))
    placed = words.join(sizes, list(BLOCK)).select("word", "n", own.alias("own"))
    pairs = _blocks_to_compare(sizes)
    left = placed.join(pairs.withColumn("own", F.col("left")), "own").withColumn("is_left", F.lit(True))
    right = placed.join(pairs.withColumn("own", F.col("right")), "own").withColumn("is_left", F.lit(False))

    def compare(table: pa.Table) -> pa.Table:
        a, b = table.filter(table["is_left"]), table.filter(pc.invert(table["is_left"]))
        found = np.array(list(close_pairs(a["word"].to_pylist(), b["word"].to_pylist())), dtype=np.int64).reshape(-1, 2)
        a, b = a.take(found[:, 0]), b.take(found[:, 1])
        one_way = lambda x, y: pa.table({"word": x["word"], "other": y["word"], "other_n": y["n"]})
        within = table["left"][0].equals(table["right"][0])  # a part met itself, so both ways are there
        return one_way(a, b) if within else pa.concat_tables([one_way(a, b), one_way(b, a)])

    both = left.unionByName(right).select("left", "right", "is_left", "word", "n")
    return both.groupBy("left", "right").applyInArrow(compare, "word string, other string, other_n long")


def spelling_variants(
    docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5, part: int = PART
) -> DataFrame:
    """Each frequent word of the texts with the more frequent word that it is a variant of.

    Words are letter runs with A-Z lower-cased, of at least ``min_length``
    letters and ``min_count`` occurrences ``n``. Two are near if one letter
    inserted, deleted or replaced turns one into the other. ``form`` is the near
    word of largest count ``form_n`` (ties: the first in code-point order) if
    that is at least ``ratio`` times ``n``, else null. ``root`` follows the forms
    to the last one. ``n_near`` counts the near words.

    Null and empty texts hold no words; repeated rows count again; other columns
    are ignored; an empty table gives an empty result.
    """
    words = stored(word_counts(docs, text, min_length).where(F.col("n") >= min_count), "vocabulary")
    first = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("first")
    near = near_words(words, part).groupBy("word").agg(F.count("*").alias("n_near"), first)
    formed = -F.col("first.n") >= ratio * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(formed, F.col("first.word")).alias("form"), F.when(formed, -F.col("first.n")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(roots(forms, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(forms: DataFrame, ratio: int) -> DataFrame:
    """``word`` and ``root``, the last form, of every word that has a form.

    Counts grow by ``ratio`` with every form, which bounds the number of steps;
    each join doubles the steps taken.
    """
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    top, longest, reached = forms.agg(F.max("form_n")).first()[0] or 0, 1, 1
    while ratio ** (longest + 1) <= top:
        longest += 1
    while reached < longest:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
        reached *= 2
    return steps
