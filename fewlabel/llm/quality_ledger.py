"""A ledger of quality rules: every rule is evaluated once per document.

``build_ledger`` stores, for each document, the measurements and one integer
whose bits say which rules failed. Policies are named sets of rules; applying
one, or asking what each of its rules contributes, only reads the bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import let, words

WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """``fails`` is a SQL condition over the measurements of ``measure``."""

    name: str
    fails: str


#: The position of a rule is its bit: append new rules, never reorder.
RULES = (
    QualityRule("too_few_words", "n_words < 10"),
    QualityRule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    QualityRule("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    QualityRule("duplicate_lines", "2 * n_dup_lines > n_lines"),
    QualityRule("long_words", "word_chars > 15 * n_words"),
    QualityRule("short_words", "word_chars < 2 * n_words"),
    QualityRule("shouting", "4 * n_shouts > n_words"),
)

#: Versioned policies. ``base`` rules reject by themselves in every policy.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "web-1": tuple(r.name for r in RULES),
}


def mask(names: Sequence[str], rules: Sequence[QualityRule] = RULES) -> int:
    """The bits of the named rules."""
    at = {r.name: i for i, r in enumerate(rules)}
    return sum(1 << at[n] for n in set(names))


def windows(w: Column) -> Column:
    """One hash per window of ``WINDOW`` words; none for shorter texts."""
    n = F.size(w)
    starts = F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0)))
    at = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
    return F.slice(at, 1, F.greatest(n - WINDOW + 1, F.lit(0)))


def _covered(hashes: Column) -> Column:
    """Words that lie in a window which occurs more than once in its text.

    The windows are sorted by hash, so equal ones are neighbours; the starts of
    those, in text order, each add the words that the one before left open.
    """
    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = lambda e, j: F.get(s, j)["h"] == e["h"]
        return F.filter(s, lambda e, i: same(e, i - 1) | same(e, i + 1))

    starts = F.sort_array(F.transform(let(by_hash, repeated), lambda e: e["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    add = lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last"))
    return F.aggregate(starts, start, add, lambda a: a["n"])


def measure(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with the measurements of each whole text.

    n_words, word_chars (code points in words), n_symbols, n_lines (with a
    word), n_dup_lines (equal to an earlier one), n_repeat_words (in five-word
    windows that occur more than once), n_shouts (pairs of exclamation marks).
    All are 0 for a null or empty text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))
    staged = (
        docs.select(*keep, body.alias("_text"), words(F.col(text)).alias("_words"), lines.alias("_lines"))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", windows(F.col("_hashes")))
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": without(r"[#*$%&|<>]+"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(repeats, _covered(F.col("_windows"))).otherwise(0),
        "n_shouts": without("!!") / 2,
    }
    return staged.select(*keep, *(c.cast("long").alias(n) for n, c in counts.items()))


def build_ledger(docs: DataFrame, rules: Sequence[QualityRule] = RULES, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Measurements and ``failures``, whose bit i is set where rule i fails.

    One row per input row. Columns of the input other than ``keep`` and the
    text are ignored, so their names cannot clash.
    """
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return measure(docs, text, keep).withColumn("failures", failures)


def apply_policy(ledger: DataFrame, policy: Sequence[str], rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """The ledger with ``kept``: true where no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask(policy, rules))) == 0)


def ablations(ledger: DataFrame, policy: Sequence[str], rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    ``n_only`` is what dropping the rule from the policy would bring back.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy, rules)))
    by_bits = ledger.groupBy(failed.alias("_bits")).agg(F.count("*").alias("_n"))
    named = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(mask([n], rules)).cast("long").alias("_bit")) for n in policy))
    return (
        by_bits.select("_bits", "_n", F.inline(named))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.col("_n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("_bits") == F.col("_bit"), F.col("_n")).otherwise(0)).alias("n_only"),
        )
    )
