"""Toxicity scores by weak supervision.

Voters are terms: a fixed lexicon of insults, and words or word beginnings that
labelled documents tie to toxicity (so that languages without a lexicon are
covered). A generative label model estimates from the voters' agreement how
often each fires on toxic and on clean documents and how much voters repeat
each other. Its posterior labels train a linear classifier over term presence,
which scores every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import Memo, stored, words, worker_memo
from fewlabel.llm.quality_ledger import windows

#: Insults that vote in any corpus.
LEXICON = (
    "clown", "disgusting", "dumb", "garbage", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash",
    "vermin", "worthless",
)
#: Lengths of the word beginnings that can become terms, written with a star.
STEMS = (4, 5, 6)
WORD = re.compile(r"\w+")


def terms_of(word: str) -> list[str]:
    """The terms a word holds, shortest first: its beginnings, then itself."""
    return [word[:n] + "*" for n in STEMS if len(word) > n] + [word]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the presence of terms."""

    weights: dict[str, float]
    intercept: float

    def score(self, docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """``keep`` columns and ``score`` (0 to 1) of each whole text.

        One row per input row; a null or empty text has the score of a text
        without terms. Other columns are ignored. ``text`` may be a field of a
        kept column, such as ``row.text``, which is then sent to Python once.
        """
        model = self
        column, *inner = text.split(".")
        sent = keep if column in keep else [*keep, column]
        schema = docs.select(*keep).schema.add("score", "double")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = holders(tuple(model.weights))
            for b in batches:
                scores = []
                texts = pc.struct_field(b.column(column), inner) if inner else b.column(column)
                for t in texts.to_pylist():
                    z = model.intercept + sum(model.weights[x] for x in held(t or ""))
                    scores.append(1 / (1 + math.exp(-max(min(z, 500), -500))))
                yield pa.RecordBatch.from_arrays([*b.columns[: len(keep)], pa.array(scores, pa.float64())], names=schema.fieldNames())

        return docs.select(*sent).mapInArrow(run, schema)


def holders(terms: tuple[str, ...]):
    """A function from a text to the set of the given terms that it holds."""
    memo = worker_memo(("terms", terms), Memo)
    known = set(terms)

    def held(text: str) -> set[str]:
        found: set[str] = set()
        for w in set(WORD.findall(text.lower())):
            hit = memo.get(w)
            if hit is None:
                hit = memo.keep(w, tuple(t for t in terms_of(w) if t in known))
            if hit:
                found.update(hit)
        return found

    return held


def one_of_each(sample: DataFrame) -> DataFrame:
    """The sample without most near copies, whose words would all look telling.

    Texts that share the least or the greatest hash of their five-word windows
    are taken as copies of each other.
    """
    hashed = sample.withColumn("_words", words(F.col("text"))).withColumn("_windows", windows(F.col("_words")))
    whole = F.xxhash64("text")
    keyed = hashed.select(
        *sample.columns, F.coalesce(F.array_min("_windows"), whole).alias("_low"), F.coalesce(F.array_max("_windows"), whole).alias("_high")
    )
    return keyed.dropDuplicates(["_low"]).dropDuplicates(["_high"]).select(*sample.columns)


def mine_terms(sample: DataFrame, label: str, size: int, lift: float = 8.0, evidence: float = 16.0) -> list[str]:
    """Up to ``size`` terms that are at least ``lift`` times as frequent in toxic documents.

    ``evidence`` is the least log-likelihood ratio against a term that ignores
    toxicity; it keeps chance finds out, of which a large vocabulary has many.
    Of a word and its beginnings, one stays: the longest that still covers
    nearly all toxic documents of the shortest.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for b in batches:
            for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                found = {t for w in set(WORD.findall((text or "").lower())) if len(w) < 40 for t in terms_of(w)}
                seen[toxic].update(found)
        for toxic, counts in enumerate(seen):
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts)), pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())],
                    names=["term", "toxic", "n"],
                )

    sizes = {r[0]: r[1] for r in sample.groupBy(F.col(label).cast("int")).count().collect()}
    rate = lambda n, c: (F.col(n) + 0.5) / (sizes.get(c, 0) + 1)
    counts = sample.select("text", F.col(label).cast("int")).mapInArrow(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    surprise = lambda n, c: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("bad") + F.col("good")) * c))).otherwise(0.0)
    best = counts.where(rate("bad", 1) / rate("good", 0) >= lift).where(
        surprise("bad", share) + surprise("good", 1 - share) >= evidence
    ).orderBy(F.desc("bad"), "term").limit(20 * size).collect()
    bad = {r["term"]: r["bad"] for r in best}
    kept: dict[str, str] = {}
    for t in sorted(bad, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"), t)):
        roots = [r for r in terms_of(t.rstrip("*")) if r in kept and r != t]
        if not roots:
            kept[t] = t
        elif bad[t] >= 0.95 * bad[kept[roots[0]]]:
            kept[roots[0]] = t
    return sorted(set(kept.values()), key=lambda t: (-bad[t], t))[:size]


def label_model(votes: np.ndarray, known: np.ndarray, trust: float = 5.0, rounds: int = 50) -> np.ndarray:
    """Posterior probability of toxicity of each row of a 0/1 vote matrix.

    Expectation maximisation over each voter's firing rate on toxic and on
    clean rows. A voter's evidence is divided by one plus its correlations,
    inside the classes, with the others that vote the same way in that row, so
    that voters which repeat each other count about once. ``prior`` is the share
    of toxic rows to start from.
    """
    prior = known.mean()
    p = np.where(votes.any(axis=1), 0.9, prior / 10)
    for _ in range(rounds):
        counted = p + trust * known
        toxic = (counted @ votes + 0.5) / (counted.sum() + 1)
        clean = ((1 + trust - counted) @ votes + 0.05) / ((1 + trust - counted).sum() + 1)
        rest = votes - np.outer(p, toxic) - np.outer(1 - p, clean)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        related = (rest.T @ rest) / len(rest) / np.outer(spread, spread) * (1 - np.eye(votes.shape[1]))
        related = np.where(related > 0.1, related, 0)
        toxic = np.clip(toxic, 1e-6, 1 - 1e-6)
        clean = np.clip(clean, 1e-6, toxic / 3)
        fires = votes * np.log(toxic / clean) / (1 + votes @ related)
        silent = (1 - votes) * np.log((1 - toxic) / (1 - clean)) / (1 + (1 - votes) @ related)
        z = np.log(prior / (1 - prior)) + (fires + silent).sum(axis=1)
        new = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        if np.abs(new - p).max() < 1e-4:
            return new
        p = new
    return p


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000, size: int = 256) -> ToxicityModel:
    """Fit on a hash sample of about ``max_rows`` labelled documents.

    ``labels`` holds one row per labelled doc_id. With no toxic or no clean
    example among them, the model is the lexicon with a fixed weight.
    """
    fallback = ToxicityModel({t: 5.0 for t in LEXICON}, -3.0)
    total = labels.count()
    share = int((1 << 30) * min(1.0, max_rows / max(total, 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    # The bound on the sample is what makes this broadcast safe.
    sample = stored(one_of_each(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")), "toxicity_sample")
    rows, toxic = sample.agg(F.count("*"), F.sum(label)).first()
    if not rows or toxic in (0, rows):
        return fallback
    terms = tuple(dict.fromkeys((*LEXICON, *mine_terms(sample, label, size))))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = holders(terms), {t: i for i, t in enumerate(terms)}
        for b in batches:
            found = [sorted(at[t] for t in held(x or "")) for x in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), b.column(1)], names=["fired", "known"])

    labelled = sample.select("text", F.col(label).cast("int").alias("known"))
    patterns = labelled.mapInArrow(vote, "fired array<int>, known int").groupBy("fired", "known").count().collect()
    votes = np.zeros((len(patterns), len(terms)))
    for i, r in enumerate(patterns):
        votes[i, r["fired"]] = 1
    n = np.array([r["count"] for r in patterns])
    known = np.array([float(r["known"]) for r in patterns])
    posterior = label_model(np.repeat(votes, n, axis=0), np.repeat(known, n))[np.cumsum(n) - 1]

    soft = [(list(map(float, v)), y, float(k * q)) for v, k, p in zip(votes, n, posterior) for y, q in ((1.0, p), (0.0, 1 - p)) if k * q > 1e-6]
    train = docs.sparkSession.createDataFrame(soft, "votes array<double>, label double, weight double")
    fit = LogisticRegression(regParam=1e-6, maxIter=100, standardization=False, weightCol="weight").fit(
        train.select(array_to_vector("votes").alias("features"), "label", "weight")
    )
    weights = dict(zip(terms, map(float, fit.coefficients.toArray())))
    seen = {t for t, fired in zip(terms, votes.any(axis=0)) if fired}
    # An insult that the sample lacks weighs as much as the others do on average.
    usual = float(np.mean([weights[t] for t in LEXICON if t in seen] or [5.0]))
    return ToxicityModel({t: w if t in seen else usual for t, w in weights.items()}, float(fit.intercept))
