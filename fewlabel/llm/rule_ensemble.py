"""Text quality by a sparse ensemble of rules over document statistics.

Boosted trees over the statistics are fitted on labelled documents. Every path
in them is a rule, a conjunction of comparisons. A logistic regression with a
lasso penalty weighs the rules and drops most of them; what remains is compiled
into one column expression that scores every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import stored
from fewlabel.llm.quality_ledger import measure
from fewlabel.llm.trees import fit_trees

#: Statistics of a document as SQL over its measurements.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}

Rule = tuple[tuple[int, str, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and the intercept of their logistic model."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, names: Sequence[str]) -> Column:
        """Probability of label 1 from the statistic columns ``names``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, names), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, names: Sequence[str]) -> Column:
    """True where all comparisons of the rule hold."""
    met = F.lit(True)
    for i, sign, threshold in rule:
        met = met & (F.col(names[i]) <= threshold if sign == "<=" else F.col(names[i]) > threshold)
    return met


def statistics(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the statistics of each whole text; an empty text has zeros."""
    return measure(docs, text, keep).select(*keep, *(F.expr(s).cast("double").alias(n) for n, s in STATISTICS.items()))


def fit_rules(labelled: DataFrame, label: str, max_rows: int = 50_000, penalty: float = 0.0002) -> RuleModel:
    """Fit on a hash sample of about ``max_rows`` rows of statistics with a 0/1 label.

    Rows without a label are left out. If only one class is present, the model
    has no rules and scores every document as that class.
    """
    names = list(STATISTICS)
    rows = labelled.where(F.col(label).isNotNull())
    total, positive = rows.agg(F.count("*"), F.sum(label)).first()
    if not total or positive in (0, total):
        return RuleModel((), 0.0 if not total else 20.0 if positive else -20.0)
    share = int((1 << 30) * min(1.0, max_rows / total))
    sample = stored(
        rows.where(F.pmod(F.xxhash64(*names, "doc_id"), F.lit(1 << 30)) < share).select(F.array(*names).alias("statistics"), *names, F.col(label).cast("double").alias("label")),
        "rule_sample",
    )
    rules = sorted(set(fit_trees(sample, "statistics", "label", trees=10, depth=3).paths()))
    fired = sample.select(array_to_vector(F.array(*(holds(r, names).cast("double") for r in rules))).alias("features"), "label")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(fired)
    weights = [float(w) for w in lasso.coefficients.toArray()]
    return RuleModel(tuple((r, w) for r, w in zip(rules, weights) if w), float(lasso.intercept))
