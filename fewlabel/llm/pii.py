"""Personal data in texts: strict formats, and further spans chosen by boosted trees.

Strict formats (e-mail and IP addresses, card and phone numbers) are always
reported. High-recall generators propose further spans, which may overlap:
credentials, long random strings, local phone numbers, number groups and
spelled-out addresses. Boosted trees score each proposal by its format and its
left context, and a threshold per generator, calibrated on held-out proposals,
selects what is reported as well. All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import let, stored
from fewlabel.llm.trees import Trees, fit_trees

#: Strict kinds in the order of the report. A search may start after a match or
#: where the leading character run starts, which finds the same matches as a
#: search from every character, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a kind to be searched at all.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
PROPOSED = {
    "credential": r"(?i)(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?[^\s\"']{4,}+",
    "key": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "spelled_email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,}+\x20?[\[(]at[\])]\x20?[a-z0-9-]{2,}+(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[a-z0-9-]{2,}+)++",
}
KINDS = (*STRICT, *PROPOSED)
#: Formats that are certain; proposals that have them are positive examples.
CERTAIN = r"^AKIA[0-9A-Z]{16}$|^[0-9a-f]{32,64}$|^(?i)(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s*[:=]\s*[\"']?(?=\S*[0-9])\S{8,}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
#: What comes before a span that makes these kinds certain: a contact word, or the start of a strict phone number.
CERTAIN_AFTER = {
    "local_phone": r"(?i)(?:phone|call|tel|mobile|fax)|\+[0-9][\x20().0-9-]*$",
    "spelled_email": r"(?i)(?:mail|contact|write)",
}
CONTEXT = 24
#: Spans that are summed up at a time.
BLOCK = 256
_SPAN = "array<struct<start:int,end:int,text:string>>"


def _found(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and text of each match, in order.

    The pieces between matches and the matches themselves alternate, so running
    sums of their lengths are the positions. They are summed in blocks, as each
    step of a sum copies the spans before it.
    """
    lengths = F.transform(F.split(text, pattern), lambda x: F.length(x))
    step = lambda a, e: let(
        F.struct((a["at"] + e["gap"]).alias("start"), (a["at"] + e["gap"] + F.length(e["text"])).alias("end"), e["text"].alias("text")),
        lambda s: F.struct(s["end"].alias("at"), F.concat(a["spans"], F.array(s)).alias("spans")),
    )
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = let(lengths, lambda n: F.transform(matches, lambda m, i: F.struct(F.get(n, i).alias("gap"), m.alias("text"))))
    begin = lambda at: F.struct(at.alias("at"), F.array().cast(_SPAN).alias("spans"))
    width = lambda block: F.aggregate(block, F.lit(0), lambda n, e: n + e["gap"] + F.length(e["text"]))

    def joined(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda a, b: F.concat(a, F.array(F.element_at(a, -1) + width(b))))
        return let(ends, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.aggregate(b, begin(F.get(at, i)), step, lambda a: a["spans"]))))

    return let(pairs, lambda p: let(_in_blocks(p), joined))


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK`` items."""
    firsts = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK))
    return F.transform(firsts, lambda i: F.slice(items, i + 1, BLOCK))


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """True where the digits pass the Luhn checksum."""
    digit = lambda d, i: F.substr(d, F.length(d) - i, F.lit(1)).cast("int")
    doubled = lambda v: v * 2 - F.when(v > 4, 9).otherwise(0)
    worth = lambda d: F.transform(
        F.sequence(F.lit(0), F.length(d) - 1), lambda i: F.when(i % 2 == 1, doubled(digit(d, i))).otherwise(digit(d, i))
    )
    return let(_digits(number), lambda d: F.aggregate(worth(d), F.lit(0), lambda a, v: a + v) % 10 == 0)


_VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
    "card": _luhn,
    "phone": lambda x: F.length(_digits(x)).between(9, 15),
}


def strict_spans(text: Column, kind: str) -> Column:
    """Valid spans of a strict kind; an invalid match is dropped, not searched again."""
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else F.lit(True)
    found = F.filter(_found(text, STRICT[kind]), lambda s: _VALID[kind](s["text"]))
    return F.when(hint & text.rlike(STRICT[kind]), found).otherwise(F.array().cast(_SPAN))


FEATURES = ("length", "digits", "upper", "lower", "spaces", "distinct", "assigned", "named", "quoted")


def _features(span: Column, before: Column) -> Column:
    """Format features of a span, and features of the text before it."""
    m = span["text"]
    less = lambda pattern: F.length(m) - F.length(F.regexp_replace(m, pattern, ""))
    flag = lambda c: F.when(c, 1).otherwise(0)
    n = F.length(m)
    return F.array(*(
        x.cast("double")
        for x in (
            n, less("[0-9]") / n, less("[A-Z]") / n, less("[a-z]") / n, less(r"\s") / n,
            F.size(F.array_distinct(F.split(m, ""))) / n,
            flag(F.concat(before, m).rlike(r"[:=]\s*[\"']?[^\s:=]*$")),
            flag(before.rlike(r"(?i)(?:pass|pwd|key|token|secret|phone|call|tel|mobile|fax|ssn|mail|contact|write)")),
            flag(before.rlike("[\"']$")),
        )
    ))


def proposals(text: Column) -> Column:
    """All proposed spans with generator, features and whether format or context make it certain, and a hash of span and context."""
    def of(kind: str) -> Column:
        certain = lambda s: s["text"].rlike(CERTAIN) | (before(s).rlike(CERTAIN_AFTER[kind]) if kind in CERTAIN_AFTER else F.lit(False))
        before = lambda s: F.substr(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
        named = F.transform(
            _found(text, PROPOSED[kind]),
            lambda s: F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                _features(s, before(s)).alias("features"), certain(s).alias("certain"), F.xxhash64(before(s), s["text"]).alias("hash"),
            ),
        )
        return F.when(text.rlike(PROPOSED[kind]), named).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,features:array<double>,certain:boolean,hash:bigint>>"))

    return F.concat(*(of(k) for k in PROPOSED))


@dataclass(frozen=True)
class Selector:
    """Fitted trees and the least score that each generator's spans need."""

    trees: Trees | None
    least: dict[str, float]

    def selects(self, p: Column) -> Column:
        if self.trees is None:
            return F.lit(False)
        need = F.lit(2.0)
        for kind, score in self.least.items():
            need = F.when(p["kind"] == kind, score).otherwise(need)
        return self.trees.score(lambda i: F.get(p["features"], F.lit(i))) >= need


def fit_selector(found: DataFrame, max_rows: int = 20_000, precision: float = 0.98) -> Selector:
    """Trees over a hash sample of about ``max_rows`` proposals, and the thresholds.

    The sample holds about as many proposals of each generator, as far as there
    are any, so that rare ones count. All others are held out, at least a quarter.
    A generator's threshold is the lowest of a grid at which its held-out spans
    reach ``precision``; a generator that never reaches it selects nothing. One
    without held-out spans is judged by all it has. Without examples of both
    classes nothing but strict formats is reported.
    """
    each = found.select(F.explode("proposals").alias("p")).select("p.kind", "p.features", F.col("p.certain").cast("int").alias("label"), "p.start", "p.end", "p.hash")
    share = F.lit(0.0)
    for r in each.groupBy("kind").count().collect():
        share = F.when(F.col("kind") == r["kind"], min(0.75, max_rows / len(PROPOSED) / r["count"])).otherwise(share)
    key = F.xxhash64("start", "end", "hash")
    each = each.withColumn("fit", F.pmod(key, F.lit(1 << 30)) < share * (1 << 30))
    fit = stored(each.where("fit").select("features", "label"), "pii_sample")
    if fit.select("label").distinct().count() < 2:
        return Selector(None, {})
    trees = fit_trees(fit, "features", "label", trees=12, depth=3)
    grid = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95]
    scored = each.select("kind", "label", "fit", trees.score(lambda i: F.get("features", F.lit(i))).alias("score"))
    right = lambda g, rows: F.avg(F.when((F.col("score") >= g) & rows, F.col("label")))
    reached = scored.groupBy("kind").agg(*(
        F.when(F.every("fit"), right(g, F.lit(True))).otherwise(right(g, ~F.col("fit"))).alias(f"p{i}") for i, g in enumerate(grid)
    )).collect()
    least = {r["kind"]: next((g for i, g in enumerate(grid) if (r[f"p{i}"] or 0) >= precision), None) for r in reached}
    return Selector(trees, {k: v for k, v in least.items() if v is not None})


def chosen(strict: Column, proposed: Column, selector: Selector) -> Column:
    """Strict spans, then selected proposals that overlap neither them nor a longer selected one."""
    apart = lambda a, b: (a["end"] <= b["start"]) | (a["start"] >= b["end"])
    plain = lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))
    longest = F.array_sort(F.filter(proposed, selector.selects), lambda a, b: (b["end"] - b["start"]) - (a["end"] - a["start"]))
    add = lambda kept, p: F.when(F.forall(kept, lambda k: apart(k, p)), F.concat(kept, F.array(plain(p)))).otherwise(kept)
    return F.aggregate(longest, strict, add)


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``strict`` spans and ``proposals``; a null text has none."""
    body = F.coalesce(F.col(text), F.lit(""))
    named = lambda kind: F.transform(
        strict_spans(body, kind), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return docs.withColumns({"strict": F.concat(*(named(k) for k in STRICT)), "proposals": proposals(body)})


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span by kind and start, joined by commas."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlaps merge into one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    piece = lambda a, s: F.concat(F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]"))
    step = lambda a, s: F.when(
        s["start"] >= a["at"], F.struct(s["end"].alias("at"), F.concat(a["done"], F.array(piece(a, s))).alias("done"))
    ).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["done"].alias("done")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    rest = lambda a: F.concat(F.array_join(a["done"], ""), F.substr(text, a["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)
