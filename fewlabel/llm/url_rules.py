"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression together with the literal tokens (runs of
letters and digits) that every match contains. A rule is filed under the one
of its tokens that the fewest URLs hold. A URL's own tokens fetch the rules
filed under them, and only those are run as regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_GAP = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in ``host + path`` with the host in lower case.

    Of the rules that match, the one of the highest ``(tier, length of name)``
    decides. ``tokens`` must occur in every match; a rule without tokens is
    tried on every URL.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    tier: int = 0


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains, and a path prefix: ``example.net/en/``."""
    host, slash, path = site.partition("/")
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", _tokens(host), tier=1)


def _tokens(text: str) -> tuple[str, ...]:
    """The literal tokens of a host name."""
    return tuple(t for t in re.split(TOKEN_GAP, text) if t)


#: Site decisions, most specific first by length.
SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)


def topic_rule(name: str, *tokens: str) -> UrlRule:
    """Blocks hosts that hold the tokens in this order, joined by hyphens or dots."""
    return UrlRule(name, "block", r"^([^/]*[^a-z0-9/])?" + "[-.]".join(tokens) + r"([^a-z0-9]|$)", tokens)


#: Hosts whose names announce gambling, adult, pharmacy, advertising or link-farm pages.
TOPIC_RULES = (
    topic_rule("casino", "casino"),
    topic_rule("free bets", "free", "bets"),
    topic_rule("betting", "betting"),
    topic_rule("poker", "poker"),
    topic_rule("lottery", "lottery"),
    topic_rule("adult", "adult"),
    topic_rule("porn", "porn"),
    topic_rule("xxx", "xxx"),
    topic_rule("cheap pills", "cheap", "pills"),
    topic_rule("viagra", "viagra"),
    topic_rule("ads track", "ads", "track"),
    topic_rule("ad server", "adserver"),
    topic_rule("tracker", "tracker"),
    topic_rule("spam farm", "spam", "farm"),
    topic_rule("link farm", "link", "farm"),
)


def split_url(url):
    """Columns host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", keep: Sequence[str] = ("page_id",), default: str = "allow") -> DataFrame:
    """``keep`` columns of each page with host, path, rule, tier and verdict.

    Every row gives one row. A null URL or one without ``://`` has an empty
    host and path. ``rule`` and ``tier`` are null where no rule matches, and
    the verdict is then ``default``. Equal URLs are judged once.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url))
    rows = pages.select(*keep, host.alias("host"), path.alias("path"))
    targets = rows.select(F.concat("host", "path").alias("_target")).distinct()
    tokens = targets.select("_target", F.explode(F.array_distinct(F.split(F.lower("_target"), TOKEN_GAP))).alias("_token"))

    listed = [
        F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("_verdict"), F.lit(r.pattern).alias("_pattern"),
            F.lit(r.tier).alias("tier"), (F.array(*map(F.lit, r.tokens)) if r.tokens else F.array(F.lit(""))).alias("_tokens"),
        )
        for r in rules
    ]
    table = spark.range(1).select(F.inline(F.array(*listed)))
    filed = table.select("rule", F.explode("_tokens").alias("_token"))
    # One row per token that some rule names: how many URLs hold it.
    seen = tokens.join(filed.select("_token").distinct(), "_token", "left_semi").groupBy("_token").agg(F.count("*").alias("_n"))
    rarest = (
        filed.join(seen, "_token", "left").groupBy("rule")
        .agg(F.min_by("_token", F.struct(F.coalesce("_n", F.lit(0)), "_token")).alias("_token"))
    )
    index = table.drop("_tokens").join(rarest, "rule")
    always = targets.select("_target", F.lit("").alias("_token")) if any(not r.tokens for r in rules) else None
    probes = tokens.where("_token != ''")
    hits = (probes if always is None else probes.unionByName(always)).join(index, "_token").where(F.expr("_target rlike _pattern"))
    best = hits.groupBy("_target").agg(
        F.max(F.struct("tier", F.length("rule").alias("_length"), "rule", F.col("_verdict").alias("verdict"))).alias("_best")
    )
    judged = rows.withColumn("_target", F.concat("host", "path")).join(best, "_target", "left")
    return judged.select(
        *keep, "host", "path", F.col("_best.rule").alias("rule"), F.col("_best.tier").alias("tier"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
