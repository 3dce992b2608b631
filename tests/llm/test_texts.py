"""Per-document operators against plain Python over the same texts."""

import hashlib
import os
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fewlabel.llm import common, pii, quality_ledger, queries, token_counts, url_rules
from fewlabel.llm.common import stored
from fewlabel.session import kept_path, work_path

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Personal data here is made up for the test.
TEXTS = [
    None, "", " ", "mail a.b@example.com, c@d e@f.g.h@i.j", "10.0.0.1 and 300.1.1.1 then 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 0", "call +1 (555) 010-9999 or +44 20 7946 0958.",
    "\U0001f600 x@y.zz +12 345", "a b c d e a b c d e\nline\nline\n \nline\n!! # $ %", "z " * 3000, "é@ü.de ê x@y.de",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, strict int")


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_strict_personal_data(spark, sf001, docs):
    for rows in (docs.drop("strict"), spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")):
        found = pii.candidates(rows).select("text", pii.written(F.col("strict")).alias("spans")).collect()
        assert [r["spans"] for r in found] == [",".join(base_spans(r["text"])) for r in found]


def test_redaction_replaces_spans_and_keeps_the_rest(spark):
    row = spark.createDataFrame([("ab a@b.cd, \U0001f600 1.2.3.4",)], "text string")
    found = pii.candidates(row).select(pii.redacted(F.col("text"), F.col("strict"))).first()[0]
    assert found == "ab [email], \U0001f600 [ip]"


def test_long_secrets_are_proposed_whole(spark):
    # Made-up secrets.
    token, key = "token=" + "eyJhbGciOi1." * 60, "aB" * 30 + "3xY" * 100
    row = spark.createDataFrame([(f"{token} and {key} end",)], "text string")
    found = {(p["kind"], p["start"], p["end"]) for p in pii.candidates(row).first()["proposals"]}
    assert {("credential", 0, len(token)), ("key", len(token) + 5, len(token) + 5 + len(key))} <= found


def test_every_generator_can_select_a_span(spark):
    # Made-up personal data and secrets.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    texts = [
        text for i in range(100, 400) for text in (
            f"the password: Secret{i}word", f"it is {digest(i)} here", f"please call 555-{i}-4{i}", f"number 078-05-1{i}",
            f"mail to name{i} [at] host [dot] com", f"see some_long_identifier_{i} there",
        )
    ]
    found = stored(pii.candidates(spark.createDataFrame([(t,) for t in texts], "text string")), "test_found")
    spans = pii.chosen(F.col("strict"), F.col("proposals"), pii.fit_selector(found))
    kinds = {r["kind"] for r in found.select(F.explode(spans).alias("s")).select("s.kind").distinct().collect()}
    assert kinds >= set(pii.PROPOSED)


def test_a_rare_kind_keeps_its_threshold_in_a_large_corpus(spark):
    # Made-up identity numbers among many identifiers.
    texts = [f"see some_long_identifier_{i} there" for i in range(6000)] + [f"number 078-05-{i}" for i in range(1000, 1030)]
    found = stored(pii.candidates(spark.createDataFrame([(t,) for t in texts], "text string")), "test_found")
    assert "id_number" in pii.fit_selector(found, max_rows=200).least


def test_quality_measurements(spark, sf001, docs):
    def measured(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    for rows in (docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        found = quality_ledger.measure(rows, keep=["text"] if "strict" in rows.columns else ["doc_id", "text"]).collect()
        for r in found:
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measured(r["text"])


def test_ablations_count_what_one_rule_alone_rejects(docs):
    ledger = stored(quality_ledger.build_ledger(docs), "test_ledger")
    policy = quality_ledger.POLICIES["web-1"]
    kept = lambda names: quality_ledger.apply_policy(ledger, names).where("kept").count()
    for r in quality_ledger.ablations(ledger, policy).collect():
        assert r["n_only"] == kept([p for p in policy if p != r["rule"]]) - kept(policy)


def test_token_counts_and_cache(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, cache = Tokenizer.from_file(path), work_path(spark, "test_cache")
    tokenizer.no_truncation()
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    for _ in range(2):  # the second run takes all counts from the cache
        assert sorted(map(tuple, token_counts.count_tokens(docs, path, cache).collect())) == expected
        stored = [p for p in spark.read.parquet(cache).collect()]
        assert len(stored) == len({hashlib.sha256((t or "").encode()).digest() for t in TEXTS})


def test_later_runs_find_the_counts_of_earlier_ones(spark, sf001):
    first = sorted(map(tuple, queries.count_document_tokens(spark, sf001).collect()))
    cached = spark.read.parquet(kept_path(spark, "token_counts")).count()
    assert sorted(map(tuple, queries.count_document_tokens(spark, sf001).collect())) == first
    assert 0 < cached == spark.read.parquet(kept_path(spark, "token_counts")).count()


def test_url_rules(spark):
    cases = {
        "https://a.NET/x": ("a.net", "/x", "net/", "block"), "http://www.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "x://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://b.org/fr/#a": ("b.org", "/fr/", "org/fr/", "allow"), "x://casino.example.org/": ("casino.example.org", "/", None, "block"),
        None: ("", "", None, "allow"), "plain": ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    judged = url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.TOPIC_RULES)
    found = {r["page_id"]: (r["host"], r["path"], r["rule"] if r["tier"] == 1 else None, r["verdict"]) for r in judged.collect()}
    assert found == dict(enumerate(cases.values()))


@pytest.mark.parametrize("job, label, least", [(queries.score_document_toxicity, "toxic", 0.9), (queries.score_document_quality, "quality", 0.8)])
def test_models_rank_held_out_documents(spark, job, label, least):
    # The smaller tables hold only a handful of toxic documents to be ranked.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.select("score", label).where(F.col(label).isNotNull()).collect()
    scores = {c: [r["score"] for r in rows if r[label] == c] for c in (0, 1)}
    better = sum((a > b) + (a == b) / 2 for a in scores[1] for b in scores[0])
    assert better / (len(scores[0]) * len(scores[1])) >= least


def test_a_very_long_run_of_white_space_counts_as_the_library_has_it(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_200_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    found = token_counts.count_tokens(docs, path, work_path(spark, "test_cache")).first()
    assert tuple(found) == (1, len(text), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_a_text_of_forty_thousand_addresses_is_searched_in_time(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@example.org" for i in range(40_000))
    start = time.monotonic()
    row = pii.candidates(spark.createDataFrame([(text,)], "text string")).select("strict").first()["strict"]
    assert [(s["start"], s["end"]) for s in row] == [m.span() for m in re.finditer(r"\S+", text)]
    assert time.monotonic() - start < 60


def test_memo_is_bound_in_bytes():
    memo = common.Memo(limit=100_000)
    for i in range(2_000):
        assert memo.keep(f"word{i}", i) == i
        assert memo.used <= 100_000 and sum(200 + 2 * len(w) for w in memo) == memo.used
    assert memo.keep("x" * 1_000_000, 1) == 1 and "x" * 1_000_000 not in memo and memo["word1999"] == 1999
