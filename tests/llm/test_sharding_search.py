"""Sharding, spelling variants and hard negatives, each against a plain version in Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fewlabel.llm import sharding, spelling
from fewlabel.llm.hard_negatives import mine_hard_negatives, spanning_tree


@pytest.mark.parametrize("bucket_bytes", [300, 1 << 20])
def test_shards_hold_every_record_once_in_equal_numbers(spark, bucket_bytes):
    rows = [(i, None if i % 7 == 0 else "word " * (i % 40), "x") for i in range(200)] + [(5, "same", "y")] * 3 + [(None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    shard = lambda d: sharding.shuffle_into_shards(d, 7, sharding.record_size(), bucket_bytes=bucket_bytes)
    placed = shard(docs).collect()
    assert Counter(tuple(r["row"]) for r in placed) == Counter(rows)
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    again = shard(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, placed))
    in_order = [r["row"]["doc_id"] for r in sorted(placed, key=lambda r: (r["shard"], r["slot"])) if r["row"]["doc_id"]]
    assert abs(np.corrcoef(in_order, range(len(in_order)))[0, 1]) < 0.25


def test_no_records_make_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shuffle_into_shards(docs, 3, sharding.record_size()).count() == 0


def plain_variants(texts, min_length=6, min_count=5, ratio=5):
    """Forms and roots by comparing every word with every edit of it."""
    found = Counter()
    for t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            found[re.sub("[A-Z]", lambda m: m.group().lower(), run)] += 1
    n = {w: c for w, c in found.items() if len(w) >= min_length and c >= min_count}
    letters = sorted(set("".join(n)))

    def edits(w):
        cut = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        made = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
        return (made | {a + c + b[1:] for a, b in cut if b for c in letters}) - {w}

    near = {w: sorted((-n[e], e) for e in edits(w) if e in n) for w in n}
    form = {w: x[0][1] if x and -x[0][0] >= ratio * n[w] else None for w, x in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("part", [3, 4096])
def test_variants_equal_a_search_through_all_edits(spark, part):
    # Invented words and misspellings.
    rng = np.random.default_rng(3)
    words = ["harvest", "harvesst", "hervest", "Été" * 2, "été" * 2 + "s", "listen", "silent", "LISTEN", "a" * 300, "a" * 301]
    texts = [" ".join(rng.choice(words, 60, p=rng.dirichlet([0.4] * len(words)))) for _ in range(40)]
    texts += ["harvest-" * 4000, "harvests " * 150, "harvestsx " * 6, None, "", "1234 ÷÷÷÷÷÷ ××××××", texts[0]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = spelling.spelling_variants(docs, part=part)
    want = plain_variants(texts)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert ("harvestsx", "harvests", "harvest") in {w[:3] for w in want}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def plain_negatives(rows, positives=5, negatives=10):
    """Scores of all pairs, in Python's whole numbers."""
    usable = [(i, l, [int(np.floor(c * 256)) for c in v]) for i, l, v in rows
              if l is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    out = set()
    for a, label, x in usable:
        if a % 10:
            continue
        scored = sorted({(-sum(p * q for p, q in zip(x, y)), i, l) for i, l, y in usable if i != a and len(x) == len(y)})
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            window = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s]
            out |= {(a, p, k, i, -s, -t) for k, (t, i, _) in enumerate(window[:negatives], 1)}
    return out


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(11)
    centre = rng.normal(size=(4, 6))
    rows = [(i, int(i % 4), [float(c) for c in centre[(i + i // 50) % 4] + rng.normal(size=6)]) for i in range(700)]
    rows += [(700, None, [1.0] * 6), (710, 1, None), (720, 1, [1.0, None] * 3), (730, 2, [float("nan")] * 6), (740, 2, [float("inf")] * 6)]
    rows += [(750, 3, [0.0] * 6), (760, 3, [1.0, 2.0]), (761, 3, [1.0, 2.0]), (762, 1, [0.5, 1.0]), (770, 9, [1.0] * 6), rows[10], rows[11]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, id int").repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = plain_negatives(rows)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want) > 1000
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_spanning_tree_joins_every_row_by_its_shortest_edges():
    x = np.array([[0.0], [10.0], [1.0], [12.0], [3.0]])
    order, parent, edge = spanning_tree(x)
    assert sorted(order) == list(range(5)) and edge.sum() == 12
    assert all(list(order).index(parent[i]) < list(order).index(i) for i in range(5) if parent[i] >= 0)
