"""Similarity classes of documents and vectors against all pairs compared one by one."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from fewlabel.llm import ngram_join
from fewlabel.llm.near_vectors import counted_share, near_duplicates
from fewlabel.llm.ngram_join import similarity_classes


def least_reachable(keys, links):
    """Smallest key that links lead to, by repeated relabelling."""
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one two", "One  TWO", "one two three"]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([5, 6, 12, 40, 150, 600]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randrange(2) :]))
    rows = list(enumerate(texts))
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = least_reachable(sets, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_classes(docs).collect()}
    assert links and found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_large_blocks_are_joined_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 10)
    # One block holds a component of 35 nodes, one of 12, and 9 single nodes.
    component = [0] * 35 + [35] * 12 + list(range(47, 56))
    at = spark.createDataFrame([(1, i, c) for i, c in enumerate(component)], "key long, node long, component long")
    groups = {}
    for r in ngram_join._part_pairs(at).collect():
        groups.setdefault((r["i"], r["j"]), {}).setdefault(r["part"], []).append(r["node"])
    met = set()
    for (i, j), parts in groups.items():
        assert all(len(nodes) < 25 for nodes in parts.values())
        met |= {(min(a, b), max(a, b)) for a in parts.get(i, []) for b in parts.get(j, [])}
    assert {(a, b) for a, b in itertools.combinations(range(56), 2) if component[a] != component[b]} <= met
    assert not any(component[a] == component[b] == 0 for a, b in met)


def test_documents_match_brute_force_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 2)
    test_documents_match_brute_force(spark)


def test_a_repeated_id_links_by_each_of_its_texts(spark):
    one, two = (" ".join(f"{p}{i}" for i in range(30)) for p in "ab")
    docs = spark.createDataFrame([(5, one), (5, two), (7, one + " more"), (8, two + " more")], "doc_id long, text string")
    assert {r["component_id"] for r in similarity_classes(docs).collect()} == {5}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * 0.12).tolist() for _ in range(rng.integers(1, 6))]
    rows += [rows[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    usable = len(rows) - 4
    x = np.array(rows[:usable])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(x @ x.T >= 0.95)) if a < b]
    expected = least_reachable(range(len(rows)), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(vectors).collect()}
    assert found == {i: (degree[i], expected[i]) for i in range(len(rows))}


def test_links_between_sets_of_equal_vectors_are_found(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.96, 0.28, 0.0], [0.0, 0.0, 1.0]
    rows = [a] * 100 + [b] * 100 + [c] * 300
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(vectors).collect()}
    assert found == {i: (199, 0) if i < 200 else (299, 200) for i in range(500)}


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(5)
    copies = rng.normal(size=32) + rng.normal(size=(6000, 32)) * 0.2
    x = np.concatenate([copies, rng.normal(size=(2000, 32))])
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    result = near_duplicates(vectors).cache()
    found = np.array([r["n_links"] for r in result.orderBy("vec_id").collect()])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 1_000_000
    assert counted_share(vectors, result) >= 0.98
    assert counted_share(vectors, result.withColumn("n_links", (F.col("n_links") / 2).cast("long"))) < 0.6
