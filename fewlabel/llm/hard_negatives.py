"""Mining hard negatives: rows of another label that an anchor scores almost as high as its own.

A score is the inner product with an anchor. Anchors are joined by minimum
spanning trees. Along an edge from a parent to a child anchor the score of a
row changes by at most the edge's length times the row's norm, so the scores at
the parent bound those at the child, and only rows whose bounds overlap the
wanted window are scored again. The root of a tree scores all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fewlabel.llm.common import stored
from fewlabel.session import ensure_top_k_limit

#: Anchors of one spanning tree.
TREE = 256
#: Trees sent to the executors at a time, which bounds the broadcast.
TREES_AT_ONCE = 128
#: Rows that a task takes through the trees at a time.
ROWS = 8192


def whole_numbers(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """The rows with their vector in whole steps of 1 / ``scale``.

    Rows with a null label or vector, or with a null or non-finite component, are left out.
    """
    x = F.col(vector)
    usable = F.col("label").isNotNull() & F.forall(x, lambda c: F.abs(c.cast("double")) < float("inf"))
    return rows.where(usable).withColumn(vector, F.transform(x, lambda c: F.floor(c.cast("double") * scale)))


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows of ``x`` from a root on, each one's parent (-1: none), and edge length (Prim)."""
    nearest, parent = np.full(len(x), np.inf), np.full(len(x), -1)
    order, edge, at = [], np.zeros(len(x)), 0
    while True:
        order.append(at)
        edge[at] = 0 if parent[at] < 0 else nearest[at]
        nearest[at] = -1
        step = np.sqrt(((x - x[at]) ** 2).sum(1))
        closer = step < nearest
        nearest[closer], parent[closer] = step[closer], at
        if len(order) == len(x):
            return np.array(order), parent, edge
        at = int(np.argmin(np.where(nearest < 0, np.inf, nearest)))


@dataclass
class Tree:
    """Anchors in an order in which every parent comes before its children."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    positives: list[list[tuple[int, int]]]

    def walk(self, x: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every anchor, the rows of ``x`` that ``wanted(anchor, low, high)`` keeps, with their exact scores."""
        norm = np.sqrt((x * x).sum(1)) * (1 + 1e-9)
        low, high = np.empty((len(self.ids), len(x))), np.empty((len(self.ids), len(x)))
        for i, (up, edge) in enumerate(zip(self.parent, self.edge)):
            if up < 0:
                low[i] = high[i] = x @ self.x[i]
            else:
                # Scores are whole numbers, so half a step covers rounding.
                low[i], high[i] = low[up] - edge * norm - 0.5, high[up] + edge * norm + 0.5
            rows = np.flatnonzero(wanted(i, low[i], high[i]))
            low[i, rows] = high[i, rows] = score = x[rows] @ self.x[i]
            yield i, rows, score


class Best:
    """The ``k`` highest scores so far, ties by smaller id; equal pairs count once."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0), np.empty(0, dtype=np.int64)

    @property
    def least(self) -> float:
        """A score below which nothing can enter any more."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        s, i = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((i, -s))
        s, i = s[order], i[order]
        new = np.concatenate([[True], (s[1:] != s[:-1]) | (i[1:] != i[:-1])])[: len(s)]
        self.scores, self.ids = s[new][: self.k], i[new][: self.k]


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors, ``ROWS`` at most and of one length at a time."""
    for whole in rows:
        for first in range(0, whole.num_rows, ROWS):
            b = whole.slice(first, ROWS)
            sizes = b.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = b.filter(pa.array(sizes == size))
                x = part.column("v").flatten().to_numpy().reshape(part.num_rows, size)
                yield part.column("id").to_numpy(), part.column("label").to_numpy(), x.astype(np.float64)


def _same_label(tree: Tree, k: int) -> tuple[Callable, Callable]:
    """Searches each anchor's best ``k`` other rows of its label."""
    best = [Best(k) for _ in tree.ids]

    def scan(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            own = (labels == tree.labels[i]) & (ids != tree.ids[i])
            floor = best[i].least
            if own.sum() > k:
                floor = max(floor, np.partition(low[own], -k)[-k])
            return own & (high >= floor)

        for i, rows, score in tree.walk(x, wanted):
            best[i].add(score, ids[rows])

    def found() -> Iterator[tuple]:
        for i, b in enumerate(best):
            yield from ((int(tree.ids[i]), -1, 0, int(r), int(s)) for r, s in zip(b.ids, b.scores))

    return scan, found


def _other_label(tree: Tree, k: int, window: tuple[int, int]) -> tuple[Callable, Callable]:
    """Searches, for each anchor and positive, the best ``k`` rows of other labels inside the window."""
    best = [[Best(k) for _ in p] for p in tree.positives]
    limits = [[(window[0] * s / 100, window[1] * s / 100) for _, s in p] for p in tree.positives]

    def scan(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(ids), dtype=bool)
            if limits[i]:
                floor = min(max(a, b.least) for (a, _), b in zip(limits[i], best[i]))
                keep = (high >= floor - 0.5) & (low <= max(b for _, b in limits[i]) + 0.5) & (labels != tree.labels[i])
            return keep

        for i, rows, score in tree.walk(x, wanted):
            for (_, positive), b in zip(tree.positives[i], best[i]):
                inside = (window[0] * positive <= 100 * score) & (100 * score <= window[1] * positive) & (score >= b.least)
                if inside.any():
                    b.add(score[inside], ids[rows[inside]])

    def found() -> Iterator[tuple]:
        for i, bests in enumerate(best):
            for (positive, score), b in zip(tree.positives[i], bests):
                yield from ((int(tree.ids[i]), positive, score, int(r), int(s)) for r, s in zip(b.ids, b.scores))

    return scan, found


FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _search(rows: DataFrame, trees: DataFrame, search: Callable, name: str) -> DataFrame:
    """What ``search`` finds for the anchors of all ``trees`` among all ``rows``, by task.

    Trees go to the executors in rounds of bounded size, and each round reads all rows.
    """
    spark, rounds = rows.sparkSession, None
    last = trees.agg(F.max("tree")).first()[0]
    for first in range(0, (-1 if last is None else last) + 1, TREES_AT_ONCE):
        sent = spark.sparkContext.broadcast(
            [_arrays(t) for t in trees.where(F.col("tree").between(first, first + TREES_AT_ONCE - 1)).collect()]
        )

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            work = [(tree, *search(tree)) for tree in (Tree(*arrays) for arrays in sent.value)]
            for ids, labels, x in _batches(batches):
                for tree, look, _ in work:
                    if x.shape[1] == tree.x.shape[1]:
                        look(ids, labels, x)
            for _, _, found in work:
                columns = list(zip(*found())) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in FOUND.split(", ")])

        part = stored(rows.mapInArrow(scan, FOUND), name)
        rounds = part if rounds is None else rounds.unionByName(part)
    return spark.createDataFrame([], FOUND) if rounds is None else rounds


def _arrays(row) -> tuple:
    """The fields of a ``Tree`` from a row of ``_nodes``."""
    n = row["nodes"]
    column = lambda name: np.array([a[name] for a in n])
    positives = [[(p["id"], p["score"]) for p in a["positives"] or ()] for a in n]
    return (column("id"), column("label"), column("v").astype(np.float64), column("parent"), column("edge"), positives)


def _planted(anchors: DataFrame) -> DataFrame:
    """Anchors with their ``tree``, ``place`` in it, ``parent``'s place and ``edge``; a tree has one label and length."""
    group = ["label", "size", "part"]
    sized = anchors.withColumn("size", F.size("v"))
    counts = sized.groupBy("label", "size").agg(F.ceil(F.count("*") / TREE).alias("parts"))
    dealt = sized.join(counts, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    def plant(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x = np.array(table["v"].to_pylist(), dtype=np.float64).reshape(len(table), -1)
        order, parent, edge = spanning_tree(x)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        above = np.where(parent[order] < 0, -1, place[parent[order]])
        return pa.table({**{c: table[c].take(order) for c in ("id", "label", "v", "size", "part")},
                         "place": np.arange(len(order)), "parent": above, "edge": edge[order]})

    label = anchors.schema["label"].dataType.simpleString()
    schema = f"id long, label {label}, v array<long>, size int, part long, place long, parent long, edge double"
    placed = dealt.groupBy(*group).applyInArrow(plant, schema)
    numbers = dealt.select(*group).distinct().withColumn("tree", F.row_number().over(Window.orderBy(*group)) - 1)
    return placed.join(numbers, group).drop(*group[1:])


def _top(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` per anchor and positive over all tasks, with their ``rank`` from 1."""
    ensure_top_k_limit(found.sparkSession, k)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    key: str = "vec_id",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels in a window.

    Components count in whole steps of 1 / ``scale``, so that scores are whole
    numbers, the same on every machine (exact up to 2**53). An anchor's
    positives are its ``positives`` highest-scoring other rows of its label; its
    negatives for one of them score from ``window[0]`` to ``window[1]`` percent
    of it. Fewer are returned where there are no more. Ties go to the smaller key.

    Rows with a null key, label or vector, or with null or non-finite
    components, take no part. Vectors of different lengths have no score. Of
    anchors with one key, the one with the least label and vector counts;
    repeated rows are found once. Other columns are ignored, and an empty table
    gives an empty result.
    """
    named = rows.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"), is_anchor.alias("is_anchor")
    )
    clean = stored(whole_numbers(named, "v", scale), "whole_numbers")
    first = F.min(F.struct("label", "v")).alias("a")
    anchors = clean.where("is_anchor").groupBy("id").agg(first).select("id", "a.label", "a.v")
    trees = stored(_planted(anchors), "anchor_trees")

    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    own = _top(_search(clean, _nodes(trees, none), lambda t: _same_label(t, positives), "positives"), positives)
    own = own.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("positives"))
    with_own = stored(_nodes(trees.join(own, "id", "left"), F.col("positives")), "anchor_positives")
    found = _search(clean, with_own, lambda t: _other_label(t, negatives, window), "negatives")
    return _top(found, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _nodes(trees: DataFrame, positives: Column) -> DataFrame:
    """One row per tree with its anchors in order."""
    node = F.struct("place", "id", "label", "v", "parent", "edge", positives.alias("positives"))
    return trees.groupBy("tree").agg(F.sort_array(F.collect_list(node)).alias("nodes"))
