"""Near-duplicate vectors by exact comparison within overlapping shards.

Equal vectors are one node with a count. Nodes are dealt to the shards of their
nearest centres, and each shard compares its members in double precision, a
block of them at a time. The result is the union of the shards' links: one that
several shards hold counts in the first of them, so that counts and spanning
links add up without listing all pairs. ``counted_share`` audits the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import stored
from fewlabel.llm.components import connected_components

#: Members of a part of a shard, on average.
PART = 4000
#: Members that are compared with a part at a time.
BLOCK = 500


def unit_rows(vectors: list, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, and which of them can link at all."""
    good = np.array([v is not None and len(v) == dim and None not in v for v in vectors], dtype=bool)
    x = np.zeros((len(vectors), dim))
    if good.any():
        x[good] = np.array([v for v, g in zip(vectors, good) if g], dtype=np.float64)
    with np.errstate(all="ignore"):
        x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    good &= np.isfinite(x).all(axis=1)
    x[~good] = 0
    return x, good


def unit_vectors(vectors: DataFrame, vector: str, key: str) -> tuple[DataFrame, int]:
    """``key`` and ``v``, the unit vector's bytes or null, of every row, and the usual length (0 if there is none)."""
    rows = vectors.select(key, F.col(vector).cast("array<double>").alias("v"))
    widths = rows.where("v is not null").groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").limit(1).collect()
    dim = widths[0]["dim"] if widths else 0

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, good = unit_rows(b.column(1).to_pylist(), dim)
            units = pa.array([r.tobytes() if g else None for r, g in zip(x, good)], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column(0), units], names=[key, "v"])

    return rows.mapInArrow(scale, vectors.select(key).schema.add("v", "binary")), dim


def _apart(x: np.ndarray, most: float) -> np.ndarray:
    """The unit vectors whose cosine with every one kept before is below ``most``."""
    kept = []
    left = x
    while len(left):
        kept.append(left[0])
        left = left[1:][left[1:] @ left[0] < most]
    return np.array(kept)


def _links(x: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of ``a`` and of ``b`` that link with another node, and which ones do."""
    hit = (x[a] @ x[b].T >= least) & (a[:, None] != b)
    rows, columns = hit.any(axis=1), hit.any(axis=0)
    return a[rows], b[columns], hit[np.ix_(rows, columns)]


def _spanning(a: np.ndarray, b: np.ndarray, hit: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all links in ``hit`` do; ``label`` tells, and is told, what is connected."""
    kept = []
    for v, linked in zip(a, hit):
        to = b[linked]
        while len(to := to[label[to] != label[v]]):
            kept.append((v, to[0]))
            label[label == label[to[0]]] = label[v]
    return kept


def near_duplicates(vectors: DataFrame, least: float = 0.95, vector: str = "embedding", key: str = "vec_id", overlap: int = 6, max_centres: int = 4096) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every vector.

    Vectors link at a cosine of at least ``least``. Null and zero vectors, those
    with null or non-finite components and those of another length than most
    link with nothing. Centres are a hash sample of one in 500 distinct vectors,
    at most about ``max_centres``, without those close to another centre: near
    copies then share their shards, however many there are. Every vector is in
    the shards of its ``overlap`` nearest centres. A shard with more than
    ``PART`` members is searched in parts, each pair of parts together, so a hot
    shard is spread over many tasks and none of its pairs is lost.
    """
    points, dim = unit_vectors(vectors, vector, key)
    if not dim:
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"))
    points = stored(points.withColumn("_hash", F.xxhash64("v")), "unit_vectors")
    alike = points.where("v is not null").groupBy("_hash", "v").agg(F.min(F.col(key).cast("long")).alias("node"), F.count("*").alias("n"))
    nodes = stored(alike, "distinct_vectors")
    total = max(nodes.count(), 1)
    wanted = min(max(total / 500, 1), max_centres)
    share = int((1 << 30) * min(1.0, wanted / total))
    chosen = nodes.where(F.pmod("_hash", F.lit(1 << 30)) < share).orderBy("node").select("v").limit(2 * max_centres).collect()
    centres = _apart(np.array([np.frombuffer(r["v"]) for r in chosen]), 2 * least - 1) if chosen else np.eye(1, dim)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x = np.frombuffer(b"".join(b.column(2).to_pylist())).reshape(-1, dim)
            k = min(overlap, len(centres))
            shards = np.argpartition(-(x @ centres.T), k - 1, axis=1)[:, :k].astype(np.int32)
            each = b.take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays(
                [*each.columns, pa.array(shards.ravel()), pa.array([r.tobytes() for r in shards for _ in range(k)], pa.binary())],
                names=["node", "n", "v", "shard", "shards"],
            )

    dealt = stored(nodes.select("node", "n", "v").mapInArrow(deal, "node long, n long, v binary, shard int, shards binary"), "vector_shards")
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    placed = dealt.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = placed.withColumn("other", other).withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(rows["v"])).reshape(-1, dim)
        ids, n, part = (rows[c].to_numpy() for c in ("node", "n", "part"))
        shards = np.frombuffer(b"".join(rows["shards"]), dtype=np.int32).reshape(len(x), -1)
        row, column = np.nonzero(shards < rows["shard"].iloc[0])
        earlier, at = np.unique(shards[row, column], return_inverse=True)
        member = np.zeros((len(x), len(earlier)), dtype=np.float32)
        member[row, at] = 1
        left, right = (np.flatnonzero(part == rows[c].iloc[0]) for c in ("i", "j"))
        counts, span, label = np.zeros(len(x), dtype=np.int64), [], np.arange(len(x))
        for start in range(0, len(left), BLOCK):
            a, b, hit = _links(x, left[start : start + BLOCK], right, least)
            hit &= member[a] @ member[b].T == 0  # the others count in an earlier shard
            counts[a] += hit @ n[b]
            if rows["i"].iloc[0] != rows["j"].iloc[0]:
                counts[b] += n[a] @ hit
            span += _spanning(a, b, hit, label)
        linked, span = np.flatnonzero(counts), np.array(span, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({
            "a": np.concatenate([ids[linked], ids[span[:, 0]]]),
            "b": np.concatenate([ids[linked], ids[span[:, 1]]]),
            "n": np.concatenate([counts[linked], np.zeros(len(span), dtype=np.int64)]),
        })

    found = stored(paired.groupBy("shard", "i", "j").applyInPandas(search, "a long, b long, n long"), "vector_links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("_others"))
    classes = connected_components(found.where("n = 0").select("a", "b"))
    each = nodes.select("_hash", "node", "n").join(counts, "node", "left").join(classes, "node", "left").select(
        "_hash", (F.col("n") - 1 + F.coalesce("_others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    # Vectors that cannot link have no node.
    hashed = points.select(key, F.when(F.col("v").isNotNull(), F.col("_hash")).alias("_hash"))
    return hashed.join(each, "_hash", "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", F.col(key).cast("long")).alias("component_id")
    )


def counted_share(vectors: DataFrame, found: DataFrame, least: float = 0.95, vector: str = "embedding", key: str = "vec_id", sample: int = 500) -> float:
    """The share of true links that ``found`` counts, over a hash sample of about ``sample`` vectors.

    These are compared with all vectors, one by one. ``found`` is the result of
    ``near_duplicates``; without true links the share is 1.
    """
    points, dim = unit_vectors(vectors, vector, key)
    points = stored(points.where("v is not null"), "unit_vectors")
    share = int((1 << 30) * min(1.0, sample / max(points.count(), 1)))
    chosen = points.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share).collect()
    if not chosen:
        return 1.0
    probes = np.array([np.frombuffer(r["v"]) for r in chosen])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(probes), dtype=np.int64)
        for b in batches:
            if b.num_rows:
                n += (np.frombuffer(b"".join(b.column(0).to_pylist())).reshape(-1, dim) @ probes.T >= least).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["probe", "n"])

    near = points.select("v").mapInArrow(compare, "probe long, n long").agg(F.sum("n")).first()[0]
    ids = vectors.sparkSession.createDataFrame([(r[key],) for r in chosen], points.select(key).schema)
    true, counted = near - len(chosen), found.join(ids, key, "left_semi").agg(F.sum("n_links")).first()[0]
    return counted / true if true else 1.0
