"""Similarity join of documents on word shingles by count vectors.

A document's shingles are hashed into groups; the groups' counts are its point.
The overlap of two documents is at most the sum of the smaller counts in each
coordinate. Boxes around points, as in an R-tree, bound it for many at a time,
and pairs that no bound rules out are verified on their whole sets.

Which points meet at all is decided by rare shingles. Similar sets share four
fifths of each, so in any order that all documents agree on, the first fifth of
one and of the other have a shingle in common. The order puts rare shingles
first, by counts over the whole corpus in a table of fixed size: each document
files itself under its rarest fifth, and a passage that many documents share
brings none of them together.

Only links that connect are looked for: first each document is compared with
its neighbours in its blocks, then blocks that still hold several components
are searched for links between these.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fewlabel.llm.common import stored
from fewlabel.llm.components import connected_components, merged_components
from fewlabel.llm.shingles import mix, shingle_set

GROUPS = 256
LEAF = 32
#: Slots in which shingles are counted, and the pieces in which tasks pass them on.
SLOTS = 1 << 18
PIECES = 64
#: Nodes of a block, or of a part of a larger one, that are joined in one go.
PART = 1000
#: Rows of blocks that a task joins in one call, about.
CALL = 20_000


def similar(common, a, b):
    """Jaccard similarity of at least 0.8, in whole numbers."""
    return 180 * common >= 80 * (a + b)


def set_id(s: np.ndarray) -> int:
    """A signed 64-bit id of a shingle set."""
    return int(mix(np.array([np.add.reduce(mix(s)) + np.uint64(len(s))], dtype=np.uint64)).view(np.int64)[0])


def slots(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(40)).astype(np.int64) % SLOTS


def rare_shingles(s: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The rarest fifth of a set and one more; ``level`` is how common each slot is."""
    order = np.lexsort((s, level[slots(s)]))
    return s[order[: len(s) - -(-4 * len(s) // 5) + 1]].view(np.int64)


def counts(s: np.ndarray) -> bytes:
    """A set's point: how many of its shingles each group has. Most counts are small, so they are packed."""
    return zlib.compress(np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32).tobytes(), 1)


def points(packed: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, packed)), dtype=np.int32).reshape(-1, GROUPS)


class Boxes:
    """Points sorted by size, in boxes of ``LEAF``: boxes hold points of like size."""

    def __init__(self, points: np.ndarray, component: np.ndarray):
        size = points.sum(axis=1)
        self.order = np.lexsort((points.argmax(axis=1), size))
        self.points, self.size, self.component = points[self.order], size[self.order], component[self.order]
        self.starts = np.arange(0, len(points), LEAF)
        self.top, self.least = np.maximum.reduceat(self.points, self.starts), self.size[self.starts]
        self.first, self.last = np.minimum.reduceat(self.component, self.starts), np.maximum.reduceat(self.component, self.starts)


def box_join(x: Boxes, y: Boxes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of different components, one point of ``x`` and one of ``y``, that may be similar.

    The greatest corner of a box bounds the overlap of all its points. Gives two
    arrays of positions and the bound of each pair's similarity, box by box. If
    ``x`` is ``y``, each pair comes once.
    """
    for i, start in enumerate(x.starts):
        mine, after = slice(start, start + LEAF), i if x is y else 0
        bound = np.minimum(x.top[i], y.top[after:]).sum(axis=1)
        settled = (x.first[i] == y.last[after:]) & (x.last[i] == y.first[after:])
        for j in after + np.flatnonzero(similar(bound, x.least[i], y.least[after:]) & ~settled):
            other = slice(y.starts[j], y.starts[j] + LEAF)
            overlap = np.minimum(x.points[mine, None], y.points[None, other]).sum(axis=2)
            pairs = similar(overlap, x.size[mine, None], y.size[None, other]) & (x.component[mine, None] != y.component[None, other])
            a, b = np.nonzero(pairs)
            if x is y and i == j:
                a, b = a[a < b], b[a < b]
            if len(a):
                common = overlap[a, b]
                a, b = a + start, b + y.starts[j]
                yield x.order[a], y.order[b], common / (x.size[a] + y.size[b] - common)


def likeliest_pairs(nodes: int, found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The pair of the highest bound for each of so many nodes, without holding the others."""
    best, partner = np.zeros(nodes), np.full(nodes, -1)
    for a, b, bound in found:
        for v, w in ((a, b), (b, a)):
            order = np.argsort(bound, kind="stable")
            order = order[bound[order] > best[v[order]]]
            best[v[order]], partner[v[order]] = bound[order], w[order]
    some = np.flatnonzero(partner >= 0)
    return some, partner[some]


def _sets(docs: DataFrame, key: str) -> DataFrame:
    """``key``, number of shingles, set id and ``counts`` of each document; null id for an empty set.

    Each task adds rows of another kind, which hold a ``piece`` of its slot counts.
    """
    names = [key, "n_shingles", "_set", "piece", "counts"]
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_shingles long, _set long, piece int, counts binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for b in batches:
            sets = [shingle_set(t) for t in b.column(1).to_pylist()]
            ids = [set_id(s) if len(s) else None for s in sets]
            for first in range(0, len(sets), 500):
                total += np.bincount(slots(np.concatenate(sets[first : first + 500])), minlength=SLOTS)
            made = [pa.array(map(len, sets), pa.int64()), pa.array(ids, pa.int64()), pa.nulls(len(sets), pa.int32()), pa.array(map(counts, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays([b.column(0), *made], names=names)
        if total.any():
            pieces = [zlib.compress(p.tobytes(), 1) for p in np.split(total, PIECES)]
            none = [pa.nulls(PIECES, t) for t in (pa.int64(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.binary())], names=names)

    return docs.mapInArrow(run, schema)


def _levels(sets: DataFrame) -> np.ndarray:
    """How common the shingles of each slot are in all documents, as eighths of the count's logarithm."""

    def add(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS // PIECES, dtype=np.int64)
        for b in batches:
            for counts in b.column("counts").to_pylist():
                total += np.frombuffer(zlib.decompress(counts), dtype=np.int64)
        level = (8 * np.log2(1 + total)).astype(np.int16).tobytes()
        yield pa.RecordBatch.from_pydict({"piece": pa.array([key[0].as_py()], pa.int32()), "level": pa.array([level], pa.binary())})

    pieces = sets.where("piece is not null").select("piece", "counts").groupBy("piece").applyInArrow(add, "piece int, level binary")
    found = sorted(pieces.collect())
    return np.frombuffer(b"".join(p["level"] for p in found), dtype=np.int16) if found else np.zeros(SLOTS, np.int16)


def _filed(docs: DataFrame, level: np.ndarray) -> DataFrame:
    """Key, set id and a min-hash of the set, once per batch for equal sets."""
    sent = docs.sparkSession.sparkContext.broadcast(level)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen, keys, ids, least = set(), [], [], []
            for t in set(b.column(0).to_pylist()):
                s = shingle_set(t)
                if len(s) and (i := set_id(s)) not in seen:
                    seen.add(i)
                    keys.append(rare_shingles(s, sent.value))
                    ids.append(np.full(len(keys[-1]), i))
                    least.append(np.full(len(keys[-1]), s[0] & np.uint64(0x7FFFFFFF)).astype(np.int32))
            if keys:
                columns = [pa.array(np.concatenate(x)) for x in (keys, ids, least)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "node", "least"])

    return docs.mapInArrow(run, "key long, node long, least int")


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar: first by count vectors, then exactly.

    Whole sets are made again from ``texts`` (key, text), for the few that the vectors leave.
    """
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (points(b.column(k).to_pylist()) for k in (2, 3))
            near = similar(np.minimum(x, y).sum(axis=1), x.sum(axis=1), y.sum(axis=1))
            yield pa.RecordBatch.from_arrays([b.column(k).filter(pa.array(near)) for k in (0, 1)], names=["a", "b"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # A repeated key may bring a text of another set along.
            each = ((n, shingle_set(t)) for n, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
            rows = [(n, s.tobytes()) for n, s in each if len(s) and set_id(s) == n]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["node", "shingles"])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = []
            for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                near.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
            yield pa.RecordBatch.from_arrays([b.column(k).filter(pa.array(near)) for k in (0, 1)], names=["a", "b"])

    def both(pairs: DataFrame, sets: DataFrame, value: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")), end)
        return pairs.select("a", "b", f"{value}_a", f"{value}_b")

    near = stored(both(pairs, sets, "counts").mapInArrow(bounded, "a long, b long"), "near_pairs")
    ends = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(sets.join(ends, "node", "left_semi").select("node", "key"), "compared_sets")
    whole = texts.join(wanted, "key").select("node", "text").mapInArrow(read, "node long, shingles binary").dropDuplicates(["node"])
    return stored(both(near, stored(whole, "whole_sets"), "shingles").mapInArrow(exact, "a long, b long"), "similar_pairs")


def _part_pairs(at: DataFrame) -> DataFrame:
    """``part`` and each pair of parts ``i``, ``j`` to be joined, for the rows of blocks of over ``PART`` nodes.

    A component of more than ``PART`` nodes has parts of its own, which are not
    joined with each other; smaller ones share parts.
    """
    sizes = at.groupBy("key", "component").agg(F.count("*").alias("n"))
    slots = F.ceil(F.col("n") / PART).cast("int").alias("slots")
    large = stored(sizes.where(F.col("n") > PART).select("key", F.col("component").alias("owner"), slots), "large_components")
    shared = stored(sizes.where(F.col("n") <= PART).groupBy("key").agg(F.sum("n").alias("n")).select("key", slots), "shared_parts")
    name = lambda owner, slot: F.concat_ws(":", owner.cast("string"), slot.cast("string"))
    slot = F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot")
    parts = large.select("key", "owner", slot).unionByName(shared.select("key", F.lit(None).cast("long").alias("owner"), slot))
    parts = parts.select("key", "owner", name(F.col("owner"), F.col("slot")).alias("part"))
    one, two = (parts.select("key", F.col("owner").alias(f"owner_{x}"), F.col("part").alias(x)) for x in "ij")
    pairs = one.join(two, "key").where("i <= j and (owner_i is null or owner_j is null or owner_i != owner_j)")
    pairs = pairs.select("key", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("part"))
    placed = (
        at.join(large.withColumnRenamed("owner", "component").withColumnRenamed("slots", "own"), ["key", "component"], "left")
        .join(shared, "key", "left")
        .withColumn("slot", F.pmod(F.xxhash64("node"), F.coalesce("own", "slots")))
        .withColumn("part", name(F.when(F.col("own").isNotNull(), F.col("component")), F.col("slot")))
    )
    return placed.join(pairs, ["key", "part"]).select("key", "node", "component", "part", "i", "j")


def _cross_pairs(blocks: DataFrame, sets: DataFrame, found: DataFrame, likeliest: bool) -> tuple[DataFrame, DataFrame]:
    """Pairs of different components within a block that count vectors do not rule out, and the blocks left for a later search.

    Blocks inside one component need none, as components only grow, nor do those of two nodes, whose one pair is compared here.

    With ``likeliest``, only the pair of the highest bound for each node. Large
    blocks are joined in parts, each pair of parts on its own.
    """
    at = stored(blocks.select("key", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    mixed = at.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n")).where("x != y")
    mixed = stored(at.join(mixed.select("key", "n"), "key"), "mixed_blocks")
    within = lambda condition: mixed.where(condition).select("key", "node", "component")
    whole = within(F.col("n") <= PART).withColumns({c: F.lit("") for c in ("part", "i", "j")})
    joined = whole.unionByName(_part_pairs(within(F.col("n") > PART)))

    def cross(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("i", "ascending"), ("j", "ascending")])
        at = points(table["counts"].to_pylist())
        key, nodes, component = (table[c].to_numpy() for c in ("key", "node", "component"))
        # Parts by number: the own one, and the two that are joined.
        own, i, j = np.unique(np.concatenate([table[c].to_numpy() for c in ("part", "i", "j")]), return_inverse=True)[1].reshape(3, -1)
        edges = np.flatnonzero((key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])) + 1
        pairs = []
        for first, last in zip([0, *edges], [*edges, len(key)]):
            left, right = (first + np.flatnonzero(own[first:last] == side[first]) for side in (i, j))
            x = Boxes(at[left], component[left])
            y = x if i[first] == j[first] else Boxes(at[right], component[right])
            found = ((left[a] - first, right[b] - first, bound) for a, b, bound in box_join(x, y))
            if likeliest:
                found = [likeliest_pairs(last - first, found)]
            pairs += [(nodes[first + f[0]], nodes[first + f[1]]) for f in found]
        a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else np.empty((2, 0), np.int64)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).group_by(["a", "b"]).aggregate([])

    # Most blocks are small, so a task joins many of them in one call.
    calls = 1 + joined.count() // CALL
    dealt = joined.withColumn("call", F.pmod(F.xxhash64("key", "i", "j"), F.lit(calls)))
    pairs = dealt.join(sets.select("node", "counts"), "node").groupBy("call").applyInArrow(cross, "a long, b long")
    return pairs, mixed.where("n > 2").select("key", "node")


def similarity_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least 0.8; ``component_id`` is the smallest key that links lead to. Equal
    sets are linked; a document without words is linked with nothing. ``key`` is
    a long that is not null; rows that repeat it share a component. Other columns
    are ignored.
    """
    docs = docs.select(key, text)
    read = stored(_sets(docs, key), "shingle_sets")
    rows = read.where("piece is null").select(key, "n_shingles", "_set")
    # Dealt by key at once, which serves the window too.
    filed = _filed(docs.select(text), _levels(read)).repartition("key").groupBy("key", "node").agg(F.first("least").alias("least"))
    by_key = Window.partitionBy("key")
    first = F.min("node").over(Window.partitionBy("key", "least"))
    before = F.when(F.col("node") == first, F.lag("node").over(by_key.orderBy("least", "node"))).otherwise(first)
    # Shingles that the same sets share make one block, named by its members.
    size, members = F.count("*").over(by_key), F.bit_xor(F.xxhash64("node")).over(by_key)
    beside = filed.select("node", before.alias("before"), size.alias("n"), members.alias("members")).where("n > 1")
    beside = stored(beside.select("node", "before", F.xxhash64("n", "members").alias("key")), "neighbours")
    blocks = stored(beside.select("key", "node").distinct(), "blocks")

    # One document stands for each set.
    sets = stored(
        read.where("_set is not null").groupBy(F.col("_set").alias("node")).agg(F.min(key).alias("key"), F.first("counts").alias("counts")),
        "sets",
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Similar sets mostly share their min-hash. In each block a node is compared with the
    # first one of the same min-hash, and that one with the node before it. What most of
    # its blocks name counts. Links then form stars, whose components are found quickly.
    met = beside.where("before is not null").groupBy("node", "before").agg(F.count("*").alias("n"))
    pairs = met.groupBy("node").agg(F.max_by("before", F.struct("n", "before")).alias("b")).withColumnRenamed("node", "a")
    found = connected_components(_verified(pairs, sets, texts))
    # Then blocks that hold several components are searched: for the likeliest link of
    # each node, which joins most of what belongs together, and for all that is left.
    for likeliest in (True, False):
        pairs, blocks = _cross_pairs(blocks, sets, found, likeliest)
        found = merged_components(found, _verified(stored(pairs.distinct(), "cross_pairs"), sets, texts))
    # Keys meet components as one row per set, so a large class is not dealt to one task.
    placed = sets.select("node", "key").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    named = placed.join(least, "component").select(F.col("node").alias("_set"), "component_id")
    return rows.join(named, "_set", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
