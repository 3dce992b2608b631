"""Mixing sources to target sizes by a min-cost flow.

Documents are summed up by membership pattern, the set of sources they belong
to. A flow network routes each pattern's words to the quotas of its sources;
the first pass over a pattern is free and every further one costs more, so
repetition is used last and spread evenly. The flow of a pattern becomes a
number of whole copies plus a seeded selection of documents that get one more.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fewlabel.llm.common import words

Pattern = tuple[str | None, ...]


def share_targets(sizes: dict[str | None, int], weights: Sequence[float], repeats: int) -> dict[str | None, float]:
    """Split the total size over the sources by weight, at most ``repeats`` times a source's size.

    Sources go by code point with null last; the weights repeat along them. What
    a bound cuts off is shared out again among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in names if s in free and unit * weight[s] > repeats * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in free}
        for s in full:
            target[s] = float(repeats * sizes[s])
            left -= target[s]
            free.remove(s)
    return target


def route(capacity: dict[Pattern, int], quota: dict[str | None, int], repeats: int) -> dict[Pattern, int]:
    """Words that each pattern gives in the cheapest flow that fills the quotas as far as possible.

    Successive shortest paths. The k-th pass over a pattern costs k - 1 per word.
    """
    start, end = ("start",), ("end",)
    edges: list[list] = []  # to, capacity left, cost; the reverse edge is its neighbour
    at: dict[tuple, list[int]] = {}

    def edge(a: tuple, b: tuple, size: int, cost: int) -> None:
        for x, y, c, w in ((a, b, size, cost), (b, a, 0, -cost)):
            at.setdefault(x, []).append(len(edges))
            edges.append([y, c, w])

    for p, size in capacity.items():
        for k in range(repeats):
            edge(start, ("pattern", p), size, k)
        for s in p:
            edge(("pattern", p), ("source", s), size * repeats, 0)
    for s, size in quota.items():
        edge(("source", s), end, size, 0)
    while True:
        cost, came, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for i in at.get(x, ()):
                y, room, w = edges[i]
                if room and cost[x] + w < cost.get(y, 1 << 60):
                    cost[y], came[y] = cost[x] + w, i
                    queue.append(y)
        if end not in came:
            break
        path, x = [], end
        while x != start:
            path.append(came[x])
            x = edges[came[x] ^ 1][0]
        flow = min(edges[i][1] for i in path)
        for i in path:
            edges[i][1] -= flow
            edges[i ^ 1][1] += flow
    return {p: sum(edges[i ^ 1][1] for i in at[start] if edges[i][0] == ("pattern", p)) for p in capacity}


@dataclass(frozen=True)
class Mix:
    """Copies per pattern: a number for all its documents, and ranges that give one more.

    A range holds the documents whose seeded number lies from ``start`` up to
    ``stop`` and whose size is at most ``limit``.
    """

    plan: dict[Pattern, tuple[int, tuple[tuple[int, int, int], ...]]]
    seed: int

    def copies(self, sources: Column, size: Column, key: Column) -> Column:
        """How often the mix takes a document with this array of sources."""
        n = F.lit(0)
        drawn = draw(key, self.seed)
        for pattern, (whole, ranges) in self.plan.items():
            copies = F.lit(whole)
            for start, stop, limit in ranges:
                copies = copies + ((drawn >= start) & (drawn < stop) & (size <= limit)).cast("int")
            n = F.when(_text(sources) == _written(pattern), copies).otherwise(n)
        return n


def draw(key: Column, seed: int) -> Column:
    """A seeded number below 2**32 for each key."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 32)


def _text(sources: Column) -> Column:
    """A pattern as text: length-prefixed names in order, so that no two are alike."""
    name = lambda s: F.when(s.isNull(), "-").otherwise(F.concat(F.length(s), F.lit(":"), s))
    return F.array_join(F.transform(F.array_sort(F.array_distinct(sources)), name), ",")


def _written(pattern: Iterable[str | None]) -> str:
    return ",".join("-" if s is None else f"{len(s)}:{s}" for s in pattern)


def sized(docs: DataFrame, sources: Column, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``size`` (words of the whole text) and ``sources`` (sorted, distinct)."""
    return docs.select(*keep, F.size(words(F.col(text))).cast("long").alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources"))


def source_sizes(rows: DataFrame) -> dict[str | None, int]:
    """Words per source; a document counts in each of its sources."""
    each = rows.groupBy("sources").agg(F.sum("size").alias("size")).select(F.explode("sources").alias("source"), "size")
    return {r["source"]: r["size"] for r in each.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def plan_mix(rows: DataFrame, targets: dict[str | None, float], key: str = "doc_id", repeats: int = 3, seed: int = 11) -> Mix:
    """Fit the mix on the rows of ``sized`` to a target size per source.

    Only sums by pattern reach the driver. The documents that get one more copy
    are those whose seeded number lies below a stop. The first one that no
    longer fits is passed over, and further ranges fill the gap with smaller
    documents until it is under a thousandth of the pattern's words. Where none
    are left, small ones are taken once more, within ``repeats``. Documents
    without words are always taken once.
    """
    capacity = {tuple(r["sources"]): r["size"] for r in rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    flow = route(capacity, {s: round(t) for s, t in targets.items()}, repeats)
    whole = {p: min(flow[p] // size, repeats) if size else 1 for p, size in capacity.items()}
    need = {p: flow[p] - whole[p] * size for p, size in capacity.items() if size and whole[p] < repeats}
    numbered = rows.select(_text(F.col("sources")).alias("pattern"), "size", draw(F.col(key), seed).alias("drawn"))
    ranges: dict[Pattern, list[tuple[int, int, int]]] = {p: [] for p in capacity}
    start, laps = dict.fromkeys(need, 0), {p: whole[p] + 1 for p in need}
    for _ in range(8):
        limit = {p: n if ranges[p] else capacity[p] for p, n in need.items() if 1000 * n > flow[p] and start[p] < 1 << 32}
        if not limit:
            break
        for p, (stop, got) in _stops(numbered, limit, start, need).items():
            ranges[p].append((start[p], stop, limit[p]))
            start[p] = stop + 1
            need[p] -= got
            if stop == 1 << 32 and laps[p] < repeats:
                start[p], laps[p] = 0, laps[p] + 1
    return Mix({p: (whole[p], tuple(ranges[p])) for p in capacity}, seed)


def _stops(numbered: DataFrame, limit: dict, start: dict, need: dict) -> dict[Pattern, tuple[int, int]]:
    """Per pattern, the number up to which documents from ``start`` on fit into ``need``, and their size.

    Sizes are summed over ever finer ranges of numbers, 256 at a time, so no
    task sorts or gathers the documents of a pattern.
    """
    at, got, stops = dict.fromkeys(limit, 0), dict.fromkeys(limit, 0), {}
    for shift in (24, 16, 8, 0):
        inside = F.lit(False)
        for p in at:
            of = (F.col("pattern") == _written(p)) & (F.col("drawn") >= start[p]) & (F.col("size") <= limit[p])
            inside = inside | (of & (F.shiftright("drawn", shift + 8) == at[p]))
        step = F.shiftright("drawn", shift).alias("range")
        sums: dict[str, dict[int, int]] = {}
        for r in numbered.where(inside).groupBy("pattern", step).agg(F.sum("size").alias("size")).collect():
            sums.setdefault(r["pattern"], {})[r["range"]] = r["size"]
        for p in list(at):
            for k, size in sorted(sums.get(_written(p), {}).items()):
                if got[p] + size > need[p]:
                    at[p] = k
                    break
                got[p] += size
            else:  # all of them fit
                stops[p] = (at.pop(p) + 1) << (shift + 8)
    return {p: (stops.get(p, at.get(p)), got[p]) for p in limit}
