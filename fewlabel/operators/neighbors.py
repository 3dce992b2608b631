"""Exact nearest-pool-row search without comparing every probe to every row.

The pool is cut into cells around a few pivot rows (a seeded sample of the
pool). Each pool row joins the cell of its nearest pivot, and each cell
records its radius, the largest distance of a member to its pivot. For a
probe ``q`` the distance to any pivot still in the pool is an upper bound
``ub`` on the nearest distance, and by the triangle inequality no member of
cell ``c`` lies closer than ``d(q, pivot_c) - radius_c``. A probe is joined
only to the cells whose bound does not exceed ``ub``, by an equi-join on the
cell id, and the exact distances of those pairs are reduced with a partial
(map-side) minimum per probe. The answer is exact, including ties, which go
to the lower pool id.

Pool rows with an infinite or missing feature are kept out of the cells:
their distances are never finite, so they can only win for a probe whose own
distances are all non-finite. Such probes are matched in a small fallback
cell holding the lowest-id finite row and the non-finite rows below it.

Absolute-cosine distance ``1 - |cos|`` is not a metric, but it equals
``min(|q̂ - x̂|², |q̂ + x̂|²) / 2`` for unit vectors, so its cells are built in
the Euclidean space of unit vectors and bounded with both signs of ``q̂``.

Pair distances of the built-in metrics are computed by the NumPy kernel of
:mod:`fewlabel.operators.pair_kernel` inside tasks; a user metric is a Spark
expression evaluated on joined pairs. Either way the probe side is shipped
to every task only below the session's broadcast threshold (checked by a
bounded read), and otherwise shuffled on a grid of cells and buckets.

What reaches the driver is bounded: pivot vectors, cell radii and sizes,
and a probe side under the broadcast threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Callable, Iterable

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from fewlabel.functions import distance as D
from fewlabel.functions.literals import double_matrix
from fewlabel.operators import pair_kernel as K
from fewlabel.operators.pair_kernel import KERNEL_METRICS

from fewlabel.operators.regions import nearest_by_region, with_carried

# Tasks run the kernel module shipped with the job, so executors need only
# NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(K)
from fewlabel.functions.random import seeded_key

PairFn = Callable[..., Column]

ROWS_PER_CELL = 1024
MAX_CELLS = 256
FALLBACK_CELL = -1
_SLACK = 1e-9
# Rows per side of one kernel group when the probe side is shuffled.
GROUP_ROWS = 20_000
# Up to so many probes, ``nearest`` reads the pool in place.
FEW_PROBES = 500
# Broadcast limit for the probe side when the session sets none.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (0 when disabled)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if raw is None:
        return DEFAULT_BROADCAST_BYTES
    raw = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            value = int(raw[: -len(suffix)]) * units[suffix]
            break
    else:
        value = int(raw) if raw.lstrip("-").isdigit() else DEFAULT_BROADCAST_BYTES
    return max(0, value)


@dataclass(frozen=True)
class Metric:
    """A pairwise distance; ``triangle`` says whether it obeys the triangle
    inequality, which the cell pruning needs."""

    name: str
    pair: PairFn
    triangle: bool = True


def metric_by_name(name) -> Metric:
    if isinstance(name, Metric):
        return name
    key = {"euclidean": "l2", "l1": "manhattan", "cos": "cosine"}.get(str(name).lower(), str(name).lower())
    if key not in D.PAIR_DISTANCES:
        raise ValueError(f"unknown distance {name!r}; known: {sorted(D.PAIR_DISTANCES)}")
    return Metric(key, D.PAIR_DISTANCES[key], True)


def custom_metric(fn: PairFn, name: str = "custom", triangle: bool = False) -> Metric:
    """Wrap a user distance ``fn(a, b) -> Column``. Every probe is compared with
    every pool row, unless ``triangle=True`` promises that the distance obeys
    the triangle inequality, which lets the search rule out cells."""

    def pair(a, b, dim=None):
        return fn(a, b)

    return Metric(name, pair, triangle)


@dataclass
class PoolIndex:
    """Cells over a pool, reusable while rows are taken out of the pool."""

    metric: Metric
    dim: int | None
    id_col: str
    features: str
    cells: DataFrame  # pool rows with ``_cell``
    pivot_ids: list = field(default_factory=list)
    pivot_vectors: list = field(default_factory=list)  # raw vectors
    pivot_index_vectors: list = field(default_factory=list)  # space the cells live in
    pivot_excl: list = field(default_factory=list)
    radii: list = field(default_factory=list)
    cell_sizes: dict = field(default_factory=dict)  # pool rows per cell
    exclude_col: str | None = None

    @property
    def n_cells(self) -> int:
        return len(self.pivot_ids)

    # ------------------------------------------------------------------ build
    @classmethod
    def build(
        cls,
        pool: DataFrame,
        metric="l2",
        *,
        id_col: str = "id",
        features: str = "features",
        dim: int | None = None,
        exclude_col: str | None = None,
        rows_per_cell: int = ROWS_PER_CELL,
        max_cells: int = MAX_CELLS,
        seed: int = 0,
    ) -> "PoolIndex":
        m = metric_by_name(metric) if not isinstance(metric, Metric) else metric
        cosine = m.name == "cosine"
        feats = F.col(features)
        finite = D.all_finite(feats)
        pool = pool.withColumn("_finite", finite)
        if cosine:
            # Unit vectors are computed once per row and kept with the cells.
            pool = _with_unit(pool, feats, dim, "_unit")
        pool = pool.persist()
        stats = pool.agg(
            F.count(F.when(F.col("_finite"), 1)).alias("n"),
            F.min(F.when(F.col("_finite"), F.col(id_col))).alias("first_id"),
        ).first()
        n_finite, first_id = int(stats["n"]), stats["first_id"]

        n_cells = 0
        if n_finite > 0:
            n_cells = max(1, min(max_cells, math.ceil(n_finite / rows_per_cell))) if m.triangle else 1

        extra = [exclude_col] if exclude_col else []
        pivots = []
        if n_cells:
            pivots = (
                pool.where("_finite")
                .orderBy(seeded_key(seed, 0, "pivot", F.col(id_col)), F.col(id_col))
                .select(id_col, features, *extra)
                .limit(n_cells)
                .collect()
            )
        pivot_ids = [r[0] for r in pivots]
        pivot_vectors = [list(r[1]) for r in pivots]
        pivot_excl = [r[2] for r in pivots] if exclude_col else []
        if cosine:
            pivot_index = [_unit(v) for v in pivot_vectors]
        else:
            pivot_index = pivot_vectors

        index_feats = F.col("_unit") if cosine else feats
        index_pair = D.l2 if cosine else m.pair
        if n_cells and m.name in KERNEL_METRICS and m.pair is D.PAIR_DISTANCES.get(m.name):
            # Built-in metrics: the kernel assigns cells, one matrix product
            # of each batch of rows with the pivots.
            fin = pool.where("_finite")
            out = StructType(fin.schema.fields + [StructField("_cell", IntegerType()), StructField("_r", DoubleType())])
            shipped = pool.sparkSession.sparkContext.broadcast(np.asarray(pivot_index, dtype=np.float64))
            vector = "_unit" if cosine else features
            finite_rows = fin.mapInPandas(
                K.pivot_cells(shipped, "l2" if cosine else m.name, vector, len(pivot_index[0])), out
            )
        elif n_cells:
            P = double_matrix(pivot_index)
            dists = F.transform(P, lambda p: index_pair(index_feats, p, None))
            nearest = F.array_min(dists)
            cell = F.array_position(dists, nearest).cast("int") - 1
            finite_rows = pool.where("_finite").withColumn("_dists", dists).select(
                "*", cell.alias("_cell"), nearest.alias("_r")
            ).drop("_dists")
        else:
            finite_rows = pool.where("_finite").select(
                "*", F.lit(0).alias("_cell"), F.lit(0.0).alias("_r")
            )

        # Fallback cell: lowest-id finite row and the non-finite rows below it
        # (all non-finite rows when there is no finite one).
        nonfinite = pool.where(~F.col("_finite"))
        if first_id is not None:
            fb = nonfinite.where(F.col(id_col) < F.lit(first_id)).unionByName(
                pool.where(F.col("_finite") & (F.col(id_col) == F.lit(first_id)))
            )
        else:
            fb = nonfinite
        fb = fb.select("*", F.lit(FALLBACK_CELL).alias("_cell"), F.lit(None).cast("double").alias("_r"))

        cells = finite_rows.unionByName(fb).drop("_finite")
        cells = cells.persist()
        radii = [0.0] * n_cells
        sizes = {}
        for r in cells.groupBy("_cell").agg(F.max("_r").alias("r"), F.count(F.lit(1)).alias("n")).collect():
            sizes[r["_cell"]] = int(r["n"])
            if r["_cell"] >= 0:
                radii[r["_cell"]] = float(r["r"])
        pool.unpersist()
        return cls(
            metric=m,
            dim=dim,
            id_col=id_col,
            features=features,
            cells=cells,
            pivot_ids=pivot_ids,
            pivot_vectors=pivot_vectors,
            pivot_index_vectors=pivot_index,
            pivot_excl=pivot_excl,
            radii=radii,
            cell_sizes=sizes,
            exclude_col=exclude_col,
        )

    def release(self) -> None:
        self.cells.unpersist()

    # ----------------------------------------------------------------- search
    def candidate_cells(self, probes: DataFrame, removed_ids: Iterable = (), max_probe_cells: int | None = None) -> DataFrame:
        """Probes with one row per cell that may hold their nearest row.

        With ``max_probe_cells`` the search is approximate: each probe scans
        only that many cells, those whose pivots are nearest.
        """
        q = F.col(self.features)
        dim = self.dim
        m = self.metric
        removed = set(removed_ids)
        n = self.n_cells
        finite = D.all_finite(q)
        if m.name == "cosine":
            probes = _with_unit(probes, q, dim, "_qu")
        if n == 0:
            return probes.withColumn("_cell", F.lit(FALLBACK_CELL))

        if m.name == "cosine":
            qi = F.col("_qu")
            qn = F.transform(qi, lambda x: -x)
            Pi = double_matrix(self.pivot_index_vectors)
            d_pos = F.transform(Pi, lambda p: D.l2(qi, p))
            d_neg = F.transform(Pi, lambda p: D.l2(qn, p))
            true_d = F.transform(Pi, lambda p: D.abs_cosine_distance_of_units(qi, p))
        else:
            Pi = double_matrix(self.pivot_index_vectors)
            d_pos = F.transform(Pi, lambda p: m.pair(q, p, None))
            d_neg = None
            true_d = d_pos

        # Upper bound: distances to pivots that are still in the pool and
        # allowed for this probe.
        usable = [pid not in removed for pid in self.pivot_ids]
        usable_col = F.array(*[F.lit(u) for u in usable])
        allowed = usable_col
        if self.exclude_col:
            excl = F.array(*[F.lit(v) for v in self.pivot_excl])
            allowed = F.zip_with(
                usable_col, excl, lambda u, e: u & ~F.coalesce(e == F.col(self.exclude_col), F.lit(False))
            )
        ub = F.array_min(
            F.filter(
                F.zip_with(true_d, allowed, lambda d, a: F.when(a, d)),
                lambda d: d.isNotNull(),
            )
        )
        R = F.array(*[F.lit(float(r)) for r in self.radii])
        idx = F.sequence(F.lit(0), F.lit(n - 1))

        def lower_bound(j):
            r = F.element_at(R, j + 1)
            gap_pos = F.greatest(F.element_at(F.col("_dpos"), j + 1) - r, F.lit(0.0))
            if d_neg is None:
                return gap_pos
            gap_neg = F.greatest(F.element_at(F.col("_dneg"), j + 1) - r, F.lit(0.0))
            return F.least(gap_pos * gap_pos, gap_neg * gap_neg) / 2.0

        with_d = probes.withColumn("_finite_q", finite).withColumn("_dpos", d_pos)
        if d_neg is not None:
            with_d = with_d.withColumn("_dneg", d_neg)
        with_d = with_d.withColumn("_ub", ub)
        limit = F.col("_ub") * (1.0 + _SLACK) + _SLACK
        if max_probe_cells:
            ranked = F.array_sort(F.transform(idx, lambda j: F.struct(F.element_at(F.col("_dpos"), j + 1).alias("d"), j.alias("j"))))
            cand = F.transform(F.slice(ranked, 1, int(max_probe_cells)), lambda x: x["j"])
        else:
            cand = F.filter(idx, lambda j: F.col("_ub").isNull() | (lower_bound(j) <= limit))
        cells = F.when(F.col("_finite_q"), cand).otherwise(F.array(F.lit(FALLBACK_CELL)))
        out = with_d.withColumn("_cell", F.explode(cells))
        return out.drop("_finite_q", "_dpos", "_dneg", "_ub")

    def search(
        self,
        probes: DataFrame,
        probe_keys: list[str],
        *,
        removed_ids: Iterable = (),
        removed: DataFrame | None = None,
        carry: list[str] = (),
        pair_filter: Callable[[], Column] | None = None,
        max_probe_cells: int | None = None,
        broadcast_bytes: int | None = None,
    ) -> DataFrame:
        """Nearest pool row per probe key.

        ``probes`` holds ``probe_keys`` and the feature column; ``removed``
        (or ``removed_ids``) are pool ids no longer available. Output:
        ``probe_keys, source_id, distance`` and the pool columns in
        ``carry``, prefixed ``source_``.

        The pairs are reduced in two passes over the pool, each a map-side
        join followed by a partial (map-side) aggregation, so only one
        partial row per probe and map task is shuffled, never the pairs:
        the least distance per probe, then the least pool id at that
        distance.
        """
        removed_ids = list(removed_ids)
        probe_keys = list(probe_keys)
        pcols = list(dict.fromkeys([*probe_keys, self.features] + ([self.exclude_col] if self.exclude_col else [])))
        # The probe side (probes x candidate cells) is read by both passes;
        # it is small next to the pool, so it is kept materialized.
        p = self.candidate_cells(probes.select(*pcols), removed_ids, max_probe_cells)
        pool = self.cells
        if removed is not None:
            pool = pool.join(F.broadcast(removed.select(F.col(self.id_col))), self.id_col, "left_anti")
        elif removed_ids:
            pool = pool.where(~F.col(self.id_col).isin(removed_ids))
        cosine = self.metric.name == "cosine"
        unit = ["_unit"] if cosine else []
        cols = list(dict.fromkeys([self.id_col, self.features, "_cell", *unit] + ([self.exclude_col] if self.exclude_col else [])))
        s = pool.select(*cols)

        limit = broadcast_bytes if broadcast_bytes is not None else _broadcast_limit(probes.sparkSession)
        vector_bytes = 8 * (self.dim or 64)
        if self._kernel_metric() and pair_filter is None:
            return self._search_kernel(p, s, probe_keys, pool, carry, limit // (64 + vector_bytes))
        p = p.persist()
        n_probe_cells = p.count()

        # Join strategy, fixed from the measured probe side: broadcast it
        # when its estimated size is under the limit (the pool is then read
        # in place), else a shuffle join on (cell, bucket), where each cell's
        # pool rows are spread over several buckets and each probe is copied
        # to every bucket of its cells, so a big cell is not one task.
        if n_probe_cells * (64 + vector_bytes * (2 if cosine else 1)) <= limit:
            buckets = 0
        else:
            parts = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            buckets = max(1, math.ceil(2 * parts / max(1, self.n_cells + 1)))

        def pairs(probe_side: DataFrame, extra: list[str]) -> DataFrame:
            ps = probe_side.alias("p")
            ss = s.alias("s")
            keys = [F.col("p._cell") == F.col("s._cell")]
            if buckets:
                ps = ps.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).alias("p")
                ss = ss.withColumn("_b", F.pmod(F.xxhash64(F.col(self.id_col)), F.lit(buckets)).cast("int")).alias("s")
                keys.append(F.col("p._b") == F.col("s._b"))
            else:
                ps = F.broadcast(ps).alias("p")
            cond = keys[0]
            for k in keys[1:]:
                cond = cond & k
            if self.exclude_col:
                cond = cond & ~F.coalesce(
                    F.col(f"p.{self.exclude_col}") == F.col(f"s.{self.exclude_col}"), F.lit(False)
                )
            joined = ps.join(ss, cond)
            if pair_filter is not None:
                joined = joined.where(pair_filter())
            if cosine:
                d = D.abs_cosine_distance_of_units(F.col("p._qu"), F.col("s._unit"), self.dim)
            else:
                d = self.metric.pair(F.col(f"p.{self.features}"), F.col(f"s.{self.features}"), self.dim)
            return joined.select(
                *[F.col(f"p.{k}").alias(k) for k in probe_keys + extra],
                F.col(f"s.{self.id_col}").alias("source_id"),
                d.alias("distance"),
            )

        # Pass 1: least distance per probe. Spark orders NaN above every
        # number, so NaN distances only win when a probe has nothing else.
        best = pairs(p, []).groupBy(*probe_keys).agg(F.min("distance").alias("_dmin"))
        # Pass 2: least pool id among the pairs at that distance (the same
        # expression, so the same value). A null minimum means every
        # distance of the probe is null.
        p2 = p.join(best, probe_keys)
        at_best = pairs(p2, ["_dmin"]).where(
            (F.col("distance") <= F.col("_dmin")) | F.col("_dmin").isNull()
        )
        won = at_best.groupBy(*probe_keys).agg(F.min("source_id").alias("source_id"), F.first("_dmin").alias("distance"))
        return self._with_carry(won, probe_keys, pool, carry, buckets == 0)


    def _kernel_metric(self) -> bool:
        name = self.metric.name
        return name in KERNEL_METRICS and self.metric.pair is D.PAIR_DISTANCES.get(name)

    def _search_kernel(self, p, s, probe_keys, pool, carry, max_shipped: int) -> DataFrame:
        """Nearest pool row per probe with the NumPy pair kernel.

        With a small probe side it is shipped to every task (a broadcast of
        checked size) and the pool is read in place, with no shuffle. Else
        both sides are shuffled on a grid of (cell, pool bucket, probe
        bucket) and each group is one kernel call; the bucket counts keep
        every group under ``GROUP_ROWS`` rows per side, so a huge cell or a
        crowd of probes in one cell is spread over many tasks. Either way
        each task yields one candidate per probe row, and a small
        aggregation keeps the best per probe.
        """
        spark = p.sparkSession
        cosine = self.metric.name == "cosine"
        metric = self.metric.name
        ex = self.exclude_col
        id_type = s.schema[self.id_col].dataType

        def side(df, vec, ids):
            return df.select(
                *ids,
                "_cell",
                F.col(vec).alias("_v"),
                (F.col(vec).isNull() | F.exists(F.col(vec), lambda v: v.isNull())).alias("_null"),
                (F.col(ex).cast("string") if ex else F.lit(None).cast("string")).alias("_ex"),
            )

        pk = side(p, "_qu" if cosine else self.features, probe_keys)
        sk = side(s, "_unit" if cosine else self.features, [F.col(self.id_col).cast("long").alias("_sid")])
        key_fields = [p.schema[k] for k in probe_keys]
        schema = StructType(key_fields + [
            StructField("_c", IntegerType()), StructField("_d", DoubleType()), StructField("_sid", LongType())
        ])
        dim = self.dim

        # At most ``max_shipped`` probe rows are shipped; one more row read
        # means the probe side is too big for that.
        pdf = pk.limit(max_shipped + 1).toPandas() if max_shipped > 0 else None
        small_probes = pdf is not None and len(pdf) <= max_shipped
        if small_probes:
            if len(pdf) == 0:
                return self._empty_result(spark, probe_keys, key_fields, id_type, carry, pool)
            d0 = dim or K.first_len(pdf["_v"])
            shipped = spark.sparkContext.broadcast(K.ship_probes(pdf, probe_keys, d0))
            partial = sk.mapInPandas(K.pool_scan(shipped, metric, d0), schema)
        else:
            pk = pk.persist()
            probe_max = max([r[1] for r in pk.groupBy("_cell").count().collect()] or [0])
            pool_max = max(self.cell_sizes.values() or [0])
            nb = max(1, math.ceil(pool_max / GROUP_ROWS))
            npb = max(1, math.ceil(probe_max / GROUP_ROWS))
            grid = ["_cell", "_b", "_pb"]
            pg = pk.withColumn("_pb", F.pmod(F.xxhash64(*probe_keys), F.lit(npb)).cast("int")).withColumn(
                "_b", F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))
            )
            sg = sk.withColumn("_b", F.pmod(F.xxhash64("_sid"), F.lit(nb)).cast("int")).withColumn(
                "_pb", F.explode(F.sequence(F.lit(0), F.lit(npb - 1)))
            )
            fn = K.group_pairs(metric, dim, list(probe_keys), schema.fieldNames())
            partial = pg.groupBy(*grid).cogroup(sg.groupBy(*grid)).applyInPandas(fn, schema)

        # Struct order is class, then distance, then id: the exact winner.
        w = partial.groupBy(*probe_keys).agg(F.min(F.struct("_c", "_d", "_sid")).alias("_w"))
        won = w.select(
            *probe_keys,
            F.col("_w._sid").cast(id_type).alias("source_id"),
            F.when(F.col("_w._c") == 0, F.col("_w._d"))
            .when(F.col("_w._c") == 1, F.lit(float("nan")))
            .alias("distance"),
        )
        return self._with_carry(won, probe_keys, pool, carry, small_probes)

    def _with_carry(self, won, probe_keys, pool, carry, small: bool = True) -> DataFrame:
        """Attach the ``carry`` columns of each winning pool row.

        Only pool rows that won are looked up: the winning ids (one per
        probe; broadcast when the probe side was small) semi-join the pool,
        so the pool itself is never shuffled.
        """
        if not carry:
            return won.select(*probe_keys, "source_id", "distance")
        ids = won.select(F.col("source_id").alias("_wid")).distinct()
        hit = pool.join(F.broadcast(ids) if small else ids, F.col(self.id_col) == F.col("_wid"), "left_semi")
        extra = hit.select(
            F.col(self.id_col).alias("source_id"), *[F.col(c).alias(f"source_{c}") for c in carry]
        ).dropDuplicates(["source_id"])
        return won.join(extra, "source_id").select(
            *probe_keys, "source_id", "distance", *[f"source_{c}" for c in carry]
        )

    def _empty_result(self, spark, probe_keys, key_fields, id_type, carry, pool) -> DataFrame:
        schema = StructType(key_fields + [StructField("source_id", id_type), StructField("distance", DoubleType())])
        return self._with_carry(spark.createDataFrame([], schema), probe_keys, pool, carry)



def _with_unit(df: DataFrame, vector: Column, dim: int | None, name: str) -> DataFrame:
    """Adds the unit vector of ``vector``, its length computed once per row."""
    return df.withColumn("_len", D.norm(vector, dim)).withColumn(
        name, D.normalized(vector, dim, F.col("_len"))
    ).drop("_len")


def _unit(v):
    n = math.sqrt(sum(x * x for x in v))
    return [x / n for x in v] if n > 0 else list(v)


def nearest(
    probes: DataFrame,
    pool: DataFrame,
    metric="l2",
    *,
    probe_keys=("probe_id",),
    id_col: str = "id",
    features: str = "features",
    dim: int | None = None,
    carry=(),
    exclude_col: str | None = None,
    **build_args,
) -> DataFrame:
    """Nearest pool row for every probe (see the module notes).

    Many probes are searched by regions (:mod:`fewlabel.operators.regions`),
    whose work grows little faster than the input. For few probes one pass over
    the pool costs less than dealing it into regions.
    """
    if dim and not build_args and (callable(metric) or metric_by_name(metric).name in KERNEL_METRICS):
        kernel = metric if callable(metric) else metric_by_name(metric).name
        probes = probes.persist()
        if callable(metric) or probes.limit(FEW_PROBES + 1).count() > FEW_PROBES:
            won = nearest_by_region(probes, pool, kernel, probe_keys=probe_keys, id_col=id_col, features=features, dim=dim,
                                    exclude_col=exclude_col)
            return with_carried(won, pool, id_col, carry)
    index = PoolIndex.build(
        pool, metric, id_col=id_col, features=features, dim=dim, exclude_col=exclude_col, **build_args
    )
    return index.search(probes, list(probe_keys), carry=list(carry))
