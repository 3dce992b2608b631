"""Seeded exact-size splits, samples and orders.

Every draw orders rows by :func:`fewlabel.functions.random.seeded_key` and
keeps the first ``k`` per group. A top-``k`` per group is written as
``row_number() <= k``, which Spark plans with a partial per-partition limit
before the shuffle, so a group as large as a third of the table sends at
most ``k`` rows per map task to the final ranking. Only the small chosen sets
are joined back to the full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fewlabel.functions.random import seeded_key
from fewlabel.session import checkpoint_root, ensure_top_k_limit

# Joining back a chosen set is a broadcast when it holds at most this many rows;
# its size is known from the parameters before any data is read.
BROADCAST_ROWS = 2_000_000


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, with their rank."""
    ensure_top_k_limit(SparkSession.getActiveSession(), k)
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _maybe_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def repeat_splits(
    rows: DataFrame,
    *,
    iterations: int,
    test: int,
    train: int,
    population: int,
    seed: int,
    id_col: str = "details_id",
    first_iteration: int = 0,
    carry=(),
) -> DataFrame:
    """Roles of every row in each iteration, drawn independently.

    Per iteration the rows are ordered by ``seeded_key(seed, iteration,
    'split', id)``: the first ``test`` are 'test', the next ``train``
    'seed', the rest 'pool'. Among the pool rows the first ``population``
    by ``seeded_key(..., 'population', id)`` have ``in_population`` true.
    Output: ``iteration, <id_col>, role, in_population`` and the ``carry``
    columns, which ride along the explode instead of being joined back.
    """
    its = F.sequence(F.lit(first_iteration), F.lit(first_iteration + iterations - 1))
    exploded = rows.select(F.explode(its).alias("iteration"), id_col, *carry)
    chosen_n = test + train
    chosen = top_k_per_group(
        exploded.select("iteration", id_col).withColumn("_u", seeded_key(seed, F.col("iteration"), "split", F.col(id_col))),
        ["iteration"],
        ["_u", id_col],
        chosen_n,
        "_split_rank",
    ).select("iteration", id_col, "_split_rank")
    # Population: the first `population` non-chosen rows by the population key.
    # Taking the first chosen_n + population by that key and dropping the
    # chosen ones leaves at least `population` pool rows whenever they exist.
    pop_cand = top_k_per_group(
        exploded.select("iteration", id_col).withColumn("_v", seeded_key(seed, F.col("iteration"), "population", F.col(id_col))),
        ["iteration"],
        ["_v", id_col],
        chosen_n + population,
        "_pop_rank",
    ).select("iteration", id_col, "_v")
    pop = top_k_per_group(
        pop_cand.join(chosen, ["iteration", id_col], "left_anti"),
        ["iteration"],
        ["_v", id_col],
        population,
        "_r",
    ).select("iteration", id_col, F.lit(True).alias("_in_pop"))
    small = iterations * (chosen_n + population)
    out = (
        exploded.join(_maybe_broadcast(chosen, small), ["iteration", id_col], "left")
        .join(_maybe_broadcast(pop, small), ["iteration", id_col], "left")
        .select(
            F.col("iteration").cast("int").alias("iteration"),
            id_col,
            F.when(F.col("_split_rank") <= test, "test")
            .when(F.col("_split_rank").isNotNull(), "seed")
            .otherwise("pool")
            .alias("role"),
            F.coalesce(F.col("_in_pop"), F.lit(False)).alias("in_population"),
            *carry,
        )
    )
    return out


def split_target(rows: DataFrame, *, test: int, train: int, seed: int, id_col: str = "details_id", iteration: int = 0) -> DataFrame:
    """One iteration's roles: exactly ``test`` 'test', ``train`` 'seed', the
    rest 'pool' (all rows are 'test' first when there are fewer)."""
    return repeat_splits(
        rows, iterations=1, test=test, train=train, population=0, seed=seed, id_col=id_col, first_iteration=iteration
    ).select(id_col, "role")


def sample_rows(rows: DataFrame, *, size: int, seed: int, salt: str = "population", id_col: str = "details_id", iteration: int = 0) -> DataFrame:
    """Exact-size uniform sample without replacement (all rows if fewer)."""
    ensure_top_k_limit(SparkSession.getActiveSession(), size)
    return (
        rows.select(id_col)
        .orderBy(seeded_key(seed, iteration, salt, F.col(id_col)), F.col(id_col))
        .limit(size)
    )


def shuffle_order(rows: DataFrame, *, seed: int, id_col: str = "details_id", salt: str = "pool", iteration: int = 0) -> DataFrame:
    """A seeded permutation 1..n of the rows, as ``pool_order``.

    A global rank needs one total order; Spark range-partitions by the
    sort key (sampling the key distribution first), sorts each range in
    parallel and numbers rows by partition offsets, so no single task holds
    the whole table.
    """
    keyed = rows.select(id_col, seeded_key(seed, iteration, salt, F.col(id_col)).alias("_k"))
    ordered = keyed.orderBy("_k", id_col)
    # zipWithIndex-style numbering over the sorted ranges, without a global window.
    # Partition ids and positions are only stable for one materialization, so
    # the numbered rows are checkpointed to the shared checkpoint folder
    # before the per-partition counts are taken.
    checkpoint_root(rows.sparkSession)
    numbered = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_pos").alias("_p0"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return numbered.join(F.broadcast(offsets), "_pid").select(
        id_col, (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).cast("long").alias("pool_order")
    )


def take_next(order: DataFrame, budget: int, id_col: str = "details_id") -> DataFrame:
    """The rows a baseline acquires: ``pool_order`` 1..min(budget, n) as step."""
    return order.where(F.col("pool_order") <= budget).select(
        F.col("pool_order").cast("int").alias("step"), id_col
    )


def holdout_rounds(seed_rows: DataFrame, *, rounds: int, seed: int, id_col: str = "details_id", fraction: float = 0.2) -> DataFrame:
    """Repeated holdout: per round, ``floor(fraction * n)`` seed rows validate.

    Output: ``round, <id_col>, is_validation``. An empty validation side is
    an error, since the holdout score would be undefined.
    """
    n = seed_rows.count()
    k = int(n * fraction + 1e-9)
    if k < 1:
        raise ValueError(f"a holdout of {fraction:.0%} of {n} seed rows is empty")
    ids = seed_rows.select(id_col)
    exploded = ids.select(F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"), id_col)
    val = top_k_per_group(
        exploded.withColumn("_u", seeded_key(seed, F.col("round"), "holdout", F.col(id_col))),
        ["round"],
        ["_u", id_col],
        k,
        "_r",
    ).select("round", id_col, F.lit(True).alias("_v"))
    return exploded.join(_maybe_broadcast(val, rounds * k), ["round", id_col], "left").select(
        F.col("round").cast("int").alias("round"),
        id_col,
        F.coalesce(F.col("_v"), F.lit(False)).alias("is_validation"),
    )


def extend_holdout(splits: DataFrame, acquired: DataFrame, id_col: str = "details_id") -> DataFrame:
    """Add every acquired row to the training side of every round."""
    rounds = splits.select("round").distinct()
    # One row per (round, acquired id): rounds are few, so each acquired row
    # is repeated through a generator over the round list, not a join.
    round_list = sorted(int(r[0]) for r in rounds.collect())
    extra = acquired.select(
        F.explode(F.array(*[F.lit(r).cast("int") for r in round_list])).alias("round"),
        id_col,
        F.lit(False).alias("is_validation"),
    ) if round_list else splits.limit(0)
    return splits.unionByName(extra)
