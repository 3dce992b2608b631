"""Domain selection, pool resolution and capacity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fewlabel.operators.cleaning import domain_key, is_wanted, same_domain, trimmed

T2T_NAMES = ("t2t", "target_to_target", "target_2_target")


def wanted_rows(clean: DataFrame, wanted=None) -> DataFrame:
    """Clean rows whose category is a wanted crop (trimmed, case ignored)."""
    return clean.where(is_wanted("category", wanted) if wanted else is_wanted("category"))


def target_rows(clean: DataFrame, target: str) -> DataFrame:
    """Rows whose trimmed domain equals ``target`` ignoring case."""
    return clean.where(same_domain("domain", target))


def other_domain_pool(rows: DataFrame, target: str) -> DataFrame:
    """Rows of every domain but the target; rows without a domain are kept."""
    return rows.where(~F.coalesce(same_domain("domain", target), F.lit(False)))


def single_domain_pool(rows: DataFrame, source: str) -> DataFrame:
    """Rows of one named source domain (trimmed, case ignored)."""
    return rows.where(same_domain("domain", source))


def pool_mode(pool_source: F.Column) -> F.Column:
    """'t2t', 's2t_all', 's2t_domain' or 'invalid' for a pool setting."""
    s = F.lower(trimmed(pool_source))
    return (
        F.when(s.isin(*T2T_NAMES), "t2t")
        .when(s == "s2t_all", "s2t_all")
        .when(s.startswith("s2t_") & (F.length(s) > 4), "s2t_domain")
        .otherwise("invalid")
    )


def resolve_pool(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Mode of each run's pool setting and the number of rows it names.

    ``s2t_<key>`` names the domain whose key (trimmed, lower case, '_' for
    spaces) equals ``<key>``; it means t2t when that is the target. A named
    domain without rows makes the run 'invalid'. Counts come from one
    aggregation per domain key, joined to the runs (a table of size domains).
    """
    counts = rows.groupBy(domain_key("domain").alias("_key")).agg(F.count("*").alias("_n"))
    r = runs.select(
        "run_id",
        "target_domain",
        pool_mode(F.col("pool_source")).alias("_mode0"),
        F.lower(trimmed("pool_source")).alias("_src"),
        domain_key("target_domain").alias("_tkey"),
    ).withColumn("_skey", F.when(F.col("_mode0") == "s2t_domain", F.expr("substring(_src, 5)")))
    r = r.withColumn(
        "_mode",
        F.when((F.col("_mode0") == "s2t_domain") & (F.col("_skey") == F.col("_tkey")), "t2t").otherwise(F.col("_mode0")),
    )
    # Domain counts hold one row per domain; Spark broadcasts them at run
    # time only when their measured size is under the broadcast threshold.
    j = r.join(counts.withColumnRenamed("_key", "_skey"), "_skey", "left").join(
        counts.select(F.col("_key").alias("_tkey"), F.col("_n").alias("_nt")), "_tkey", "left"
    )
    src = F.when(F.col("_mode") == "s2t_domain", F.coalesce(F.col("_n"), F.lit(0)))
    out = j.select(
        "run_id",
        "_mode",
        src.alias("_src_rows"),
        F.coalesce(F.col("_nt"), F.lit(0)).alias("_target_rows"),
    )
    # s2t_all counts every row outside the target domain.
    grand = rows.count()
    out = out.withColumn(
        "_src_rows",
        F.when(
            F.col("_mode") == "s2t_all",
            F.lit(grand) - F.col("_target_rows"),
        ).otherwise(F.col("_src_rows")),
    )
    mode = F.when((F.col("_mode") != "t2t") & (F.col("_mode") != "invalid") & (F.col("_src_rows") == 0), "invalid").otherwise(F.col("_mode"))
    return out.select(
        "run_id",
        mode.alias("mode"),
        F.when(F.col("_mode").isin("t2t", "invalid"), F.lit(None).cast("long")).otherwise(F.col("_src_rows")).cast("long").alias("source_rows"),
    )


def split_capacity(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run: rows of its target domain, rows its split needs, and whether they fit."""
    counts = rows.groupBy(F.lower(trimmed("domain")).alias("_t")).agg(F.count("*").alias("available"))
    r = runs.select(
        "run_id",
        F.lower(trimmed("target_domain")).alias("_t"),
        (F.col("test_size") + F.col("train_size") + F.col("population_size")).cast("long").alias("required"),
    )
    return r.join(counts, "_t", "left").select(
        "run_id",
        F.coalesce(F.col("available"), F.lit(0)).cast("long").alias("available"),
        "required",
        (F.coalesce(F.col("available"), F.lit(0)) >= F.col("required")).alias("fits"),
    )


def effective_budget(runs: DataFrame, resolved: DataFrame, rows: DataFrame) -> DataFrame:
    """Budget cut to the pool size, for runs whose pool setting is valid.

    t2t pools hold the target's rows minus test and seed rows; s2t pools
    the named source rows.
    """
    cap = split_capacity(runs, rows).select("run_id", "available")
    j = runs.select("run_id", "budget", "test_size", "train_size").join(resolved, "run_id").join(cap, "run_id")
    pool = F.when(
        F.col("mode") == "t2t",
        F.greatest(F.col("available") - F.col("test_size") - F.col("train_size"), F.lit(0)),
    ).otherwise(F.col("source_rows"))
    eff = F.least(F.col("budget").cast("long"), pool.cast("long"))
    return j.where(F.col("mode") != "invalid").select(
        "run_id",
        F.col("budget").cast("int").alias("budget"),
        eff.alias("effective_budget"),
        (eff < F.col("budget")).alias("truncated"),
    )


def domain_class_counts(clean: DataFrame) -> DataFrame:
    """Rows and distinct fields per (domain, label).

    Spellings of a domain that differ only in case are folded to the most
    frequent spelling (ties to the lexically least).
    """
    spelled = clean.groupBy(F.lower("domain").alias("_k"), F.col("domain").alias("_s")).agg(F.count("*").alias("_n"))
    canon = spelled.groupBy("_k").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("_s").alias("s"))).alias("_c")
    ).select("_k", F.col("_c.s").alias("_canon"))
    per = clean.groupBy(F.lower("domain").alias("_k"), "label").agg(
        F.count("*").alias("n_rows"), F.countDistinct("field_id").alias("n_fields")
    )
    return per.join(canon, "_k").select(
        F.col("_canon").alias("domain"), "label", "n_rows", "n_fields"
    )
