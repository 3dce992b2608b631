"""Seeded, partition-independent randomness.

Every random choice is an order by ``md5(seed:iteration:salt:id)`` with ties
broken by the id. The value depends only on the row's key and the run
settings, never on partitioning or row order, so reruns and retried tasks
draw the same rows, and any SQL engine with ``md5`` reproduces a draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed, iteration, salt: str, key: Column | str) -> Column:
    """Hex md5 of ``seed:iteration:salt:key``; a uniform sort key per row."""
    k = F.col(key) if isinstance(key, str) else key
    it = iteration if isinstance(iteration, Column) else F.lit(iteration)
    sd = seed if isinstance(seed, Column) else F.lit(seed)
    return F.md5(
        F.concat_ws(":", sd.cast("string"), it.cast("string"), F.lit(salt), k.cast("string"))
    )
