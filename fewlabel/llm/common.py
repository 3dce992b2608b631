"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.session import work_path

T = TypeVar("T")

#: White space between words, as a regular expression: space, tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run inside send at most ``rows`` rows at once to Python workers.

    Long texts by the ten thousand take much memory, both there and in the JVM.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def worker_memo(owner: object, make: Callable[[], T]) -> T:
    """What ``make`` gives, kept by the Python worker process for later tasks.

    A worker keeps one thing at a time: another ``owner`` replaces it, so a long
    chain of operators needs no more memory than the greediest of them.
    """
    holder = sys.modules.setdefault("_fewlabel_worker_memo", types.ModuleType("_fewlabel_worker_memo")).__dict__
    if holder.get("owner") != owner:
        holder.pop("kept", None)
        holder["kept"], holder["owner"] = make(), owner
    return holder["kept"]


class Memo(dict):
    """Values by word, of about ``limit`` bytes at most; it starts anew when full."""

    #: Bytes that an entry takes besides its letters, about.
    ENTRY = 200

    def __init__(self, limit: int = 48 << 20):
        super().__init__()
        self.limit, self.used = limit, 0

    def keep(self, word: str, value: T, size: int = 0) -> T:
        """Note a ``value`` of ``size`` bytes; a huge word is not worth its room."""
        cost = self.ENTRY + 2 * len(word) + size
        if cost > self.limit // 100:
            return value
        if self.used + cost > self.limit:
            self.clear()
            self.used = 0
        self.used += cost
        self[word] = value
        return value
