"""Prepared experiments kept in storage, found again by their settings and input files.

The splits of an experiment lie under one folder, partitioned by iteration and
role. A manifest lists the iterations that were written completely. A later run
with the same settings over the same files reads them from there; it writes
only iterations that are not listed, and a reader of one iteration scans only
that iteration's folders.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fewlabel.plans.experiment import SplitSettings
from fewlabel.sources import sinks

MANIFEST = "experiment string, iteration int, settings string"
STORED_SPLITS = "details_id bigint, domain string, label bigint, features array<double>, iteration int, role string"


def files_version(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``; their content is not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    file = F.concat_ws(":", "path", F.col("length").cast("string"), F.unix_micros("modificationTime").cast("string"))
    return listed.agg(F.sha2(F.concat_ws("|", F.sort_array(F.collect_list(file))), 256)).first()[0]


@dataclass(frozen=True)
class ExperimentStore:
    """The stored splits of one experiment below ``base``."""

    spark: SparkSession
    base: str
    settings: SplitSettings
    inputs: str  # what the rows come from, as files_version gives it

    @property
    def key(self) -> str:
        # Iterations are drawn independently, so their number does not matter.
        drawn = {k: v for k, v in asdict(self.settings).items() if k != "iterations"}
        return hashlib.sha256(json.dumps([drawn, self.inputs], sort_keys=True).encode()).hexdigest()[:32]

    @property
    def path(self) -> str:
        return f"{self.base}/splits/{self.key}"

    def stored_iterations(self) -> set[int]:
        try:
            rows = self.spark.read.schema(MANIFEST).parquet(f"{self.base}/manifest")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()
        return {r[0] for r in rows.where(F.col("experiment") == self.key).select("iteration").distinct().collect()}

    def ensure(self, iterations: Iterable[int], build: Callable[[list[int]], DataFrame]) -> None:
        """Write the iterations that are missing; ``build`` gives their split rows with features.

        The manifest is written last, so an interrupted run leaves nothing that
        looks complete, and a repeated one replaces its partitions.
        """
        missing = sorted(set(iterations) - self.stored_iterations())
        if not missing:
            return
        sinks.write_splits(build(missing), self.path)
        rows = [(self.key, i, json.dumps(asdict(self.settings))) for i in missing]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.base}/manifest")

    def read(self, iterations: Iterable[int]) -> DataFrame:
        """Stored rows of the iterations; population rows come under 'pool' and 'population'."""
        rows = self.spark.read.schema(STORED_SPLITS).parquet(self.path)
        return rows.where(F.col("iteration").isin(*iterations))
