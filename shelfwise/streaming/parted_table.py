"""A keyed table that a stream keeps current, rewriting only the parts its batches touch.

Rows belong to parts by a hash of their key. Each micro-batch writes new
versions of the parts that its keys fall into, under its epoch id; readers take
each part's newest version. An epoch that runs again after a failure reads what
earlier epochs wrote and replaces its own output, so nothing is lost or counted
twice. Superseded versions stay until the table's owner removes them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.streaming import epoch_table


@dataclass(frozen=True)
class PartedTable:
    """The table at ``path``. Once written, ``key`` and ``parts`` must stay; a part never loses all its rows."""

    spark: SparkSession
    path: str
    schema: str
    key: str = "product_id"
    parts: int = 32

    def touched(self, updates: DataFrame) -> list[int]:
        """The parts that the keys of ``updates`` belong to, ``parts`` numbers at most."""
        return [row[0] for row in updates.select(self._part()).distinct().collect()]

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The newest rows of ``parts`` (all by default), as they were before the epoch ``before`` if it is given."""
        newest: dict[int, str] = {}
        for epoch in epoch_table.epochs(self.spark, self.path):
            if before is None or epoch < before:
                newest |= self._folders(os.path.join(self.path, f"epoch={epoch}"))
        wanted = newest if parts is None else newest.keys() & set(parts)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(newest[part] for part in sorted(wanted)))

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Make ``rows`` the newest version of the parts they belong to."""
        path = os.path.join(self.path, f"epoch={epoch}")
        parted = rows.withColumn("part", self._part()).hint("rebalance", "part")
        parted.write.mode("overwrite").partitionBy("part").parquet(path)

    def _part(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int").alias("part")

    def _folders(self, version: str) -> dict[int, str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [status.getPath().getName() for status in files]
        return {int(name[5:]): os.path.join(version, name) for name in names if name.startswith("part=")}
