"""Tables that streaming jobs keep current, one micro-batch at a time, as plain partitioned Parquet folders.

Whatever a batch writes is named by its number, or is computed anew from such folders, so a batch that is
repeated after a failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchRuns:
    """What every micro-batch adds to a summary, merged so that a few runs hold all batches.

    A batch is a run of level 0.  As soon as ``fan_in`` runs of a level are complete, ``merge`` makes them one run of the next level, which is
    read in their place.  Which runs hold the batches up to a given one follows from its number alone, like the digits of
    a count, so there are at most ``fan_in`` runs per level and no log of them.
    """

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame], partition_by: str | None = None, fan_in: int = 8):
        self.root, self.merge, self.fan_in = root.rstrip("/"), merge, fan_in
        self.partition_by = [partition_by] if partition_by else []

    def _runs(self, count: int) -> Iterator[str]:
        """The folders that hold the first ``count`` batches."""
        level, done = 0, 0
        while self.fan_in ** (level + 1) <= count:
            level += 1
        while done < count:
            size = self.fan_in ** level
            while done + size <= count:
                done += size
                yield self._path(level, done - 1)
            level -= 1

    def _path(self, level: int, batch: int) -> str:
        return f"{self.root}/level={level}/batch={batch}"

    def _read(self, spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
        rows = spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        return rows.select(schema.names)

    def add(self, part: DataFrame, batch: int) -> DataFrame:
        """Store what a batch adds and merge the levels that it completes; returns the stored rows."""
        spark, schema = part.sparkSession, part.schema
        write = lambda df, path: df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)
        write(part, self._path(0, batch))
        level = 1
        while (batch + 1) % self.fan_in ** level == 0:
            step = self.fan_in ** (level - 1)
            below = [self._path(level - 1, batch - i * step) for i in range(self.fan_in)]
            write(self.merge(self._read(spark, schema, below)).select(schema.names), self._path(level, batch))
            level += 1
        return self._read(spark, schema, [self._path(0, batch)])

    def read(self, spark: SparkSession, schema: StructType, batch: int) -> DataFrame:
        """The merged summary of all batches up to ``batch``."""
        return self.merge(self._read(spark, schema, list(self._runs(batch + 1))))


def write_result(df: DataFrame, root: str, batch: int) -> None:
    """Make ``df`` the table's newest state.  It is one file, so readers see all of it or none."""
    df.repartition(1).write.mode("overwrite").parquet(f"{root}/batch={batch}")


def read_result(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """The newest state written by ``write_result``; empty before the first."""
    empty = spark.createDataFrame([], schema)
    try:
        states = spark.read.schema(StructType([*empty.schema.fields, StructField("batch", LongType())])).parquet(root)
    except AnalysisException:
        return empty
    return states.where(F.col("batch") == states.agg(F.max("batch")).scalar()).drop("batch")
