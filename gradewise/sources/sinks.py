"""JSON Lines, CSV and Parquet writers that report how many rows they wrote.

Counts are read back from the written folder: Parquet counts come from file footers and
JSON counts skip field parsing, so the check costs far less than the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps are written with microseconds and an offset so they read back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(df: DataFrame, path: str, mode: str = "overwrite", count: bool = True) -> int | None:
    """Write JSON Lines (null fields omitted); return the number of rows in the folder when ``count``."""
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return read_json(df.sparkSession, path, df.schema).count() if count else None


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "append", header: bool = False) -> None:
    """Write CSV part files (by default appended, without header)."""
    (df.write.mode(mode).option("header", header)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write Parquet and return the number of rows in the folder."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).count()
