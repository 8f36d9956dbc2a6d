"""CSV folders: scanning with header and inferred types, and appending without header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradewise.sources.sinks import write_csv


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             recursive: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header line; types are inferred unless a schema is given."""
    reader = spark.read.option("header", True).option("recursiveFileLookup", recursive)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_data_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The lines of a CSV folder without header lines and empty lines, whether a file has a header or not.

    A byte-order mark before a line and a carriage return after it are no part of it.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    line = F.regexp_replace("value", "^\ufeff|\r$", "")
    return lines.select(line.alias("value")).where((F.col("value") != "") & (F.col("value") != header))


def csv_append(df: DataFrame, path: str, header: bool = False) -> None:
    """Append ``df`` as CSV part files; a rerun adds the rows again."""
    write_csv(df, path, mode="append", header=header)
