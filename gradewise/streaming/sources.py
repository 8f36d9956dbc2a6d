"""Streaming sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradewise.sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files as they land in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``<name>.parquet`` table of ``data_dir`` read as a stream, with the table's schema.

    A table that is a folder is streamed from that folder, part file by part file; a table that is a
    single file is picked by its name from the folder it lies in.
    """
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return file_stream(spark, data_dir, table.schema, f"{name}.parquet", max_files_per_trigger)
    return file_stream(spark, path, table.schema, None, max_files_per_trigger)
