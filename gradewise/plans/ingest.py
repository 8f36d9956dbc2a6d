"""Ingestion of exported CSV files: typed rows, quarantine, per-file summary, inference, profile.

The exported files arrive as a table of raw lines.  ``ingest_exports`` validates every
data line against the declared header schema, writes valid rows to the typed table and
rejected lines to the quarantine.  ``csv_copy`` is the plain folder-to-folder copy of CSV
files with header and inferred types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators.profile import profile_schema
from gradewise.operators.records import reconcile
from gradewise.plans.profiling import write_profile
from gradewise.plans.report import RECORDS
from gradewise.session import work_dir
from gradewise.sources import exports
from gradewise.sources.csv import csv_append, csv_data_lines, csv_scan
from gradewise.sources.sinks import write_parquet
from gradewise.sources.tables import read_table

EXPORTS = "export_lines"


def ingest_exports(lines: DataFrame, out_dir: str) -> dict[str, int]:
    """Write valid typed rows to ``typed`` and rejected lines to ``quarantine``; return row counts."""
    return {"typed": write_parquet(exports.ingest_lines(lines), f"{out_dir}/typed"),
            "quarantine": write_parquet(exports.quarantine_lines(lines), f"{out_dir}/quarantine")}


@dataclass
class CsvCopy:
    rows: DataFrame        # the rows read, with inferred types
    preview: DataFrame     # the first ten rows, untruncated
    schema: DataFrame      # (position, column_name, data_type)


def csv_copy(spark: SparkSession, source: str, target: str, header: str | None = None) -> CsvCopy:
    """Read a CSV folder with header and inferred types and append all rows to ``target`` without header.

    ``header`` is the header line; by default the first line of the first file.  Files without it lose
    no row: the data lines are set apart first, then typed.
    """
    header = header or ",".join(csv_scan(spark, source).columns)
    lines = work_dir(spark, "csv_copy_lines")
    csv_data_lines(spark, source, header).write.text(lines)
    rows = spark.read.option("inferSchema", True).csv(lines)
    rows = rows.withColumnsRenamed(dict(zip(rows.columns, header.split(","), strict=False)))
    csv_append(rows, target)
    return CsvCopy(rows, rows.limit(10), profile_schema(rows))


# ---- queries: (spark, data_dir) -> DataFrame -------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORTS)


def typed_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid exported CSV data lines; rejected lines go to a quarantine table."""
    out = work_dir(spark, "csv_ingest")
    ingest_exports(_lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/typed")


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported CSV data lines rejected by schema validation, with the reason."""
    return exports.quarantine_lines(_lines(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file: lines, skipped, valid and rejected lines, and whether it starts with the header."""
    return exports.file_summary(_lines(spark, data_dir))


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of each exported column, with non-null and null field counts."""
    return exports.infer_types(_lines(spark, data_dir))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the exported data lines parsed with their inferred types.

    Like the records profile, the per-column report is written together with the shape,
    type counts, text values and surplus duplicate rows as companion tables; the report
    is returned.
    """
    lines = _lines(spark, data_dir)
    types = {r.column_name: r.data_type for r in exports.infer_types(lines).collect()}
    parsed = exports.parse_with_types(lines, types)
    return write_profile(parsed, work_dir(spark, "profile_exports"))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: students in its exported files against students in its records."""
    return reconcile(exports.ingest_lines(_lines(spark, data_dir)), read_table(spark, data_dir, RECORDS))
