"""The district's report refresh: one merged and validated table, and the reports over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators import records as rec
from gradewise.operators.filters import threshold_filter
from gradewise.plans.records import SCHOOLS, UPDATES
from gradewise.plans.report import DEFAULT_BOUNDS, RECORDS, rate_table, stats_table
from gradewise.session import work_dir
from gradewise.sources.sinks import write_json, write_parquet
from gradewise.sources.tables import read_table


def refresh_job(records: DataFrame, updates: DataFrame, schools: DataFrame, out_dir: str, bounds: Sequence[str] = DEFAULT_BOUNDS) -> DataFrame:
    """Write five outputs below ``out_dir`` and return the rows of each.

    Corrections are merged before the records are judged, so a correction can move a record into or out of ``quarantine``.  The judged
    records are written once; ``current`` (the valid ones) and ``quarantine`` are read from there, and the extract ``threshold``, the statistics
    ``group`` and the rate ``GPA_by_GoOut`` from ``current``.  Every output replaces earlier content, so a rerun after a stop leaves the same five.
    """
    spark, out = records.sparkSession, out_dir.rstrip("/")
    merged = rec.apply_updates(records, updates)
    path = work_dir(spark, "judged_records")
    rec.tag_failed_rule(merged, schools).write.parquet(path)
    judged = spark.read.parquet(path)
    counts = [("current", write_parquet(judged.where("failed_rule IS NULL").select(merged.columns), f"{out}/current")),
              ("quarantine", write_parquet(judged.where("failed_rule IS NOT NULL").select("RecordID", "failed_rule"), f"{out}/quarantine"))]
    current = spark.read.schema(merged.schema).parquet(f"{out}/current")
    counts += [("threshold", write_json(threshold_filter(current, bounds), f"{out}/threshold")),
               ("group", write_json(stats_table(current), f"{out}/group")),
               ("GPA_by_GoOut", write_json(rate_table(current), f"{out}/GPA_by_GoOut"))]
    return spark.createDataFrame(counts, "output_name string, n_rows bigint")


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections, quarantine invalid records and write the reports over the rest; returns rows per output."""
    tables = (read_table(spark, data_dir, name) for name in (RECORDS, UPDATES, SCHOOLS))
    return refresh_job(*tables, work_dir(spark, "refresh_reports"))
