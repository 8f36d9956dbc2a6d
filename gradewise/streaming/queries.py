"""Streaming jobs run over a data folder's tables as arriving input, as ``(spark, data_dir)`` queries.

Each query streams the table file of ``data_dir`` through its job with an ``availableNow``
trigger (every available row, in any batching), using a fresh output and checkpoint folder
below the session's checkpoint root, and returns the job's output.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators.records import dedup_records
from gradewise.plans.report import RECORDS
from gradewise.session import work_dir
from gradewise.sources.sinks import read_json
from gradewise.sources.tables import read_table
from gradewise.streaming import jobs
from gradewise.streaming.sources import table_stream

UPDATES = "student_updates"
EXPORTS = "export_lines"
ROWS_PER_BUCKET = 500_000  # a task sorts them in memory


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_threshold_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving records passing the default bounds, appended to a JSON Lines folder."""
    out, ck = _folders(spark, "stream_threshold_extract")
    records = table_stream(spark, data_dir, RECORDS)
    jobs.run(jobs.threshold_extract_stream(records, out, ck))
    return read_json(spark, out, records.schema)


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first copy of each arriving RecordID, appended to a table."""
    out, ck = _folders(spark, "stream_dedup_records")
    records = table_stream(spark, data_dir, RECORDS)
    jobs.run(jobs.dedup_stream(records, out, ck))
    return spark.read.schema(records.schema).parquet(out)


def stream_event_windows_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly record counts per school by RecordedAt, closed by a one-day watermark."""
    out, ck = _folders(spark, "stream_event_windows")
    jobs.run(jobs.hourly_school_counts_stream(table_stream(spark, data_dir, RECORDS), out, ck))
    return spark.read.parquet(out)


def stream_perfect_gpa_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, perfect GPAs and their percentage per GoOut, kept current as records arrive."""
    out, ck = _folders(spark, "stream_perfect_gpa_rate")
    jobs.run(jobs.perfect_rate_stream(table_stream(spark, data_dir, RECORDS), out, ck))
    return jobs.perfect_rate_result(spark, out)


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving rows per UTC load day and delivering system."""
    out, ck = _folders(spark, "stream_daily_intake")
    jobs.run(jobs.daily_intake_stream(table_stream(spark, data_dir, RECORDS), out, ck))
    return jobs.daily_intake_result(spark, out)


def stream_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA statistics per Romantic and Race, kept current as records arrive."""
    out, ck = _folders(spark, "stream_group_stats")
    jobs.run(jobs.group_stats_stream(table_stream(spark, data_dir, RECORDS), out, ck))
    return jobs.group_stats_result(spark, out)


def stream_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current records table with the arriving corrections upserted batch by batch.

    Until a first correction arrives, these are the records without repeated deliveries.
    """
    out, ck = _folders(spark, "stream_apply_updates")
    base = read_table(spark, data_dir, RECORDS)
    if read_table(spark, data_dir, UPDATES).isEmpty():
        return dedup_records(base)
    buckets = max(64, math.ceil(base.count() / ROWS_PER_BUCKET))
    jobs.run(jobs.updates_stream(base, table_stream(spark, data_dir, UPDATES), out, ck, buckets))
    return jobs.current_records(spark, out, base.schema)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of exported CSV lines ingested as they land; rejected lines are quarantined."""
    out, ck = _folders(spark, "stream_csv_ingest")
    jobs.run(jobs.csv_ingest_stream(table_stream(spark, data_dir, EXPORTS), out, ck))
    return spark.read.parquet(f"{out}/typed").drop("batch")


# ---- DuckDB SQL stating the same results, used by the tests ------------------------------

DAILY_INTAKE_SQL = """
SELECT CAST(LoadedAt AT TIME ZONE 'UTC' AS DATE) AS load_date, split_part(SourceFile, '/', 1) AS system,
       count(*) AS n_rows
FROM student_records GROUP BY 1, 2
"""
