"""The report jobs: threshold extract, grouped GPA statistics and the perfect-GPA rate.

``report_job`` is the deployed job: it validates its bounds and keys, then writes three
JSON Lines outputs (``threshold``, ``group``, ``GPA_by_GoOut``).  Bounds affect only the
extract; statistics and the rate read the whole table.  ``local_report_job`` writes the
median as its own output.  The remaining functions are the single outputs as queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.columns import to_float32
from gradewise.functions.thresholds import parse_thresholds, thresholds_predicate
from gradewise.operators import aggregates as agg
from gradewise.operators.filters import threshold_filter
from gradewise.session import work_dir
from gradewise.sources.sinks import read_json, write_json
from gradewise.sources.tables import read_table

RECORDS = "student_records"
GROUP_KEYS = ("Romantic", "Race")
DEFAULT_BOUNDS = ("GoOut,3,false", "AttendanceRate,0.8,true")
MEASURE = "GPA"
TARGET = 4.0
RATE_KEY = "GoOut"


def _check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"unknown group keys: {missing}")


def _summary(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output_name string, n_rows bigint")


def rate_table(df: DataFrame, key: str = RATE_KEY, measure: str = MEASURE, target: float = TARGET,
               name: str = "perfect_gpa") -> DataFrame:
    """Per key value: total rows, rows with ``measure == target`` and that share, ascending by key."""
    return agg.target_rate(df, [key], measure, target, name).orderBy(F.col(f"`{key}`").asc_nulls_first())


def stats_table(df: DataFrame, keys: Sequence[str] = GROUP_KEYS, measure: str = MEASURE,
                median_float: bool = False, with_median: bool = True) -> DataFrame:
    res = agg.group_stats(df, keys, measure, with_median=with_median)
    cols = [*keys, f"avg_{measure}", f"std_{measure}", f"var_{measure}", f"max_{measure}", f"min_{measure}"]
    if with_median:
        cols.append(f"median_{measure}")
    cols.append(f"mode_{measure}")
    res = res.select(*[F.col(f"`{c}`") for c in cols])
    if median_float and with_median:
        res = res.withColumn(f"median_{measure}", to_float32(f"median_{measure}"))
    return res


def median_table(df: DataFrame, keys: Sequence[str] = GROUP_KEYS, measure: str = MEASURE) -> DataFrame:
    """Exact median per group narrowed to 32-bit float; null for groups without values."""
    med = agg.group_median(df, keys, measure)
    return med.withColumn(f"median_{measure}", to_float32(f"median_{measure}"))


def report_job(spark: SparkSession, records: DataFrame | str, out_dir: str,
               bounds: Sequence[str] = DEFAULT_BOUNDS, keys: Sequence[str] = GROUP_KEYS,
               measure: str = MEASURE, target: float = TARGET, rate_key: str = RATE_KEY) -> DataFrame:
    """Write the extract, grouped statistics (median as float) and rate; return rows per output.

    Bounds and keys are validated against the schema before any data is read; an invalid
    bound raises ``ThresholdError`` and nothing is written.  Outputs replace earlier
    content, so a rerun after a stop leaves the same three folders.
    """
    parse_thresholds(bounds)  # the text of every bound is checked before the source is opened
    df = spark.read.parquet(records) if isinstance(records, str) else records
    thresholds = parse_thresholds(bounds, df.schema)
    _check_keys(df, [*keys, measure, rate_key])
    out = out_dir.rstrip("/")
    counts = [
        ("threshold", write_json(df.where(thresholds_predicate(thresholds)), f"{out}/threshold")),
        ("group", write_json(stats_table(df, keys, measure, median_float=True), f"{out}/group")),
        (f"{measure}_by_{rate_key}", write_json(rate_table(df, rate_key, measure, target), f"{out}/{measure}_by_{rate_key}")),
    ]
    return _summary(spark, counts)


def local_report_job(spark: SparkSession, records: DataFrame | str, out_dir: str) -> DataFrame:
    """Fixed-parameter variant: extract, statistics without median, median alone, rate."""
    df = spark.read.parquet(records) if isinstance(records, str) else records
    thresholds = parse_thresholds(DEFAULT_BOUNDS, df.schema)
    out = out_dir.rstrip("/")
    counts = [
        ("threshold", write_json(df.where(thresholds_predicate(thresholds)), f"{out}/threshold")),
        ("group", write_json(stats_table(df, GROUP_KEYS, MEASURE, with_median=False), f"{out}/group")),
        ("median", write_json(median_table(df, GROUP_KEYS, MEASURE), f"{out}/median")),
        ("GPA_by_GoOut", write_json(rate_table(df), f"{out}/GPA_by_GoOut")),
    ]
    return _summary(spark, counts)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    write_json(df, path, count=False)
    return read_json(spark, path, df.schema)


# ---- queries: (spark, data_dir) -> DataFrame -------------------------------------------

def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed report job over the records table; returns rows written per output."""
    return report_job(spark, read_table(spark, data_dir, RECORDS), work_dir(spark, "report_job"))


def run_local_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local report variant over the records table; returns rows written per output."""
    return local_report_job(spark, read_table(spark, data_dir, RECORDS), work_dir(spark, "local_report_job"))


def threshold_extract(spark: SparkSession, data_dir: str, bounds: Sequence[str] = DEFAULT_BOUNDS) -> DataFrame:
    """Records satisfying every bound (default GoOut >= 3 and AttendanceRate <= 0.8), as written."""
    df = threshold_filter(read_table(spark, data_dir, RECORDS), bounds)
    return _write_and_read(spark, df, "threshold_extract")


def gpa_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA mean, population spread, range, exact median and mode per Romantic and Race."""
    return stats_table(read_table(spark, data_dir, RECORDS))


def gpa_group_median_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact GPA median per Romantic and Race as 32-bit float, written as JSON Lines."""
    return _write_and_read(spark, median_table(read_table(spark, data_dir, RECORDS)), "group_median_float")


def perfect_gpa_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, GPA == 4.0 rows and their percentage per GoOut, written ascending by GoOut."""
    res = _write_and_read(spark, rate_table(read_table(spark, data_dir, RECORDS)), "perfect_gpa_rate")
    return res.orderBy(F.col("GoOut").asc_nulls_first())


def mean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean GPA above and below the overall mean Age, as one row written as JSON Lines."""
    res = agg.mean_split(read_table(spark, data_dir, RECORDS), [], "Age", "GPA")
    return _write_and_read(spark, res, "mean_split")


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Age over all records as one row, written as JSON Lines."""
    return _write_and_read(spark, agg.global_mean(read_table(spark, data_dir, RECORDS), "Age"), "average_age")


def gpa_by_goout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean GPA per GoOut value (null GoOut is its own group), written as JSON Lines."""
    df = read_table(spark, data_dir, RECORDS)
    res = df.groupBy("GoOut").agg(F.avg("GPA").alias("avg_GPA"))
    return _write_and_read(spark, res, "gpa_by_goout")


# ---- DuckDB SQL stating the same results, used by the tests ------------------------------

GPA_GROUP_STATS_SQL = """
WITH moments AS (
  SELECT Romantic, Race, avg(GPA) AS avg_GPA, stddev_pop(GPA) AS std_GPA, var_pop(GPA) AS var_GPA,
         max(GPA) AS max_GPA, min(GPA) AS min_GPA, median(GPA) AS median_GPA
  FROM student_records GROUP BY Romantic, Race
), counted AS (
  SELECT Romantic, Race, GPA, count(*) AS c FROM student_records WHERE GPA IS NOT NULL
  GROUP BY Romantic, Race, GPA
), modes AS (
  SELECT Romantic, Race, GPA AS mode_GPA FROM counted
  QUALIFY row_number() OVER (PARTITION BY Romantic, Race ORDER BY c DESC, GPA) = 1
)
SELECT m.Romantic, m.Race, avg_GPA, std_GPA, var_GPA, max_GPA, min_GPA, median_GPA, mode_GPA
FROM moments m LEFT JOIN modes d
  ON m.Romantic IS NOT DISTINCT FROM d.Romantic AND m.Race IS NOT DISTINCT FROM d.Race
"""

GPA_MEDIAN_FLOAT_SQL = """
SELECT Romantic, Race, CAST(median(GPA) AS FLOAT) AS median_GPA FROM student_records GROUP BY Romantic, Race
"""

PERFECT_GPA_RATE_SQL = """
SELECT GoOut, count(*) AS total_count, count(*) FILTER (WHERE GPA = 4.0) AS perfect_gpa_count,
       (count(*) FILTER (WHERE GPA = 4.0) / count(*)) * 100 AS perfect_gpa_percentage
FROM student_records GROUP BY GoOut ORDER BY GoOut NULLS FIRST
"""

MEAN_SPLIT_SQL = """
SELECT max(m) AS avg_Age,
       avg(GPA) FILTER (WHERE Age > m) AS avg_GPA_above,
       avg(GPA) FILTER (WHERE Age < m) AS avg_GPA_below
FROM student_records CROSS JOIN (SELECT avg(Age) AS m FROM student_records)
"""

AVERAGE_AGE_SQL = "SELECT avg(Age) AS avg_Age FROM student_records"

GPA_BY_GOOUT_SQL = "SELECT GoOut, avg(GPA) AS avg_GPA FROM student_records GROUP BY GoOut"

THRESHOLD_EXTRACT_SQL = """
SELECT * FROM student_records WHERE GoOut >= 3 AND AttendanceRate <= 0.8
"""
