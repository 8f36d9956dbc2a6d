"""Approximate and robust GPA statistics: sketch quantiles, distinct estimates, sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.columns import percentage
from gradewise.operators.approximate import approx_distinct_counts, group_quantiles
from gradewise.operators.clipping import sigma_clip
from gradewise.plans.report import RECORDS
from gradewise.sources.tables import read_table

QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate GPA median per Romantic and Race (rank error at most n / 10000)."""
    return group_quantiles(_records(spark, data_dir), ["Romantic", "Race"], "GPA", [0.5], ["approx_median_GPA"])


def approx_school_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 25th, 50th, 75th and 90th GPA percentiles per school."""
    names = [f"p{round(p * 100):02d}_GPA" for p in QUANTILES]
    return group_quantiles(_records(spark, data_dir), ["SchoolID"], "GPA", QUANTILES, names)


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null values of each records column."""
    return approx_distinct_counts(_records(spark, data_dir))


def approx_perfect_rate_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perfect-GPA percentage per school.

    The count of perfect GPAs is a ``count_if`` in the same single aggregate that counts the
    rows, so it costs no more than any estimate would and carries no error.
    """
    df = _records(spark, data_dir)
    res = df.groupBy("SchoolID").agg(F.count(F.lit(1)).alias("total_count"),
                                     F.count_if(F.col("GPA") == 4.0).alias("__hits"))
    return res.select("SchoolID", "total_count", percentage("__hits", "total_count").alias("approx_percentage"))


def sigma_clipped_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA mean and spread per GoOut after repeated 3-sigma clipping."""
    return sigma_clip(_records(spark, data_dir), ["GoOut"], "GPA", 3.0)
