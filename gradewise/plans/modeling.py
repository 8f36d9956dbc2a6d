"""GPA models over the student records: linear fit, hold-out evaluation, classifier, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators import models
from gradewise.plans.report import RECORDS
from gradewise.sources.tables import read_table


def gpa_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of GPA on attendance, study time, absences, going out, romance and activities."""
    return models.linear_fit(read_table(spark, data_dir, RECORDS))


def gpa_model_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the GPA regression on students held out of training (one fold in five)."""
    return models.holdout_eval(read_table(spark, data_dir, RECORDS))


def perfect_gpa_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored with its probability of a perfect 4.0 GPA."""
    scored, _ = models.perfect_classifier(read_table(spark, data_dir, RECORDS))
    return scored


def student_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's k-means segment with the mean attributes it was clustered on."""
    assigned, _ = models.student_segments(read_table(spark, data_dir, RECORDS))
    return assigned.drop("scaled")


def gpa_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's latest GPA and its forecast from the student's earlier records."""
    return models.forecast_latest(read_table(spark, data_dir, RECORDS))
