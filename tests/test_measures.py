"""Correlations, sides, forecasts and reconciliation against SQL and plain Python."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.operators import models
from gradewise.operators.measures import compare_sides, correlations
from gradewise.plans import ingest, modeling, statistics
from tests.oracle import compare_query


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


@pytest.mark.parametrize("query,sql", [(statistics.measure_correlations, statistics.MEASURE_CORRELATIONS_SQL),
                                       (statistics.perfect_gpa_profile, statistics.PERFECT_GPA_PROFILE_SQL)], ids=["correlations", "profile"])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_equals_sql(spark, query, sql, dataset):
    compare_query(spark, query, sql, _dir(dataset))


def test_correlation_of_few_or_constant_values(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.0, 5.0, 1.0), (3.0, 6.5, 5.0, None), (None, 1.0, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(4)
    got = {(r[0], r[1]): (r[2], r[3]) for r in correlations(df, {c: F.col(c) for c in "abcd"}).collect()}
    assert got[("a", "b")][0] == 3 and math.isclose(got[("a", "b")][1], np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1])
    assert [got[p] for p in [("a", "c"), ("b", "c"), ("a", "d"), ("c", "d")]] == [(3, None), (4, None), (1, None), (1, None)]
    empty = correlations(df.limit(0), {c: F.col(c) for c in "ab"}).collect()
    assert [tuple(r) for r in empty] == [("a", "b", 0, None)]


def test_correlations_of_rows_that_know_different_measures(spark):
    # Made-up measures far from zero; which of them a row knows goes along with their size.
    names, rng = "abcdefgh", np.random.default_rng(5)
    x = 1e6 + rng.normal(size=(3000, 8)) @ rng.normal(size=(8, 8))
    x[:1000] += 50
    x[:1000, :3][rng.random((1000, 3)) < 0.5] = np.nan
    x[1000:][rng.random((2000, 8)) < 0.2] = np.nan
    rows = [tuple(None if math.isnan(v) else v for v in row) for row in x.tolist()]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(5)
    result = correlations(df, {c: F.col(c) for c in names})
    got = {(names.index(r[0]), names.index(r[1])): (r[2], r[3]) for r in result.collect()}
    assert len(got) == 28
    for (i, j), (n, r) in got.items():
        both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
        assert n == len(both) and math.isclose(r, np.corrcoef(both[:, i], both[:, j])[0, 1], rel_tol=1e-8)


def test_a_row_adds_to_few_sums(spark):
    names = "abcdefgh"
    df = spark.range(10).select(*(F.when(F.col("id") > 0, F.col("id").cast("double")).alias(c) for c in names))
    shown = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(shown)
    spark.conf.set(shown, "10000")
    try:
        plan = correlations(df, {c: F.col(c) for c in names})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(shown, before)
    # One for each of the 28 pairs, four for each measure and the count of rows.
    assert 28 <= max(line.count("partial_") for line in plan.splitlines()) <= 28 + 4 * 8 + 1


def test_sides_without_values(spark):
    df = spark.createDataFrame([(True, 1.0), (True, 3.0), (False, None), (None, 9.0)], "side boolean, m double")
    assert [tuple(r) for r in compare_sides(df, F.col("side"), {"m": F.col("m")}).collect()] == [("m", 2, 2.0, 0, None, None)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reconciliation_equals_sets_of_students(spark, dataset):
    data = _dir(dataset)
    exported, recorded = defaultdict(set), defaultdict(set)
    for r in ingest.typed_export_rows(spark, data).select("SchoolID", "StudentID").collect():
        exported[r.SchoolID].add(r.StudentID)
    for r in spark.read.parquet(f"{data}/student_records.parquet").select("SchoolID", "StudentID").collect():
        recorded[r.SchoolID].add(r.StudentID)
    everyone = set().union(*recorded.values())
    expected = set()
    for school in (set(exported) | set(recorded)) - {None}:
        e, r = exported[school], recorded[school]
        expected.add((school, len(e), len(e & r), len((e - r) & everyone), len(e - everyone), len(r - e)))
    rows = ingest.export_reconciliation(spark, data).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_line_and_the_previous_gpa(spark, dataset):
    records = spark.read.parquet(f"{_dir(dataset)}/student_records.parquet")
    got = modeling.gpa_forecast(spark, _dir(dataset)).toPandas()
    history = (records.where("GPA BETWEEN 0 AND 4").dropDuplicates(["RecordID"]).select("StudentID", "RecordedAt", "RecordID", "GPA").toPandas()
               .sort_values(["StudentID", "RecordedAt", "RecordID"]))
    last = history.groupby("StudentID").tail(1).set_index("StudentID")
    before = history.drop(history.groupby("StudentID").tail(1).index).groupby("StudentID").GPA
    mean, previous = before.mean(), before.last()
    got = got.set_index("StudentID").sort_index()
    assert list(got.index) == list(mean.index) and (got.n_earlier == before.count()).all()
    assert (got.RecordID == last.RecordID[got.index]).all() and (got.actual_GPA == last.GPA[got.index]).all()
    assert got.predicted_GPA.between(0, 4).all()
    error = lambda forecast: math.sqrt(((forecast - got.actual_GPA) ** 2).mean())
    slope, base = np.polyfit(mean, got.actual_GPA, 1)
    assert error(got.predicted_GPA) <= 1.02 * error(base + slope * mean)
    assert error(got.predicted_GPA) < 0.95 * error(previous)


def test_latest_grades_have_no_influence_on_forecasts(spark):
    records = spark.read.parquet(f"{_dir('sf0.001')}/student_records.parquet").where("GPA BETWEEN 0 AND 4")
    first = models.forecast_latest(records).toPandas().set_index("StudentID").sort_index()
    latest = spark.createDataFrame([(int(i),) for i in first.RecordID], "__id long")
    changed = records.join(latest, records["RecordID"] == latest["__id"], "left").withColumn("GPA", F.when(F.col("__id").isNotNull(), 4 - F.col("GPA")).otherwise(F.col("GPA")))
    second = models.forecast_latest(changed).toPandas().set_index("StudentID").sort_index()
    assert np.allclose(second.actual_GPA, 4 - first.actual_GPA)
    assert np.allclose(second.predicted_GPA, first.predicted_GPA, rtol=0, atol=1e-12)


def test_forecast_of_two_records_each(spark):
    rows = [(1, 1, 1, 2.0), (1, 2, 2, 3.0), (2, 3, 1, 4.0), (2, 4, 2, 1.0), (3, 5, 1, 4.0), (4, 6, 1, None), (4, 7, 2, 2.0)]
    df = spark.createDataFrame(rows, "StudentID long, RecordID long, t int, GPA double").withColumn("RecordedAt", F.timestamp_seconds("t"))
    got = {r.StudentID: (r.RecordID, r.n_earlier, r.actual_GPA, r.predicted_GPA) for r in models.forecast_latest(df).collect()}
    assert got == {1: (2, 1, 3.0, 2.5), 2: (4, 1, 1.0, 3.5)}
    assert models.forecast_latest(df.limit(0)).count() == 0
