"""Grouped statistics against the built-in aggregates, and their edge cases."""

import os

import pytest
from pyspark.sql import functions as F

from gradewise.operators import aggregates as agg
from gradewise.plans.report import RECORDS
from gradewise.sources.tables import read_table
from tests.oracle import assert_same_rows


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


@pytest.mark.parametrize("keys", [["Romantic", "Race"], ["SchoolID"], []])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_statistics_equal_the_built_in_aggregates(spark, dataset, keys):
    df = read_table(spark, _dir(dataset), RECORDS)
    got = agg.group_stats(df, keys, "GPA", count_name="n_rows").collect()
    expected = df.groupBy(*keys).agg(F.count("*"), F.avg("GPA"), F.stddev_pop("GPA"), F.var_pop("GPA"), F.max("GPA"), F.min("GPA"),
                                     F.median("GPA"), F.mode("GPA", deterministic=True)).toDF(*keys, *got[0].__fields__[len(keys):])
    assert_same_rows(got, expected.collect(), rel=1e-9)


def test_median_properties(spark):
    # Made-up values with ties, NaN, a single-value group and an all-null group.
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 5.0), ("b", 7.0), ("c", None), ("d", 1.0), ("d", float("nan")),
            ("d", 3.0), ("e", 4.0), ("e", 4.0), ("e", 1.0), ("e", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.median_x, r.mode_x, r.min_x, r.max_x) for r in agg.group_stats(df, ["g"], "x").collect()}
    assert got["a"][:2] == (2.0, 2.0)
    assert got["b"][:2] == (7.0, 7.0)
    assert got["c"] == (None, None, None, None)
    assert got["d"][0] == 3.0  # NaN sorts above every number
    assert got["e"][:2] == (2.5, 1.0)  # even count averages the middle two; ties pick the smallest


def test_one_extreme_value_leaves_median_and_ranks_exact(spark):
    df = spark.range(20_001).select(F.when(F.col("id") == 0, 1e300).otherwise(F.col("id") / 7).alias("x"))
    assert agg.group_median(df, [], "x").first()[0] == pytest.approx(10_001 / 7, rel=1e-15)
    ranks = agg.percent_rank(df, [], "x", "r")
    assert ranks.where("x > 1e299").first().r == 1.0
    assert ranks.agg(F.countDistinct("r")).first()[0] == 20_001


def test_group_median_keeps_all_groups(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0), (None, 4.0)], "k int, x double")
    got = {r.k: r.median_x for r in agg.group_median(df, ["k"], "x").collect()}
    assert got == {1: None, 2: 3.0, None: 4.0}


def test_std_squared_is_var(spark):
    df = read_table(spark, _dir("sf0.01"), RECORDS)
    for r in agg.group_stats(df, ["SchoolID"], "StudyTimeWeekly").where(F.col("var_StudyTimeWeekly").isNotNull()).collect():
        assert r.std_StudyTimeWeekly ** 2 == pytest.approx(r.var_StudyTimeWeekly, rel=1e-9, abs=1e-12)


def test_array_median_of_collected_values_equals_group_median(spark):
    from gradewise.functions.columns import array_median
    df = read_table(spark, _dir("odd"), RECORDS)
    collected = agg.group_collect(df, ["StudentID"], "GPA", "vals").select("StudentID", array_median("vals").alias("m"))
    grouped = agg.group_median(df, ["StudentID"], "GPA", "m")
    assert_same_rows(collected.collect(), grouped.collect(), rel=1e-12)


def test_summary_row_attach_scalar_and_preview(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, None)], "id int, x double")
    row = agg.summary_row(df, n=F.count(F.lit(1)), avg_x=F.avg("x")).first()
    assert (row.n, row.avg_x) == (3, 15.0)
    empty = agg.summary_row(df.where("id > 9"), n=F.count(F.lit(1)), avg_x=F.avg("x")).collect()
    assert [tuple(r) for r in empty] == [(0, None)]
    with_mean = agg.attach_scalar(df, "mean_x", agg.global_mean(df, "x"))
    assert {r.id: r.mean_x for r in with_mean.collect()} == {1: 15.0, 2: 15.0, 3: 15.0}
    assert [r.id for r in agg.preview(df, 2, [F.col("id").desc()]).collect()] == [3, 2]


def test_plans_have_no_python_evaluation(spark):
    from gradewise.plans import report
    df = read_table(spark, _dir("sf0.01"), RECORDS)
    for plan_df in (report.stats_table(df), report.rate_table(df), agg.group_median(df, ["SchoolID"], "GPA"),
                    agg.group_stats(df, ["SchoolID"], "GPA")):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_zeros_of_either_sign_and_missing_answers(spark):
    df = spark.createDataFrame([(v, None) for v in (0.0, -0.0, -0.0, 0.0, 1.0, 1.0, 1.0)] + [(None, 1)], "v double, a int")
    row = agg.group_stats(df, [], "v").first()
    assert (row.mode_v, row.median_v) == (0.0, 0.0)
    assert agg.group_mode(df, [], "a").first()[0] == 1
    assert agg.group_mode(df, [], "a", count_nulls=True).first()[0] is None
    assert [tuple(r) for r in agg.group_all_modes(df, [], "a", count_nulls=True).collect()] == [(None, 7)]
