import math

import pytest
from pyspark.sql import functions as F

from gradewise.functions.thresholds import ThresholdError
from gradewise.operators import aggregates as agg
from gradewise.operators.filters import fill_nulls, filter_above_mean, filter_below_mean, filter_equal, threshold_filter
from tests.oracle import assert_same_rows

NAN = float("nan")


@pytest.fixture()
def rows(spark):
    # Made-up rows: exact bounds, a null and a NaN in the bounded columns.
    data = [(1, 3, 0.8), (2, 2, 0.5), (3, 4, 0.9), (4, None, 0.1), (5, 5, NAN), (6, 3, None), (7, 3, 0.79)]
    return spark.createDataFrame(data, "id int, GoOut int, AttendanceRate double")


def test_bounds_are_inclusive_and_nulls_fail(rows):
    got = sorted(r.id for r in threshold_filter(rows, ["GoOut,3,false", "AttendanceRate,0.8,true"]).collect())
    assert got == [1, 7]


def test_nan_passes_minimums_and_fails_maximums(rows):
    assert 5 in [r.id for r in threshold_filter(rows, ["AttendanceRate,0.5,false"]).collect()]
    assert 5 not in [r.id for r in threshold_filter(rows, ["AttendanceRate,100,true"]).collect()]


def test_two_bounds_make_a_range_and_no_bounds_keep_all(rows):
    assert sorted(r.id for r in threshold_filter(rows, ["GoOut,3,false", "GoOut,4,true"]).collect()) == [1, 3, 6, 7]
    assert threshold_filter(rows, []).count() == 7


def test_float_bound_on_integer_column(rows):
    assert sorted(r.id for r in threshold_filter(rows, ["GoOut,2.5,false"]).collect()) == [1, 3, 5, 6, 7]


def test_invalid_bounds_raise(rows):
    for spec in ["GoOut,3,yes", "Goout,abc,true", "Nope,1,true", "GoOut,3"]:
        with pytest.raises(ThresholdError):
            threshold_filter(rows, [spec])


def test_mean_filters_cover_non_null_rows(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None), (5, 2.0)], "id int, x double")
    above = {r.id for r in filter_above_mean(df, "x").collect()}
    below = {r.id for r in filter_below_mean(df, "x").collect()}
    assert above == {3} and below == {1}
    assert filter_above_mean(df.where("x is null"), "x").count() == 0


def test_results_survive_repartitioning(spark):
    df = spark.createDataFrame([(i % 7, float(i % 13) if i % 11 else None) for i in range(500)], "k int, x double")
    a = agg.group_stats(df, ["k"], "x").collect()
    b = agg.group_stats(df.repartition(17), ["k"], "x").collect()
    c = agg.group_stats(df.coalesce(1), ["k"], "x").collect()
    assert_same_rows(a, b, rel=1e-12)
    assert_same_rows(a, c, rel=1e-12)
    for r in a:
        if r.median_x is not None and not math.isnan(r.median_x):
            assert r.min_x <= r.median_x <= r.max_x
            assert r.std_x ** 2 == pytest.approx(r.var_x, rel=1e-9, abs=1e-12)


def test_equality_filled_nulls_and_filtered_mean(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 3.999), (3, None), (4, 4.0)], "id int, x double")
    assert {r.id for r in filter_equal(df, "x", 4.0).collect()} == {1, 4}
    assert {r.id: r.x for r in fill_nulls(df, 0, ["x"]).collect()} == {1: 4.0, 2: 3.999, 3: 0.0, 4: 4.0}
    row = agg.filtered_mean(df, "x", late=F.col("id") > 2, none=F.col("id") > 9).first()
    assert (row.late, row.none) == (4.0, None)
