import json
import os

import pytest
from pyspark.sql import functions as F

from gradewise.functions.thresholds import ThresholdError
from gradewise.plans import report
from tests.oracle import compare_query

ORACLES = [
    (report.gpa_group_stats, report.GPA_GROUP_STATS_SQL, False),
    (report.gpa_group_median_float, report.GPA_MEDIAN_FLOAT_SQL, False),
    (report.perfect_gpa_rate, report.PERFECT_GPA_RATE_SQL, True),
    (report.mean_split, report.MEAN_SPLIT_SQL, False),
    (report.average_age, report.AVERAGE_AGE_SQL, False),
    (report.gpa_by_goout, report.GPA_BY_GOOUT_SQL, False),
    (report.threshold_extract, report.THRESHOLD_EXTRACT_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, fn, sql, ordered, dataset):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), dataset)
    compare_query(spark, fn, sql, data_dir, rel=1e-6 if fn is report.gpa_group_median_float else 1e-9,
                  ordered=ordered)


EDGE_ROWS = [
    # Romantic, Race, GoOut, AttendanceRate, Age, GPA (made-up rows covering nulls, ties, bounds)
    (0, "A", 1, 0.95, 14, 2.0), (0, "A", 3, 0.80, 15, 2.0), (0, "A", 3, 0.81, 16, 4.0),
    (0, "A", 2, 0.50, 17, 4.0), (1, "A", 4, 0.70, 18, 3.1), (1, "B", 5, None, 14, None),
    (1, "B", 5, 0.60, 18, None), (1, "B", 5, 0.90, 16, 3.0), (0, None, None, 0.40, 15, 4.0),
    (0, None, 1, 0.85, 17, 1.0), (0, "B", 2, 0.75, 16, None), (0, "B", 2, 0.75, 16, None),
]
EDGE_SCHEMA = "Romantic int, Race string, GoOut int, AttendanceRate double, Age int, GPA double"


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def test_group_stats_edge(edge):
    rows = {(r.Romantic, r.Race): r for r in report.stats_table(edge).collect()}
    assert len(rows) == 5
    a = rows[(0, "A")]
    assert (a.avg_GPA, a.std_GPA, a.var_GPA, a.max_GPA, a.min_GPA, a.median_GPA, a.mode_GPA) == (3.0, 1.0, 1.0, 4.0, 2.0, 3.0, 2.0)
    n = rows[(0, None)]
    assert (n.avg_GPA, n.std_GPA, n.var_GPA, n.median_GPA, n.mode_GPA) == (2.5, 1.5, 2.25, 2.5, 1.0)
    b = rows[(0, "B")]
    assert b.avg_GPA is None and b.median_GPA is None and b.mode_GPA is None
    assert rows[(1, "B")].median_GPA == 3.0


def test_rate_edge(edge):
    rows = [(r.GoOut, r.total_count, r.perfect_gpa_count) for r in report.rate_table(edge).collect()]
    assert rows == [(None, 1, 1), (1, 2, 0), (2, 3, 1), (3, 2, 1), (4, 1, 0), (5, 3, 0)]


def test_mean_split_edge_and_empty(spark, edge):
    from gradewise.operators.aggregates import mean_split
    r = mean_split(edge, [], "Age", "GPA").collect()[0]
    assert r.avg_Age == 16.0 and abs(r.avg_GPA_above - 2.7) < 1e-12 and abs(r.avg_GPA_below - 8 / 3) < 1e-12
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    assert [tuple(x) for x in mean_split(empty, [], "Age", "GPA").collect()] == [(None, None, None)]


def test_report_job_writes_three_outputs(spark, edge, tmp_path):
    out = str(tmp_path / "report")
    for _ in range(2):  # a rerun replaces the outputs
        summary = {r.output_name: r.n_rows for r in report.report_job(spark, edge, out).collect()}
    assert summary == {"threshold": 3, "group": 5, "GPA_by_GoOut": 6}
    lines = [json.loads(x) for f in os.listdir(out + "/GPA_by_GoOut") if f.endswith(".json")
             for x in open(os.path.join(out, "GPA_by_GoOut", f))]
    assert any("GoOut" not in x for x in lines)  # null fields are omitted
    group = spark.read.json(out + "/group")
    assert dict(group.dtypes)["median_GPA"] == "double"  # JSON has no float type; values are 32-bit rounded
    assert spark.read.json(out + "/threshold").count() == 3


def test_report_job_rejects_bad_bound_before_writing(spark, edge, tmp_path):
    out = tmp_path / "never"
    with pytest.raises(ThresholdError):
        report.report_job(spark, edge, str(out), bounds=["GoOut,3,yes"])
    assert not out.exists()


def test_report_job_without_bounds_or_keys(spark, edge, tmp_path):
    summary = {r.output_name: r.n_rows for r in report.report_job(spark, edge, str(tmp_path / "o"), bounds=[], keys=[]).collect()}
    assert summary["threshold"] == 12 and summary["group"] == 1


def test_local_report_job(spark, edge, tmp_path):
    summary = {r.output_name: r.n_rows for r in report.local_report_job(spark, edge, str(tmp_path / "l")).collect()}
    assert summary == {"threshold": 3, "group": 5, "median": 5, "GPA_by_GoOut": 6}
    med = spark.read.json(str(tmp_path / "l" / "median"))
    assert med.where(F.col("Race") == "A").where("Romantic = 1").first().median_GPA == pytest.approx(3.1, rel=1e-7)


def test_percentages_reproduce_published_rates(spark):
    # Published per-GoOut counts and percentages of an 8,000,774-row run; division comes
    # before the multiplication by 100, which reproduces every percentage exactly.
    rows = [(1, 2470871, 37415, 1.5142433579090127), (2, 3060678, 46611, 1.5228978677273468),
            (3, 1934811, 29219, 1.5101733450967563), (4, 484835, 7424, 1.53124258768447),
            (5, 49579, 757, 1.526856128602836)]
    df = spark.createDataFrame(rows, "GoOut int, total long, hits long, published double")
    from gradewise.functions.columns import percentage
    got = df.select("published", percentage("hits", "total").alias("p")).collect()
    assert all(r.p == r.published for r in got)


def test_edge_table_profile(spark, edge):
    from gradewise.operators import profile as prof
    assert tuple(prof.profile_shape(edge).first()) == (12, 6)
    assert prof.profile_null_count(edge).first().n_missing_cells == 8
    assert prof.profile_duplicates(edge).count() == 1
    distinct = {r.column_name: r.n_distinct for r in prof.profile_distinct_counts(edge).collect()}
    assert [distinct[c] for c in edge.columns] == [2, 3, 6, 11, 5, 6]


def test_report_job_checks_bound_text_before_opening_the_source(spark, tmp_path):
    with pytest.raises(ThresholdError):
        report.report_job(spark, str(tmp_path / "no-such-table"), str(tmp_path / "out"), bounds=["GoOut,three,false"])
    with pytest.raises(ValueError):
        report.report_job(spark, spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA), str(tmp_path / "out"), keys=["Nope"])
    assert not (tmp_path / "out").exists()
