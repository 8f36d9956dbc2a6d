import os

import pytest

from gradewise.operators import profile as prof
from gradewise.plans import profiling as pr
from tests.oracle import compare_query

ORACLES = [
    (pr.records_shape, pr.RECORDS_SHAPE_SQL),
    (pr.records_schema, pr.RECORDS_SCHEMA_SQL),
    (pr.records_type_counts, pr.RECORDS_TYPE_COUNTS_SQL),
    (pr.records_distinct_counts, pr.RECORDS_DISTINCT_COUNTS_SQL),
    (pr.records_string_values, pr.RECORDS_STRING_VALUES_SQL),
    (pr.records_ranges, pr.RECORDS_RANGES_SQL),
    (pr.records_null_count, pr.RECORDS_NULL_COUNT_SQL),
    (pr.records_duplicates, pr.RECORDS_DUPLICATES_SQL),
    (pr.records_profile_report, pr.RECORDS_PROFILE_REPORT_SQL),
]


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, fn, sql, dataset):
    compare_query(spark, fn, sql, _dir(dataset))


def test_edge_profile(spark):
    # Made-up rows: nulls, a NaN, -0.0 next to 0.0, and one repeated row.
    rows = [(1, "a", 0.0), (1, "a", 0.0), (2, None, -0.0), (None, "b ", float("nan")), (3, "B", None)]
    df = spark.createDataFrame(rows, "i int, s string, d double")
    distinct = {r.column_name: r.n_distinct for r in prof.profile_distinct_counts(df).collect()}
    assert distinct == {"i": 4, "s": 4, "d": 2}
    assert prof.profile_null_count(df).first().n_missing_cells == 4
    assert [tuple(r) for r in prof.profile_duplicates(df).collect()] == [(1, "a", 0.0)]
    ranges = {r.column_name: (r.min_value, r.max_value) for r in prof.profile_ranges(df).collect()}
    assert ranges == {"i": (1.0, 3.0), "d": (0.0, 0.0)}
    values = sorted((r.column_name, r.value) for r in prof.profile_string_values(df).collect() if r.value)
    assert values == [("s", "B"), ("s", "a"), ("s", "b ")]


def test_duplicates_of_a_row_spread_over_partitions(spark):
    # Made-up rows: one row repeated 40 times across several partitions, plus single rows.
    rows = [(1, "hot")] * 40 + [(i, "x") for i in range(2, 12)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "i int, s string").repartition(5)
    dup = prof.profile_duplicates(df).collect()
    assert sorted((r.i or 0, r.s or "") for r in dup) == [(0, "")] * 2 + [(1, "hot")] * 39
