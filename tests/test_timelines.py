import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gradewise.operators import records as rec
from gradewise.operators.timelines import known_around
from gradewise.plans import records as plans
from tests.oracle import compare_query


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


def plain_around(rows):
    """(key, at, value) -> (value before, value after, place), by looking at every other row."""
    out = {}
    for key, at, _ in rows:
        group = sorted((a, v) for k, a, v in rows if k == key)
        earlier = [v for a, v in group if a < at and v is not None]
        later = [v for a, v in group if a > at and v is not None]
        out[key, at] = (earlier[-1] if earlier else None, later[0] if later else None, sum(a <= at for a, _ in group))
    return out


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_known_around_with_one_group_over_many_ranges(spark, partitions):
    source = random.Random(4)
    # One key holds most rows, so it spans many ranges, some of them without any known value.
    keys = [7] * 300 + [None] * 20 + [source.randrange(6) for _ in range(60)]
    rows = [(k, i, source.randrange(99) if source.random() < 0.05 else None) for i, k in enumerate(keys)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "k int, at int, v int").repartition(5)
        got = {(r.k, r.at): (r.v_before, r.v_after, r.place) for r in known_around(df, "k", ["at"], ["v"], ["v"], "place").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == plain_around(rows)


@pytest.mark.parametrize("query,sql", [(plans.record_history, plans.RECORD_HISTORY_SQL), (plans.filled_attributes, plans.FILLED_ATTRIBUTES_SQL),
                                       (plans.grade_change_audit, plans.GRADE_CHANGE_AUDIT_SQL), (plans.school_student_flow, plans.SCHOOL_STUDENT_FLOW_SQL)],
                         ids=["history", "filled", "grade_changes", "student_flow"])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_equals_sql(spark, query, sql, dataset):
    compare_query(spark, query, sql, _dir(dataset))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_history_at_a_moment_equals_the_merge_of_earlier_corrections(spark, dataset):
    records = spark.read.parquet(f"{_dir(dataset)}/student_records.parquet")
    updates = spark.read.parquet(f"{_dir(dataset)}/student_updates.parquet")
    history = rec.record_history(records, updates).checkpoint()
    columns = ["RecordID", *rec.UPDATABLE]
    for moment in (None, dt.datetime(2025, 3, 1)):
        known = updates if moment is None else updates.where(F.col("ChangedAt") <= F.lit(moment))
        merged = rec.apply_updates(records, known).select(columns)
        stood = rec.records_at(history, moment or dt.datetime(2100, 1, 1)).select(columns)
        assert stood.exceptAll(merged).count() == merged.exceptAll(stood).count() == 0


def test_history_of_a_revived_record(spark):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    base = spark.createDataFrame([(1, 2.0, 0.5, 1), (2, None, None, None)], "RecordID long, GPA double, AttendanceRate double, GoOut int")
    # Made-up corrections: a delete between updates, a repeated delivery, one that changes nothing, and an unknown record.
    updates = spark.createDataFrame(
        [(10, 1, "UPDATE", 3.0, None, 4, at(1)), (11, 1, "DELETE", None, None, None, at(2)), (12, 1, "UPDATE", None, 0.9, None, at(3)),
         (13, 1, "UPDATE", None, None, None, at(3)), (10, 1, "UPDATE", 3.0, None, 4, at(1)), (14, 5, "UPDATE", 1.0, None, None, at(1))],
        "UpdateID long, RecordID long, Op string, GPA double, AttendanceRate double, GoOut int, ChangedAt timestamp")
    rows = sorted(map(tuple, rec.record_history(base, updates).collect()), key=lambda r: r[:2])
    assert rows == [(1, 0, None, at(1), False, 2.0, 0.5, 1), (1, 1, at(1), at(2), False, 3.0, 0.5, 4), (1, 2, at(2), at(3), True, None, None, None),
                    (1, 3, at(3), at(3), False, 2.0, 0.9, 1), (1, 4, at(3), None, False, 2.0, 0.9, 1), (2, 0, None, None, False, None, None, None)]


def test_filling_twice_changes_nothing(spark):
    columns = ["Gender", "Race", "ParentalEducation"]
    records = spark.read.parquet(f"{_dir('sf0.001')}/student_records.parquet")
    once = rec.fill_from_neighbours(records, columns).checkpoint()
    times = rec.dedup_records(records).select("RecordID", "RecordedAt")
    again = rec.fill_from_neighbours(once.join(times, "RecordID"), columns)
    assert again.where("n_filled > 0").count() == 0
    assert once.drop("n_filled").exceptAll(again.drop("n_filled")).count() == 0
