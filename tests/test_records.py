import datetime as dt
import os

import pytest

from gradewise.functions.thresholds import ThresholdError, parse_threshold
from gradewise.operators import records as rec
from gradewise.plans import records as pr
from gradewise.plans.report import RECORDS
from gradewise.sources.tables import read_table
from tests.oracle import assert_same_rows, compare_query, duck_rows

ORACLES = [
    (pr.valid_records, pr.VALID_RECORDS_SQL),
    (pr.quarantined_records, pr.QUARANTINED_RECORDS_SQL),
    (pr.deduplicated_records, pr.DEDUPLICATED_RECORDS_SQL),
    (pr.incremental_load, pr.INCREMENTAL_LOAD_SQL),
    (pr.current_records, pr.CURRENT_RECORDS_SQL),
    (pr.correction_audit, pr.CORRECTION_AUDIT_SQL),
]


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, fn, sql, dataset):
    compare_query(spark, fn, sql, _dir(dataset))


UPD_SCHEMA = "UpdateID long, RecordID long, Op string, GPA double, AttendanceRate double, GoOut int, ChangedAt timestamp"


def test_updates_order_delete_and_redelivery(spark):
    def t(hour):
        return dt.datetime(2025, 1, 1, hour)

    # Made-up corrections: out-of-order change times, a delete followed by an update,
    # an update for an unknown record and a redelivered copy.
    base = spark.createDataFrame([(1, 2.0, 0.5, 1), (2, 3.0, 0.6, 2), (3, 1.0, 0.7, 3)],
                                 "RecordID long, GPA double, AttendanceRate double, GoOut int")
    ups = [(10, 1, "UPDATE", 3.0, None, None, t(1)), (11, 1, "UPDATE", None, 0.9, None, t(2)),
           (12, 1, "UPDATE", 3.5, None, None, t(0)),          # older: loses to UpdateID 10
           (13, 2, "UPDATE", 4.0, None, 5, t(1)), (14, 2, "DELETE", None, None, None, t(2)),
           (15, 2, "UPDATE", None, None, 4, t(3)),            # after the delete: revives
           (16, 3, "DELETE", None, None, None, t(5)),
           (17, 9, "UPDATE", 1.0, None, None, t(1)),          # unknown record
           (10, 1, "UPDATE", 3.0, None, None, t(1))]          # redelivered copy
    updates = spark.createDataFrame(ups, UPD_SCHEMA)
    cur = {r.RecordID: (r.GPA, r.AttendanceRate, r.GoOut)
           for r in rec.apply_summary(base, rec.summarize_updates(updates)).collect()}
    assert cur == {1: (3.0, 0.9, 1), 2: (3.0, 0.6, 4)}
    assert rec.unknown_update_count(base, updates).first()[0] == 1
    # Arrival order does not matter: summaries of two halves merge to the same result.
    a, b = updates.limit(4), updates.subtract(updates.limit(4))
    merged = rec.merge_summaries(rec.summarize_updates(a), rec.summarize_updates(b))
    assert {r.RecordID: (r.GPA, r.AttendanceRate, r.GoOut) for r in rec.apply_summary(base, merged).collect()} == cur


def test_incremental_load_rerun_and_law(spark, tmp_path):
    data = _dir("sf0.01")
    records = read_table(spark, data, RECORDS)
    target = str(tmp_path / "inc")
    first = pr.incremental_load_job(spark, records, target, pr.DEFAULT_CUTOFF).count()
    again = pr.incremental_load_job(spark, records, target, pr.DEFAULT_CUTOFF).count()
    assert first == again
    assert len(os.listdir(os.path.join(target, "batches"))) == 1
    older = rec.dedup_records(records.where(records.LoadedAt <= pr.DEFAULT_CUTOFF)).count()
    assert first + older == rec.dedup_records(records).count()
    stored = pr._stored_cutoff(spark, target)
    assert stored is not None and stored >= pr.DEFAULT_CUTOFF.replace(tzinfo=None)
    # The next run resumes from the stored cutoff and finds nothing new.
    assert pr.incremental_load_job(spark, records, target).count() == 0


def _python_parse(spec, schema):
    try:
        t = parse_threshold(spec, schema)
        return (True, None, t.column_name, t.bound, t.is_maximum)
    except ThresholdError as e:
        return (False, e.error, None, None, None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_spec_parse_matches_python_parser(spark, dataset):
    data = _dir(dataset)
    records = read_table(spark, data, RECORDS)
    got = {r.SpecID: (r.valid, r.error, r.column_name, r.bound, r.is_maximum)
           for r in pr.threshold_spec_parse(spark, data).collect()}
    specs = read_table(spark, data, "threshold_specs").collect()
    expected = {r.SpecID: _python_parse(r.Spec, records.schema) for r in specs}
    assert got == expected
    errors = {v[1] for v in got.values()}
    assert {"null_spec", "field_count", "bad_flag", "bad_number", "unknown_column", "not_numeric"} <= errors


def test_spec_parse_examples(spark):
    schema = spark.createDataFrame([], "GPA double, Age int, Race string").schema
    assert parse_threshold(" GPA , 2.5 , true ", schema).is_maximum is True
    assert parse_threshold("gpa,３,TRUE", schema).bound == 3.0  # fullwidth digit three
    assert parse_threshold("Age,1e1,false", schema).bound == 10.0
    for spec, err in [("GPA,nan,true", "bad_number"), ("GPA,inf,true", "bad_number"), ("GPA,3,yes", "bad_flag"),
                      ("Race,3,true", "not_numeric"), ("Shoe,3,true", "unknown_column"), ("", "field_count")]:
        with pytest.raises(ThresholdError) as e:
            parse_threshold(spec, schema)
        assert e.value.error == err


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_request_counts_brute_force(spark, dataset):
    data = _dir(dataset)
    records = read_table(spark, data, RECORDS)
    specs = read_table(spark, data, "threshold_specs").collect()
    by_req = {}
    for r in specs:
        by_req.setdefault(r.RequestName, []).append(_python_parse(r.Spec, records.schema))
    expected = []
    for name, parsed in by_req.items():
        ok = all(p[0] for p in parsed)
        n = None
        if ok:
            where = " AND ".join(f"{p[2]} {'<=' if p[4] else '>='} {p[3]!r}" for p in parsed)
            n = duck_rows(data, f"SELECT count(*) FROM student_records WHERE {where}")[1][0][0]
        expected.append((name, len(parsed), ok, n))
    got = pr.threshold_request_counts(spark, data).collect()
    assert_same_rows(got, expected)


def test_changed_at_tie_goes_to_larger_update_id(spark):
    import datetime as dt
    base = spark.createDataFrame([(1, 2.0, 0.5, 1)], "RecordID long, GPA double, AttendanceRate double, GoOut int")
    at = dt.datetime(2025, 5, 1, 12)
    # Made-up corrections: two updates of one record with the same change time.
    ups = [(21, 1, "UPDATE", 3.9, None, None, at), (20, 1, "UPDATE", 1.1, None, None, at),
           (30, 1, "DELETE", None, None, None, at - dt.timedelta(hours=1))]
    updates = spark.createDataFrame(ups, UPD_SCHEMA)
    got = rec.apply_summary(base, rec.summarize_updates(updates)).collect()
    assert [(r.RecordID, r.GPA) for r in got] == [(1, 3.9)]
