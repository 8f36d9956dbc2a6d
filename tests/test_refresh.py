import os

import pytest
from pyspark.sql import functions as F

from gradewise.operators import records as rec
from gradewise.plans import refresh
from gradewise.plans.report import GPA_GROUP_STATS_SQL, PERFECT_GPA_RATE_SQL, THRESHOLD_EXTRACT_SQL, rate_table, stats_table
from gradewise.plans.records import CURRENT_RECORDS_SQL, QUARANTINED_RECORDS_SQL, VALID_RECORDS_SQL
from gradewise.sources.sinks import read_json
from tests.oracle import assert_same_rows, duck


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_five_outputs_equal_sql_over_the_merged_table(spark, tmp_path, dataset):
    tables = [spark.read.parquet(f"{_dir(dataset)}/{t}.parquet") for t in ("student_records", "student_updates", "schools")]
    out = str(tmp_path / "reports")
    rows = {r.output_name: r.n_rows for r in refresh.refresh_job(*tables, out).collect()}

    con = duck(_dir(dataset))
    con.execute(f"CREATE TABLE merged AS {CURRENT_RECORDS_SQL}")
    con.execute("CREATE OR REPLACE VIEW student_records AS SELECT * FROM merged")
    expected = {"quarantine": con.execute(QUARANTINED_RECORDS_SQL).fetchall()}
    con.execute(f"CREATE TABLE valid AS {VALID_RECORDS_SQL}")
    con.execute("CREATE OR REPLACE VIEW student_records AS SELECT * FROM valid")
    expected |= {"current": con.execute("SELECT * FROM valid").fetchall(), "threshold": con.execute(THRESHOLD_EXTRACT_SQL).fetchall(),
                 "group": con.execute(GPA_GROUP_STATS_SQL).fetchall(), "GPA_by_GoOut": con.execute(PERFECT_GPA_RATE_SQL).fetchall()}
    assert rows == {name: len(r) for name, r in expected.items()}

    current = spark.read.parquet(f"{out}/current")
    stored = {"current": current, "quarantine": spark.read.parquet(f"{out}/quarantine"), "threshold": read_json(spark, f"{out}/threshold", current.schema),
              "group": read_json(spark, f"{out}/group", stats_table(current).schema), "GPA_by_GoOut": read_json(spark, f"{out}/GPA_by_GoOut", rate_table(current).schema)}
    for name, df in stored.items():
        assert_same_rows(df.collect(), expected[name])


def test_rerun_and_repeated_deliveries_leave_the_same_outputs(spark, tmp_path):
    records, updates, schools = (spark.read.parquet(f"{_dir('sf0.001')}/{t}.parquet") for t in ("student_records", "student_updates", "schools"))
    out = str(tmp_path)
    first = refresh.refresh_job(records, updates, schools, out).collect()
    kept = spark.read.parquet(f"{out}/current").checkpoint()
    again = refresh.refresh_job(records.union(records.limit(50)), updates.union(updates).orderBy(F.desc("ArrivedAt")), schools, out).collect()
    assert again == first
    assert spark.read.parquet(f"{out}/current").exceptAll(kept).count() == 0
    assert sum(r.n_rows for r in first[:2]) == rec.apply_updates(records, updates).count()
