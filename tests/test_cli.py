import json
import os

import pytest

from gradewise.functions.thresholds import ThresholdError
from gradewise.plans import cli


def test_report_from_csv(spark, tmp_path):
    # Made-up student rows written as a CSV export.
    src = tmp_path / "train.csv"
    src.write_text("Romantic,Race,GoOut,AttendanceRate,Age,GPA\n"
                   "0,A,3,0.80,15,2.0\n0,A,3,0.81,16,4.0\n1,B,5,0.60,18,\n0,,1,0.85,17,1.0\n")
    out = tmp_path / "out"
    cli.main(["report", "--dataset", str(src), "--out", str(out)])
    rate = [json.loads(line) for f in sorted(os.listdir(out / "GPA_by_GoOut")) if f.endswith(".json")
            for line in open(out / "GPA_by_GoOut" / f)]
    assert [r.get("GoOut") for r in rate] == [1, 3, 5]
    assert sum(1 for f in os.listdir(out / "threshold") if f.endswith(".json")) >= 1


def test_bad_threshold_stops_before_reading(tmp_path):
    with pytest.raises(ThresholdError):
        cli.main(["report", "--dataset", str(tmp_path / "missing.csv"), "--out", str(tmp_path / "o"),
                  "--threshold", "GoOut,3"])


def test_local_report_and_profile_jobs(spark, tmp_path):
    # Made-up student rows written as a CSV export.
    src = tmp_path / "train.csv"
    src.write_text("Romantic,Race,GoOut,AttendanceRate,Age,GPA\n"
                   "0,A,3,0.80,15,2.0\n0,A,3,0.81,16,4.0\n1,B,5,0.60,18,\n0,,1,0.85,17,1.0\n0,A,3,0.80,15,2.0\n")
    cli.main(["local-report", "--dataset", str(src), "--out", str(tmp_path / "local")])
    assert sorted(os.listdir(tmp_path / "local")) == ["GPA_by_GoOut", "group", "median", "threshold"]
    cli.main(["profile", "--dataset", str(src), "--out", str(tmp_path / "profile")])
    assert {"report", "shape", "type_counts", "string_values", "duplicates"} <= set(os.listdir(tmp_path / "profile"))
    dup = spark.read.json(str(tmp_path / "profile" / "duplicates"))
    assert dup.count() == 1


def test_no_bounds_no_keys_and_csv_copy(spark, tmp_path):
    # Made-up student rows written as a CSV export.
    src = tmp_path / "exports"
    src.mkdir()
    (src / "a.csv").write_text("Romantic,Race,GoOut,AttendanceRate,Age,GPA\n0,A,3,0.80,15,2.0\n1,B,1,0.95,16,4.0\n")
    cli.main(["report", "--dataset", str(src), "--format", "csv", "--out", str(tmp_path / "out"), "--no-threshold", "--no-group"])
    assert spark.read.json(str(tmp_path / "out/threshold")).count() == 2
    assert [(r.avg_GPA, r.median_GPA) for r in spark.read.json(str(tmp_path / "out/group")).collect()] == [(3.0, 3.0)]
    for times in (1, 2):
        cli.main(["csv-copy", "--dataset", str(src), "--out", str(tmp_path / "copy")])
        assert spark.read.csv(str(tmp_path / "copy")).count() == 2 * times
    with pytest.raises(SystemExit):
        cli.main(["report", "--dataset", str(src), "--out", str(tmp_path / "out"), "--no-group", "--group", "Race"])
