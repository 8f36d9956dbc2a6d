import datetime as dt
import os
import re

import pytest

from gradewise.plans import ingest
from gradewise.sources import exports
from gradewise.sources.tables import read_table
from tests.oracle import assert_same_rows

HEADER = "StudentID,SchoolID,Age,Race,Romantic,GoOut,AttendanceRate,GPA,RecordedAt"
TYPES = ["bigint", "int", "int", "string", "int", "int", "double", "double", "timestamp"]


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


def _field(f):
    t = f.strip(" ")
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        t = t[1:-1]
    t = t.strip(" ")
    return None if t.lower() in ("", "na", "n/a", "null") else t


def _convert(v, t):
    if v is None:
        return None, True
    if t in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return None, False
        x = int(v)
        lim = 2**31 if t == "int" else 2**63
        return (x, True) if -lim <= x < lim else (None, False)
    if t == "double":
        return (float(v), True) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else (None, False)
    if t == "timestamp":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
            return None, False
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    return v, True


def brute_force(rows):
    """Plain-Python statement of the ingestion rules, line by line."""
    typed, bad, summary = [], [], {}
    for r in rows:
        line = r.Line
        if r.LineNo == 1 and line.startswith("\ufeff"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        s = summary.setdefault(r.FileName, [0, 0, 0, 0, False])
        s[0] += 1
        if r.LineNo == 1:
            s[4] = line == HEADER
        if line == "" or line == HEADER:
            s[1] += 1
            continue
        fields = [_field(f) for f in re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)]
        if len(fields) != 9:
            bad.append((r.LineID, r.FileName, r.LineNo, r.Line, "field_count"))
            s[3] += 1
            continue
        conv = [_convert(v, t) for v, t in zip(fields, TYPES)]
        ok = all(c[1] for c in conv) and conv[0][0] is not None and conv[1][0] is not None
        if ok:
            typed.append((r.FileName, r.LineNo, *[c[0] for c in conv]))
            s[2] += 1
        else:
            bad.append((r.LineID, r.FileName, r.LineNo, r.Line, "bad_value"))
            s[3] += 1
    return typed, bad, [(k, *v) for k, v in summary.items()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingestion_matches_brute_force(spark, dataset):
    data = _dir(dataset)
    rows = read_table(spark, data, "export_lines").collect()
    typed, bad, summary = brute_force(rows)
    assert_same_rows(ingest.typed_export_rows(spark, data).collect(), typed)
    assert_same_rows(ingest.export_quarantine(spark, data).collect(), bad)
    assert_same_rows(ingest.export_file_summary(spark, data).collect(), summary)
    assert {r[4] for r in bad} == {"field_count", "bad_value"}


def test_edge_lines(spark):
    # Made-up export lines: BOM, carriage returns, quotes with a comma, null tokens, bad values.
    lines = [
        (1, "f.csv", 1, "\ufeff" + HEADER + "\r"),
        (2, "f.csv", 2, '1,10, 14 ,"Two, or more",0,NA,0.5,3.5,2025-01-02 03:04:05\r'),
        (3, "f.csv", 3, "1,10,14,White,0,1,0.5,4,0,2025-01-02 03:04:05"),
        (4, "f.csv", 4, "1,10,three,White,0,1,0.5,3.0,2025-01-02 03:04:05"),
        (5, "f.csv", 5, ""),
        (6, "f.csv", 6, HEADER),
        (7, "f.csv", 7, "null,10,14,White,0,1,0.5,3.0,"),
        (8, "g.csv", 1, "2,11,15,Black,1,2,.5,3.,2025/01/02 03:04:05"),
    ]
    df = spark.createDataFrame(lines, "LineID long, FileName string, LineNo int, Line string")
    typed = ingest.exports.ingest_lines(df).collect()
    assert [(r.LineNo, r.Race, r.GoOut, r.RecordedAt) for r in typed] == [(2, "Two, or more", None, dt.datetime(2025, 1, 2, 3, 4, 5))]
    reasons = {(r.FileName, r.LineNo): r.reason for r in exports.quarantine_lines(df).collect()}
    assert reasons == {("f.csv", 3): "field_count", ("f.csv", 4): "bad_value", ("f.csv", 7): "bad_value",
                       ("g.csv", 1): "bad_value"}  # slashes in the timestamp do not fit the schema
    summary = {r.FileName: (r.n_lines, r.n_skipped, r.n_valid, r.n_rejected, r.has_header)
               for r in exports.file_summary(df).collect()}
    assert summary["f.csv"] == (7, 3, 1, 3, True)


def test_schema_inference(spark):
    data = _dir("sf0.01")
    types = {r.column_name: r.data_type for r in ingest.export_schema_inference(spark, data).collect()}
    assert types["StudentID"] in ("bigint", "string") and types["Race"] == "string"
    profile = {r.column_name for r in ingest.export_profile(spark, data).collect()}
    assert "GPA" in profile


def test_fields_are_split_outside_quotes_from_left_to_right(spark):
    from gradewise.sources.exports import split_fields

    # Lines made up for the test; the last two have an unpaired quote.
    lines = {'a,"b,c",d': ["a", "b,c", "d"], '"",x': [None, "x"], 'a,"b,c': ["a", '"b,c'], '"a",b"c,d': ["a", 'b"c,d'],
             ",".join(['"x,y"'] * 100_000): ["x,y"] * 100_000}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in rows.select("line", split_fields(rows.line)).collect():
        assert fields == lines[line]
