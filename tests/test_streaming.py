"""Streaming jobs fed with records split into many arriving files, including a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from gradewise.operators import records as rec
from gradewise.operators.filters import threshold_filter
from gradewise.plans import ingest, report
from gradewise.plans.report import RECORDS
from gradewise.sources.tables import read_table
from gradewise.streaming import jobs
from gradewise.streaming.tables import BatchRuns
from gradewise.sources.sinks import read_json
from tests.oracle import assert_same_rows

N_FILES = 6


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


@pytest.fixture(scope="module")
def arrivals(spark):
    """The odd records split into files by LoadedAt order, plus the updates by ArrivedAt."""
    data = _dir("odd")
    root = tempfile.mkdtemp(prefix="arrivals-")
    records = read_table(spark, data, RECORDS)
    updates = read_table(spark, data, "student_updates")
    for name, df, col in (("records", records, "LoadedAt"), ("updates", updates, "ArrivedAt")):
        part = df.withColumn("__part", F.ntile(N_FILES).over(Window.orderBy(col)))
        for i in range(1, N_FILES + 1):
            part.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{root}/{name}/{i:03d}")
    return data, root, records, updates


def _stream(spark, root, name, schema, n=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", n)
            .option("recursiveFileLookup", True).parquet(f"{root}/{name}"))


def test_extract_and_dedup_and_rate(spark, arrivals, tmp_path):
    data, root, records, _ = arrivals
    s = _stream(spark, root, "records", records.schema)
    jobs.run(jobs.threshold_extract_stream(s, str(tmp_path / "x"), str(tmp_path / "xc")))
    got = read_json(spark, str(tmp_path / "x"), records.schema)
    expected = threshold_filter(records, report.DEFAULT_BOUNDS)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0

    jobs.run(jobs.dedup_stream(_stream(spark, root, "records", records.schema), str(tmp_path / "d"), str(tmp_path / "dc")))
    dedup = spark.read.parquet(str(tmp_path / "d"))
    assert dedup.count() == rec.dedup_records(records).count() == dedup.select("RecordID").distinct().count()

    jobs.run(jobs.perfect_rate_stream(_stream(spark, root, "records", records.schema), str(tmp_path / "r"), str(tmp_path / "rc")))
    assert_same_rows(jobs.perfect_rate_result(spark, str(tmp_path / "r")).collect(), report.rate_table(records).collect())


def test_group_stats_with_restart(spark, arrivals, tmp_path):
    data, root, records, _ = arrivals
    out, ck = str(tmp_path / "h"), str(tmp_path / "hc")
    # The first run sees half of the files; the restarted run picks up the rest from the checkpoint.
    src = tempfile.mkdtemp(prefix="landing-")
    names = sorted(os.listdir(f"{root}/records"))
    for name in names[: N_FILES // 2]:
        os.symlink(f"{root}/records/{name}", f"{src}/{name}")

    def stream():
        return _stream(spark, src, "", records.schema)

    jobs.run(jobs.group_stats_stream(stream(), out, ck))
    seen = spark.read.schema(records.schema).option("recursiveFileLookup", True).parquet(*(f"{root}/records/{n}" for n in names[: N_FILES // 2]))
    assert_same_rows(jobs.group_stats_result(spark, out).collect(), report.stats_table(seen).collect(), rel=1e-9)
    for name in names[N_FILES // 2:]:
        os.symlink(f"{root}/records/{name}", f"{src}/{name}")
    jobs.run(jobs.group_stats_stream(stream(), out, ck))
    jobs.run(jobs.group_stats_stream(stream(), out, ck))  # nothing new: nothing repeated
    assert_same_rows(jobs.group_stats_result(spark, out).collect(), report.stats_table(records).collect(), rel=1e-9)


def test_runs_stay_few_and_repeated_batches_change_nothing(spark, tmp_path):
    runs = BatchRuns(str(tmp_path), lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n")), fan_in=3)
    part = lambda i: spark.createDataFrame([(i % 2, 1), (None, i)], "k int, n long").coalesce(1)
    for i in range(10):
        runs.add(part(i), i)
        if i in (2, 8):
            runs.add(part(i), i)  # as after a failure
        got = {r.k: r.n for r in runs.read(spark, part(0).schema, i).collect()}
        assert got == {k: n for k, n in ((0, i // 2 + 1), (1, (i + 1) // 2), (None, i * (i + 1) // 2)) if n or k is None}
        assert len(list(runs._runs(i + 1))) <= 5
    assert [p.removeprefix(f"{tmp_path}/") for p in runs._runs(10)] == ["level=2/batch=8", "level=0/batch=9"]


def test_updates_stream_matches_batch(spark, arrivals, tmp_path):
    data, root, records, updates = arrivals
    s = _stream(spark, root, "updates", updates.schema)
    jobs.run(jobs.updates_stream(records, s, str(tmp_path / "u"), str(tmp_path / "uc")))
    got = jobs.current_records(spark, str(tmp_path / "u"), records.schema)
    expected = rec.apply_updates(records, updates)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_daily_intake_and_windows(spark, arrivals, tmp_path):
    data, root, records, _ = arrivals
    jobs.run(jobs.daily_intake_stream(_stream(spark, root, "records", records.schema), str(tmp_path / "i"), str(tmp_path / "ic")))
    got = jobs.daily_intake_result(spark, str(tmp_path / "i"))
    assert got.agg(F.sum("n_rows")).first()[0] == records.count()
    jobs.run(jobs.hourly_school_counts_stream(_stream(spark, root, "records", records.schema), str(tmp_path / "w"), str(tmp_path / "wc")))
    windows = spark.read.parquet(str(tmp_path / "w"))
    assert 0 < windows.agg(F.sum("n_rows")).first()[0] <= records.count()


def test_csv_ingest_stream(spark, tmp_path):
    data = _dir("sf0.01")
    lines = read_table(spark, data, "export_lines")
    src = str(tmp_path / "lines")
    lines.repartition(3, "FileName").write.parquet(src)
    s = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.run(jobs.csv_ingest_stream(s, str(tmp_path / "o"), str(tmp_path / "oc")))
    typed = spark.read.parquet(str(tmp_path / "o/typed")).drop("batch")
    assert_same_rows(typed.collect(), ingest.typed_export_rows(spark, data).collect())


def test_watermark_drops_rows_arriving_too_late(spark, tmp_path):
    # Made-up arrivals for one school: 30 hourly rows, then an on-time row, then a row
    # recorded a day before the first ones (older than the 1-day watermark) in a later file.
    # Late rows are judged against the watermark of the previous micro-batch.
    schema = "SchoolID int, RecordedAt timestamp"
    day = dt.datetime(2025, 3, 10)
    files = [[(1, day + dt.timedelta(hours=h)) for h in range(0, 30)],
             [(1, day + dt.timedelta(hours=29, minutes=30))],
             [(1, day - dt.timedelta(days=1)), (2, day + dt.timedelta(days=3))]]
    src = tmp_path / "landing"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src / f"f{i}"))
    s = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
         .option("recursiveFileLookup", True).parquet(str(src)))
    q = jobs.run(jobs.hourly_school_counts_stream(s, str(tmp_path / "w"), str(tmp_path / "wc")))
    dropped = sum(op["numRowsDroppedByWatermark"] for p in q.recentProgress for op in p["stateOperators"])
    got = {(r.SchoolID, r.window_start): r.n_rows for r in spark.read.parquet(str(tmp_path / "w")).collect()}
    assert dropped == 1
    assert (1, day - dt.timedelta(days=1)) not in got           # too late: dropped
    assert got[(1, day + dt.timedelta(hours=29))] == 2           # on time: counted with its hour
    assert sum(v for (school, _), v in got.items() if school == 1) == 31


def test_streamed_tables_may_be_folders(spark, data_dirs, tmp_path):
    from gradewise.plans import records as pr
    from gradewise.plans import report
    from gradewise.streaming import queries

    for name in ("student_records", "student_updates"):
        table = spark.read.parquet(f"{data_dirs['sf0.001']}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    assert sorted(queries.stream_perfect_gpa_rate(spark, folder).collect(), key=str) == sorted(report.perfect_gpa_rate(spark, folder).collect(), key=str)
    assert queries.stream_apply_updates(spark, folder).count() == pr.current_records(spark, folder).count()
    spark.read.parquet(f"{folder}/student_updates.parquet").where("false").write.mode("overwrite").parquet(str(tmp_path / "none" / "student_updates.parquet"))
    spark.read.parquet(f"{folder}/student_records.parquet").write.parquet(str(tmp_path / "none" / "student_records.parquet"))
    before = queries.stream_apply_updates(spark, str(tmp_path / "none"))
    assert before.count() == pr.deduplicated_records(spark, folder).count()


def test_a_first_batch_without_corrections_writes_the_base_records(spark, tmp_path):
    # Made-up records and corrections; the first file holds no correction.
    records = spark.range(100).select(F.col("id").alias("RecordID"), F.lit(2.0).alias("GPA"), F.lit(0.9).alias("AttendanceRate"), F.lit(1).alias("GoOut"))
    schema = "UpdateID long, RecordID long, Op string, GPA double, AttendanceRate double, GoOut int, ChangedAt timestamp"
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for rows, changed in (([], {}), ([(1, 5, "UPDATE", 3.0, None, None, dt.datetime(2025, 3, 10))], {5: 3.0})):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        jobs.run(jobs.updates_stream(records, spark.readStream.schema(schema).parquet(landing), out, checkpoint))
        got = {r.RecordID: r.GPA for r in jobs.current_records(spark, out, records.schema).collect()}
        assert got == {i: changed.get(i, 2.0) for i in range(100)}


def test_one_correction_rewrites_one_bucket(spark, tmp_path):
    # Made-up records and corrections; the second file corrects a single record.
    records = spark.range(1000).select(F.col("id").alias("RecordID"), F.lit(2.0).alias("GPA"), F.lit(0.9).alias("AttendanceRate"), F.lit(1).alias("GoOut"))
    schema = "UpdateID long, RecordID long, Op string, GPA double, AttendanceRate double, GoOut int, ChangedAt timestamp"
    at = dt.datetime(2025, 3, 10)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    files = []
    for rows in ([(1, 5, "UPDATE", 3.0, None, None, at), (2, 6, "DELETE", None, None, None, at)], [(3, 7, "UPDATE", 4.0, None, None, at)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        jobs.run(jobs.updates_stream(records, spark.readStream.schema(schema).parquet(landing), out, checkpoint))
        files.append({p.parent.name: p.name for p in (tmp_path / "out/current").glob("bucket=*/*.parquet")})
    assert len(files[0]) == len(files[1]) == 64
    assert sum(files[1][bucket] != name for bucket, name in files[0].items()) == 1
    got = {r.RecordID: r.GPA for r in jobs.current_records(spark, out, records.schema).collect()}
    assert got == {i: {5: 3.0, 7: 4.0}.get(i, 2.0) for i in range(1000) if i != 6}


def test_each_table_written_shuffles_its_records_once(spark, tmp_path, monkeypatch):
    # Made-up records, each delivered twice, and corrections of every tenth.
    columns = ["RecordID", F.lit(2.0).alias("GPA"), F.lit(0.9).alias("AttendanceRate"), F.lit(1).alias("GoOut")]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.range(2000).select((F.col("id") % 1000).alias("RecordID")).select(*columns).write.parquet(str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records"))
    schema = "UpdateID long, RecordID long, Op string, GPA double, AttendanceRate double, GoOut int, ChangedAt timestamp"
    at = dt.datetime(2025, 3, 10)
    spark.createDataFrame([(i, i, "UPDATE", 3.0, None, None, at) for i in range(0, 1000, 10)], schema).write.parquet(landing)
    plans, write = {}, DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        plans[os.path.relpath(path, out)] = writer._df._jdf.queryExecution().executedPlan().toString()
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with more corrections than fit into a broadcast
    try:
        jobs.run(jobs.updates_stream(records, spark.readStream.schema(schema).parquet(landing), out, str(tmp_path / "checkpoint"), buckets=70))
    finally:
        spark.conf.set(limit, before)
    # The current table also shuffles the corrections.
    assert {name: plans[name].count("Exchange ") for name in ("base", "current")} == {"base": 1, "current": 2}
    got = [(r.RecordID, r.GPA) for r in jobs.current_records(spark, out, records.schema).collect()]
    assert sorted(got) == [(i, 2.0 if i % 10 else 3.0) for i in range(1000)]


def test_a_bucket_that_loses_its_last_record_is_replaced(spark, tmp_path):
    # Made-up records and corrections: two records in two buckets, one deleted by the second file and revived by the third.
    records = spark.range(2).select(F.col("id").alias("RecordID"), F.lit(2.0).alias("GPA"), F.lit(0.9).alias("AttendanceRate"), F.lit(1).alias("GoOut"))
    schema = "UpdateID long, RecordID long, Op string, GPA double, AttendanceRate double, GoOut int, ChangedAt timestamp"
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    at = lambda hour: dt.datetime(2025, 3, 10, hour)
    steps = [((1, 0, "UPDATE", 3.0, None, None, at(1)), {0: 3.0, 1: 2.0}), ((2, 1, "DELETE", None, None, None, at(2)), {0: 3.0}),
             ((3, 1, "UPDATE", 4.0, None, None, at(3)), {0: 3.0, 1: 4.0})]
    for row, expected in steps:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
        jobs.run(jobs.updates_stream(records, spark.readStream.schema(schema).parquet(landing), out, checkpoint))
        assert {r.RecordID: r.GPA for r in jobs.current_records(spark, out, records.schema).collect()} == expected
