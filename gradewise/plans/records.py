"""Record-cleaning jobs and queries: validation, dedup, corrections, incremental loads, specs.

Jobs write Parquet tables (replacing earlier content, so a rerun after a stop gives the
same tables) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators import records as rec
from gradewise.operators.thresholds import parse_specs, request_counts
from gradewise.plans.report import RECORDS, stats_table
from gradewise.session import work_dir
from gradewise.sources.sinks import write_json, write_parquet
from gradewise.sources.tables import read_table

SCHOOLS = "schools"
UPDATES = "student_updates"
SPECS = "threshold_specs"
DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def validate_job(records: DataFrame, schools: DataFrame, out_dir: str) -> dict[str, int]:
    """Write valid rows to ``validated`` and failing rows to ``quarantine``; return row counts."""
    valid, bad = rec.split_valid(records, schools)
    return {"validated": write_parquet(valid, f"{out_dir}/validated"),
            "quarantine": write_parquet(bad, f"{out_dir}/quarantine")}


def dedup_job(records: DataFrame, out_dir: str) -> int:
    return write_parquet(rec.dedup_records(records), f"{out_dir}/records")


def upsert_job(records: DataFrame, updates: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the current records table and a metrics row counting ignored updates."""
    base = rec.dedup_records(records)
    n = write_parquet(rec.apply_summary(base, rec.summarize_updates(updates)), f"{out_dir}/current")
    ignored = int(rec.unknown_update_count(records, updates).first()[0])
    metrics = records.sparkSession.createDataFrame([(ignored,)], "n_ignored_updates bigint")
    write_json(metrics, f"{out_dir}/metrics", count=False)
    return {"current": n, "ignored_updates": ignored}


def _stored_cutoff(spark: SparkSession, target_dir: str):
    try:
        return spark.read.schema("cutoff timestamp").json(f"{target_dir}/_state").agg(F.max("cutoff")).first()[0]
    except AnalysisException:
        return None


def incremental_load_job(spark: SparkSession, records: DataFrame, target_dir: str, cutoff=None) -> DataFrame:
    """Load rows first loaded after the cutoff into a batch folder named by the cutoff.

    The cutoff defaults to the one stored by the previous run.  The batch folder is replaced
    on a rerun with the same cutoff, so nothing is written twice.  After the batch write
    succeeded, the new cutoff (largest LoadedAt loaded) is appended to a log whose largest entry
    counts, so a stop at any point leaves the earlier cutoffs in place.
    """
    if cutoff is None:
        cutoff = _stored_cutoff(spark, target_dir) or DEFAULT_CUTOFF
    new = rec.rows_loaded_after(records, cutoff)
    stamp = (cutoff.astimezone(dt.timezone.utc) if cutoff.tzinfo else cutoff).strftime("%Y%m%dT%H%M%S%f")
    batch = f"{target_dir}/batches/after={stamp}"
    write_parquet(new, batch)
    loaded = spark.read.parquet(batch)
    latest = loaded.agg(F.coalesce(F.max("LoadedAt"), F.lit(cutoff)).alias("cutoff"))
    write_json(latest, f"{target_dir}/_state", mode="append", count=False)
    return loaded


# ---- queries: (spark, data_dir) -> DataFrame -------------------------------------------

def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records passing every domain rule; failing rows are written to a quarantine beside them."""
    out = work_dir(spark, "records_validation")
    validate_job(read_table(spark, data_dir, RECORDS), read_table(spark, data_dir, SCHOOLS), out)
    return spark.read.parquet(f"{out}/validated")


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """RecordID and first broken domain rule of each failing records row."""
    _, bad = rec.split_valid(read_table(spark, data_dir, RECORDS), read_table(spark, data_dir, SCHOOLS))
    return bad


def deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per RecordID (repeated deliveries removed), written as a table."""
    out = work_dir(spark, "dedup_records")
    dedup_job(read_table(spark, data_dir, RECORDS), out)
    return spark.read.parquet(f"{out}/records")


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current records after merging the corrections feed, written as a table."""
    out = work_dir(spark, "apply_updates_upsert")
    upsert_job(read_table(spark, data_dir, RECORDS), read_table(spark, data_dir, UPDATES), out)
    return spark.read.parquet(f"{out}/current")


def current_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA statistics per Romantic and Race over the current (corrected) records."""
    current = rec.apply_updates(read_table(spark, data_dir, RECORDS), read_table(spark, data_dir, UPDATES))
    return stats_table(current)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records first loaded after the default cutoff, loaded into a batch folder."""
    return incremental_load_job(spark, read_table(spark, data_dir, RECORDS), work_dir(spark, "incremental_load"),
                                DEFAULT_CUTOFF)


def threshold_spec_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted threshold spec parsed and validated against the records columns."""
    specs = read_table(spark, data_dir, SPECS)
    parsed = parse_specs(specs, read_table(spark, data_dir, RECORDS))
    return parsed.select("SpecID", "RequestName", "valid", "error", "column_name", "bound", "is_maximum")


def threshold_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitted request: its specs, whether all are valid, and the records its bounds select."""
    records = read_table(spark, data_dir, RECORDS)
    parsed = parse_specs(read_table(spark, data_dir, SPECS), records)
    return request_counts(parsed, records)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corrected record: corrections received, deletes, redelivered copies, the largest
    delay between a change and its arrival, and whether the record exists.

    Copies are collapsed per (RecordID, UpdateID) with a partial aggregate before counting,
    so a record with many corrections never needs its updates in one place.
    """
    updates = read_table(spark, data_dir, UPDATES)
    per_update = updates.groupBy("RecordID", "UpdateID").agg(
        F.count(F.lit(1)).alias("__copies"), F.first("Op").alias("Op"),
        F.max(F.unix_micros("ArrivedAt") - F.unix_micros("ChangedAt")).alias("__lag"))
    audit = per_update.groupBy("RecordID").agg(
        F.count(F.lit(1)).alias("n_updates"), F.count_if(F.col("Op") == "DELETE").alias("n_deletes"),
        F.sum(F.col("__copies") - 1).alias("n_redelivered"),
        (F.max("__lag") / 3_600_000_000).alias("max_arrival_lag_hours"))
    ids = read_table(spark, data_dir, RECORDS).select(F.col("RecordID").alias("__rid")).distinct()
    joined = audit.join(ids, audit["RecordID"] == ids["__rid"], "left")
    return joined.select("RecordID", "n_updates", "n_deletes", "n_redelivered", "max_arrival_lag_hours",
                         F.col("__rid").isNotNull().alias("record_known"))


def history_job(records: DataFrame, updates: DataFrame, out_dir: str) -> int:
    """Write every version of every record to ``history``, replacing earlier content; return the number of versions."""
    return write_parquet(rec.record_history(records, updates), f"{out_dir}/history")


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every record with the time it was valid, written as a table."""
    out = work_dir(spark, "record_history")
    history_job(read_table(spark, data_dir, RECORDS), read_table(spark, data_dir, UPDATES), out)
    return spark.read.parquet(f"{out}/history")


def filled_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, race and parents' education of every record, missing ones filled from the student's other records."""
    return rec.fill_from_neighbours(read_table(spark, data_dir, RECORDS), ["Gender", "Race", "ParentalEducation"])


def grade_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: how corrections raised or lowered grades already recorded, and made them perfect."""
    return rec.grade_change_audit(read_table(spark, data_dir, RECORDS), record_history(spark, data_dir))


def school_student_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and term: students who are new, stayed, or changed schools."""
    return rec.student_flow(read_table(spark, data_dir, RECORDS))


# ---- DuckDB SQL stating the same results, used by the tests ------------------------------

_FAILED_RULE_SQL = """
CASE WHEN r.GPA IS NOT NULL AND (r.GPA < 0 OR r.GPA > 4 OR isnan(r.GPA)) THEN 'gpa_range'
     WHEN r.AttendanceRate IS NOT NULL AND (r.AttendanceRate < 0 OR r.AttendanceRate > 1 OR isnan(r.AttendanceRate)) THEN 'attendance_range'
     WHEN r.GoOut IS NOT NULL AND (r.GoOut < 1 OR r.GoOut > 5) THEN 'goout_range'
     WHEN r.Age IS NOT NULL AND (r.Age < 10 OR r.Age > 25) THEN 'age_range'
     WHEN (r.Romantic IS NOT NULL AND r.Romantic NOT IN (0, 1))
       OR (r.Extracurricular IS NOT NULL AND r.Extracurricular NOT IN (0, 1)) THEN 'flag_value'
     WHEN r.SchoolID IS NOT NULL AND s.SchoolID IS NULL THEN 'unknown_school' END
"""

VALID_RECORDS_SQL = f"""
SELECT r.* FROM student_records r LEFT JOIN schools s ON r.SchoolID = s.SchoolID
WHERE ({_FAILED_RULE_SQL}) IS NULL
"""

QUARANTINED_RECORDS_SQL = f"""
SELECT r.RecordID, {_FAILED_RULE_SQL} AS failed_rule
FROM student_records r LEFT JOIN schools s ON r.SchoolID = s.SchoolID
WHERE ({_FAILED_RULE_SQL}) IS NOT NULL
"""

DEDUPLICATED_RECORDS_SQL = "SELECT DISTINCT * FROM student_records"

INCREMENTAL_LOAD_SQL = """
SELECT DISTINCT * FROM student_records WHERE RecordID IN (
  SELECT RecordID FROM student_records GROUP BY RecordID
  HAVING min(LoadedAt) > TIMESTAMPTZ '2026-01-01 00:00:00+00')
"""

CURRENT_RECORDS_SQL = """
WITH base AS (SELECT DISTINCT * FROM student_records),
u AS (SELECT DISTINCT * FROM student_updates WHERE RecordID IN (SELECT RecordID FROM base)),
last_op AS (SELECT RecordID, Op FROM u
            QUALIFY row_number() OVER (PARTITION BY RecordID ORDER BY ChangedAt DESC, UpdateID DESC) = 1),
last_del AS (SELECT RecordID, max((ChangedAt, UpdateID)) AS d FROM u WHERE Op = 'DELETE' GROUP BY RecordID),
after AS (SELECT u.* FROM u LEFT JOIN last_del l USING (RecordID)
          WHERE u.Op = 'UPDATE' AND (l.d IS NULL OR (u.ChangedAt, u.UpdateID) > l.d)),
g AS (SELECT RecordID, arg_max(GPA, (ChangedAt, UpdateID)) FILTER (WHERE GPA IS NOT NULL) AS GPA FROM after GROUP BY RecordID),
a AS (SELECT RecordID, arg_max(AttendanceRate, (ChangedAt, UpdateID)) FILTER (WHERE AttendanceRate IS NOT NULL) AS AttendanceRate FROM after GROUP BY RecordID),
o AS (SELECT RecordID, arg_max(GoOut, (ChangedAt, UpdateID)) FILTER (WHERE GoOut IS NOT NULL) AS GoOut FROM after GROUP BY RecordID)
SELECT b.RecordID, b.StudentID, b.SchoolID, b.Term, b.Age, b.Gender, b.Race, b.Romantic,
       coalesce(o.GoOut, b.GoOut) AS GoOut, coalesce(a.AttendanceRate, b.AttendanceRate) AS AttendanceRate,
       b.StudyTimeWeekly, b.Absences, b.ParentalEducation, b.Extracurricular,
       coalesce(g.GPA, b.GPA) AS GPA, b.TeacherNotes, b.RecordedAt, b.LoadedAt, b.SourceFile
FROM base b LEFT JOIN last_op lo USING (RecordID) LEFT JOIN g USING (RecordID)
     LEFT JOIN a USING (RecordID) LEFT JOIN o USING (RecordID)
WHERE lo.Op IS NULL OR lo.Op <> 'DELETE'
"""

CORRECTION_AUDIT_SQL = """
WITH u AS (SELECT RecordID, UpdateID, count(*) AS copies, any_value(Op) AS Op,
                  max(epoch_us(ArrivedAt) - epoch_us(ChangedAt)) AS lag
           FROM student_updates GROUP BY RecordID, UpdateID)
SELECT RecordID, count(*) AS n_updates, count(*) FILTER (WHERE Op = 'DELETE') AS n_deletes,
       sum(copies - 1) AS n_redelivered, max(lag) / 3600000000.0 AS max_arrival_lag_hours,
       RecordID IN (SELECT RecordID FROM student_records) AS record_known
FROM u GROUP BY RecordID
"""

RECORD_HISTORY_SQL = """
WITH base AS (SELECT DISTINCT RecordID, GPA, AttendanceRate, GoOut FROM student_records),
u AS (SELECT DISTINCT * FROM student_updates WHERE RecordID IN (SELECT RecordID FROM base)),
placed AS (SELECT *, row_number() OVER o AS version, lead(ChangedAt) OVER o AS valid_to, count(*) FILTER (WHERE Op = 'DELETE') OVER o AS life
           FROM u WINDOW o AS (PARTITION BY RecordID ORDER BY ChangedAt, UpdateID)),
since AS (SELECT RecordID, version, ChangedAt AS valid_from, valid_to, Op = 'DELETE' AS deleted,
                 last_value(GPA IGNORE NULLS) OVER l AS GPA, last_value(AttendanceRate IGNORE NULLS) OVER l AS AttendanceRate, last_value(GoOut IGNORE NULLS) OVER l AS GoOut
          FROM placed WINDOW l AS (PARTITION BY RecordID, life ORDER BY version))
SELECT RecordID, 0 AS version, CAST(NULL AS TIMESTAMPTZ) AS valid_from, (SELECT min(ChangedAt) FROM u WHERE u.RecordID = base.RecordID) AS valid_to,
       false AS deleted, GPA, AttendanceRate, GoOut FROM base
UNION ALL
SELECT RecordID, s.version, s.valid_from, s.valid_to, s.deleted, CASE WHEN NOT s.deleted THEN coalesce(s.GPA, b.GPA) END,
       CASE WHEN NOT s.deleted THEN coalesce(s.AttendanceRate, b.AttendanceRate) END, CASE WHEN NOT s.deleted THEN coalesce(s.GoOut, b.GoOut) END
FROM since s JOIN base b USING (RecordID)
"""

FILLED_ATTRIBUTES_SQL = """
WITH r AS (SELECT DISTINCT RecordID, StudentID, RecordedAt, Gender, Race, ParentalEducation FROM student_records)
SELECT RecordID, StudentID,
       coalesce(Gender, last_value(Gender IGNORE NULLS) OVER b, first_value(Gender IGNORE NULLS) OVER a, 'Unknown') AS Gender,
       coalesce(Race, last_value(Race IGNORE NULLS) OVER b, first_value(Race IGNORE NULLS) OVER a, 'Unknown') AS Race,
       coalesce(ParentalEducation, last_value(ParentalEducation IGNORE NULLS) OVER b, first_value(ParentalEducation IGNORE NULLS) OVER a, 'Unknown') AS ParentalEducation,
       (Gender IS NULL)::INT + (Race IS NULL)::INT + (ParentalEducation IS NULL)::INT AS n_filled
FROM r WINDOW b AS (PARTITION BY StudentID ORDER BY RecordedAt, RecordID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              a AS (PARTITION BY StudentID ORDER BY RecordedAt, RecordID ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

GRADE_CHANGE_AUDIT_SQL = f"""
WITH history AS ({RECORD_HISTORY_SQL}),
graded AS (SELECT RecordID, version, CASE WHEN GPA BETWEEN 0 AND 4 AND NOT isnan(GPA) THEN GPA END AS GPA FROM history),
steps AS (SELECT RecordID, GPA AS after, lag(GPA) OVER (PARTITION BY RecordID ORDER BY version) AS before FROM graded),
changes AS (SELECT * FROM steps WHERE before <> after),
schools_of AS (SELECT DISTINCT RecordID, SchoolID FROM student_records)
SELECT s.SchoolID, count(DISTINCT s.RecordID) AS n_records, count(*) FILTER (WHERE after > before) AS n_raised,
       count(*) FILTER (WHERE after < before) AS n_lowered, count(*) FILTER (WHERE after = 4) AS n_to_perfect,
       avg(before) AS avg_GPA_before, avg(after) AS avg_GPA_after
FROM schools_of s LEFT JOIN changes c USING (RecordID) GROUP BY s.SchoolID
"""

SCHOOL_STUDENT_FLOW_SQL = """
WITH places AS (SELECT StudentID, Term, SchoolID, RecordedAt, RecordID FROM student_records
                QUALIFY row_number() OVER (PARTITION BY StudentID, Term ORDER BY RecordedAt DESC, RecordID DESC) = 1),
moves AS (SELECT SchoolID, Term, lag(coalesce(SchoolID, -1)) OVER o AS came, lead(coalesce(SchoolID, -1)) OVER o AS goes, coalesce(SchoolID, -1) AS here
          FROM places WINDOW o AS (PARTITION BY StudentID ORDER BY RecordedAt, RecordID))
SELECT SchoolID, Term, count(*) AS n_students, count(*) FILTER (WHERE came IS NULL) AS n_new, count(*) FILTER (WHERE came = here) AS n_stayed,
       count(*) FILTER (WHERE came <> here) AS n_transferred_in, count(*) FILTER (WHERE goes <> here) AS n_transferred_out,
       count(*) FILTER (WHERE goes IS NULL) AS n_last
FROM moves GROUP BY SchoolID, Term
"""
