"""Profiles of the student records table, as queries of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators import profile as prof
from gradewise.plans.report import RECORDS
from gradewise.session import work_dir
from gradewise.sources.sinks import read_json, write_json
from gradewise.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def records_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the records table."""
    return prof.profile_shape(_records(spark, data_dir))


def records_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and Spark type of each records column."""
    return prof.profile_schema(_records(spark, data_dir))


def records_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records columns of each Spark type."""
    return prof.profile_type_counts(_records(spark, data_dir))


def records_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per records column, missing counted as one value."""
    return prof.profile_distinct_counts(_records(spark, data_dir))


def records_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value of every text column of the records, as a long table."""
    return prof.profile_string_values(_records(spark, data_dir))


def records_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest non-missing value of each numeric records column."""
    return prof.profile_ranges(_records(spark, data_dir))


def records_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total missing (null or NaN) cells in the records table."""
    return prof.profile_null_count(_records(spark, data_dir))


def records_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole records rows."""
    return prof.profile_duplicates(_records(spark, data_dir))


def write_profile(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the per-column report and its companion tables as JSON Lines; return the report."""
    report = prof.profile_report(df)
    write_json(report, f"{out_dir}/report", count=False)
    for name, table in prof.profile_companions(df).items():
        write_json(table, f"{out_dir}/{name}", count=False)
    return read_json(df.sparkSession, f"{out_dir}/report", report.schema)


def records_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the records; companions are written beside it."""
    return write_profile(_records(spark, data_dir), work_dir(spark, "profile_report"))


# ---- DuckDB SQL stating the same results, used by the tests ------------------------------

RECORDS_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(19 AS INTEGER) AS n_columns FROM student_records"

RECORDS_NULL_COUNT_SQL = """
SELECT (count(*) * 19
        - count(RecordID) - count(StudentID) - count(SchoolID) - count(Term) - count(Age) - count(Gender)
        - count(Race) - count(Romantic) - count(GoOut) - count(AttendanceRate) - count(StudyTimeWeekly)
        - count(Absences) - count(ParentalEducation) - count(Extracurricular) - count(GPA)
        - count(TeacherNotes) - count(RecordedAt) - count(LoadedAt) - count(SourceFile)
        + count(*) FILTER (WHERE isnan(AttendanceRate)) + count(*) FILTER (WHERE isnan(StudyTimeWeekly))
        + count(*) FILTER (WHERE isnan(GPA))) AS n_missing_cells
FROM student_records
"""

RECORDS_STRING_VALUES_SQL = """
SELECT 'Term' AS column_name, Term AS value FROM student_records
UNION SELECT 'Gender', Gender FROM student_records
UNION SELECT 'Race', Race FROM student_records
UNION SELECT 'ParentalEducation', ParentalEducation FROM student_records
UNION SELECT 'TeacherNotes', TeacherNotes FROM student_records
UNION SELECT 'SourceFile', SourceFile FROM student_records
"""

RECORDS_DUPLICATES_SQL = """
SELECT * FROM student_records EXCEPT ALL SELECT DISTINCT * FROM student_records
"""

# Columns of the records table with their Spark type names, in table order.
RECORD_COLUMNS = [
    ("RecordID", "bigint"), ("StudentID", "bigint"), ("SchoolID", "int"), ("Term", "string"),
    ("Age", "int"), ("Gender", "string"), ("Race", "string"), ("Romantic", "int"), ("GoOut", "int"),
    ("AttendanceRate", "double"), ("StudyTimeWeekly", "double"), ("Absences", "int"),
    ("ParentalEducation", "string"), ("Extracurricular", "int"), ("GPA", "double"),
    ("TeacherNotes", "string"), ("RecordedAt", "timestamp"), ("LoadedAt", "timestamp"), ("SourceFile", "string"),
]


def _missing_sql(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"({c} IS NULL)"


RECORDS_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type"
    for i, (c, t) in enumerate(RECORD_COLUMNS))

RECORDS_TYPE_COUNTS_SQL = f"""
SELECT data_type, CAST(count(*) AS INTEGER) AS n_columns FROM ({RECORDS_SCHEMA_SQL}) GROUP BY data_type
"""

RECORDS_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT CASE WHEN NOT {_missing_sql(c, t)} THEN {c} END)"
    f" + max(CASE WHEN {_missing_sql(c, t)} THEN 1 ELSE 0 END) AS n_distinct FROM student_records"
    for c, t in RECORD_COLUMNS)

RECORDS_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min(CASE WHEN NOT {_missing_sql(c, t)} THEN {c} END) AS DOUBLE) AS min_value,"
    f" CAST(max(CASE WHEN NOT {_missing_sql(c, t)} THEN {c} END) AS DOUBLE) AS max_value FROM student_records"
    for c, t in RECORD_COLUMNS if t in ("bigint", "int", "double"))

RECORDS_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type,"
    f" count(DISTINCT CASE WHEN NOT {_missing_sql(c, t)} THEN {c} END)"
    f" + max(CASE WHEN {_missing_sql(c, t)} THEN 1 ELSE 0 END) AS n_distinct,"
    f" count(*) FILTER (WHERE {_missing_sql(c, t)}) AS n_missing,"
    + (f" CAST(min(CASE WHEN NOT {_missing_sql(c, t)} THEN {c} END) AS DOUBLE) AS min_value,"
       f" CAST(max(CASE WHEN NOT {_missing_sql(c, t)} THEN {c} END) AS DOUBLE) AS max_value"
       if t in ("bigint", "int", "double") else " CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value")
    + " FROM student_records"
    for c, t in RECORD_COLUMNS)
