"""Descriptive queries over student records: modes, frequencies, medians and rates by group.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Groups are formed on the
values as stored (a null key is its own group) and every delivered row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.columns import attendance_share, percentage
from gradewise.functions.thresholds import parse_thresholds, thresholds_predicate
from gradewise.operators import aggregates as agg
from gradewise.operators.filters import fill_nulls, filter_above_mean, filter_below_mean, threshold_filter
from gradewise.operators.measures import compare_sides, correlations
from gradewise.operators.records import known_measure
from gradewise.plans.report import DEFAULT_BOUNDS, RECORDS, stats_table
from gradewise.sources.tables import read_table

SCHOOLS = "schools"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def goout_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every GoOut value tied for most frequent per (SchoolID, Term), with its count."""
    return agg.group_all_modes(_records(spark, data_dir), ["SchoolID", "Term"], "GoOut")


def goout_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent GoOut per (SchoolID, Term), smallest on ties; null when none."""
    return agg.group_mode(_records(spark, data_dir), ["SchoolID", "Term"], "GoOut")


def goout_by_race_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (Race, GoOut) pair, nulls included as values."""
    return agg.value_frequencies(_records(spark, data_dir), ["Race"], "GoOut")


def student_gpa_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's non-null GPA values in ascending order, duplicates kept."""
    return agg.group_collect(_records(spark, data_dir), ["StudentID"], "GPA", "gpa_values")


def student_gpa_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median GPA per student, equal to the median of the student's collected values.

    Computed with the size-planned group median rather than by collecting each student's
    values into an array, so a student with an outsized number of rows cannot overload a task.
    """
    return agg.group_median(_records(spark, data_dir), ["StudentID"], "GPA")


def perfect_gpa_count_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with GPA exactly 4.0 per term; terms without any get 0."""
    df = _records(spark, data_dir)
    return df.groupBy("Term").agg(F.count_if(F.col("GPA") == 4.0).alias("perfect_gpa_count"))


def study_time_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose weekly study time is strictly above the mean study time."""
    return filter_above_mean(_records(spark, data_dir), "StudyTimeWeekly")


def study_time_below_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose weekly study time is strictly below the mean study time."""
    return filter_below_mean(_records(spark, data_dir), "StudyTimeWeekly")


def goout_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """GoOut values ranked by count inside each Romantic and Race group."""
    return agg.frequency_rank(_records(spark, data_dir), ["Romantic", "Race"], "GoOut")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records by RecordID, all columns untruncated (a distributed top-k)."""
    return _records(spark, data_dir).orderBy("RecordID").limit(n)


def school_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA statistics per school; the histogram-based median and mode keep a hot school spread out."""
    df = _records(spark, data_dir)
    res = agg.group_stats(df, ["SchoolID"], "GPA", count_name="n_rows")
    return res.select("SchoolID", "n_rows", "avg_GPA", "std_GPA", "var_GPA", "max_GPA", "min_GPA",
                      "median_GPA", "mode_GPA")


def with_school_attributes(records: DataFrame, schools: DataFrame, *attrs: str) -> DataFrame:
    """Attach school directory columns by SchoolID; unknown or null ids get nulls."""
    dim = schools.select(F.col("SchoolID").alias("__sid"), *attrs)
    return records.join(dim, records["SchoolID"] == dim["__sid"], "left").drop("__sid")


def region_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA rows, mean and exact median per school Region and SchoolType."""
    df = with_school_attributes(_records(spark, data_dir).select("SchoolID", "GPA"),
                                read_table(spark, data_dir, SCHOOLS), "Region", "SchoolType")
    stats = agg.group_stats(df, ["Region", "SchoolType"], "GPA", count_name="n_rows")
    return stats.select("Region", "SchoolType", "n_rows", "avg_GPA", "median_GPA")


def term_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: rows, and mean, population std and exact median of three measures.

    The measures are stacked, so one value histogram serves all of them.
    """
    measures = ["GPA", "StudyTimeWeekly", "Absences"]
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
    stats = agg.group_stats(_records(spark, data_dir).select("Term", F.inline(values)), ["Term", "measure"], "value", count_name="n_rows")
    return stats.groupBy("Term").agg(
        F.max("n_rows").alias("n_rows"),
        *(F.max(F.when(F.col("measure") == m, F.col(f"{s}_value"))).alias(f"{s}_{m}") for m in measures for s in ("avg", "std", "median")))


def perfect_gpa_rate_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perfect-GPA share for every directory school; counts are aggregated before the join."""
    counts = agg.target_rate(_records(spark, data_dir).where(F.col("SchoolID").isNotNull()),
                             ["SchoolID"], "GPA", 4.0, "perfect_gpa").drop("perfect_gpa_percentage")
    schools = read_table(spark, data_dir, SCHOOLS).select("SchoolID", "SchoolName")
    c = counts.withColumnRenamed("SchoolID", "__sid")
    joined = schools.join(c, schools["SchoolID"] == c["__sid"], "left")
    return fill_nulls(joined, 0, ["total_count", "perfect_gpa_count"]).select(
        "SchoolID", "SchoolName", "total_count", "perfect_gpa_count",
        percentage("perfect_gpa_count", "total_count").alias("perfect_gpa_percentage"))


def threshold_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the default bounds per Romantic and Race, with the percentage."""
    df = _records(spark, data_dir)
    pred = thresholds_predicate(parse_thresholds(DEFAULT_BOUNDS, df.schema))
    return agg.predicate_share(df, ["Romantic", "Race"], pred, "pass")


def extract_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA statistics per Romantic and Race over the default threshold extract."""
    return stats_table(threshold_filter(_records(spark, data_dir), DEFAULT_BOUNDS))


def mean_split_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: mean Age, and mean GPA of records above and below that mean."""
    return agg.mean_split(_records(spark, data_dir), ["SchoolID"], "Age", "GPA")


def gpa_by_term_goout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean GPA per term and GoOut value, to follow the GoOut effect over time."""
    df = _records(spark, data_dir)
    return df.groupBy("Term", "GoOut").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("GPA").alias("avg_GPA"))


def latest_record_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's record with the greatest RecordedAt (then RecordID), as a partial aggregate."""
    df = _records(spark, data_dir)
    best = F.max(F.struct("RecordedAt", "RecordID", "SchoolID", "Term", "GPA")).alias("r")
    return df.groupBy("StudentID").agg(best).select(
        "StudentID", "r.RecordID", "r.SchoolID", "r.Term", "r.GPA", "r.RecordedAt")


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC load day, rows loaded more than 24 hours after recording, largest delay in hours."""
    df = _records(spark, data_dir)
    delay = F.unix_micros("LoadedAt") - F.unix_micros("RecordedAt")
    return (df.groupBy(utc_date(F.col("LoadedAt")).alias("load_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(delay > MICROS_PER_DAY).alias("n_late"),
                 (F.max(delay) / MICROS_PER_HOUR).alias("max_delay_hours")))


def race_key(c) -> F.Column:
    """Race folded for grouping: surrounding white space removed, lower-cased (Unicode rules)."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def normalized_race_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and exact median GPA per Race folded to lower case without surrounding spaces."""
    df = _records(spark, data_dir).select(race_key(F.col("Race")).alias("race_key"), "GPA")
    return agg.group_stats(df, ["race_key"], "GPA", count_name="n_rows").select("race_key", "n_rows", "avg_GPA", "median_GPA")


# Term seasons in calendar order within a year.
TERM_SEASONS = ("SPRING", "SUMMER", "FALL")


def term_order(term) -> F.Column:
    """Sortable position of a ``YYYY-SEASON`` term: year * 3 + season index."""
    year = F.split(term, "-").getItem(0).try_cast("int")
    season = F.array_position(F.array(*[F.lit(x) for x in TERM_SEASONS]), F.split(term, "-").getItem(1)) - 1
    return year * 3 + season


def school_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and term: rows, mean GPA, perfect-GPA share, and their change from the school's previous term.

    The per-(school, term) aggregate is small, so the window that orders each school's
    terms works on a handful of rows per school.
    """
    df = _records(spark, data_dir)
    per_term = agg.target_rate(df, ["SchoolID", "Term"], "GPA", 4.0, "perfect_gpa", avg_GPA=F.avg("GPA"))
    w = Window.partitionBy("SchoolID").orderBy(term_order(F.col("Term")))
    return per_term.select(
        "SchoolID", "Term", F.col("total_count").alias("n_rows"), "avg_GPA", "perfect_gpa_percentage",
        (F.col("avg_GPA") - F.lag("avg_GPA").over(w)).alias("avg_GPA_change"),
        (F.col("perfect_gpa_percentage") - F.lag("perfect_gpa_percentage").over(w)).alias("perfect_gpa_percentage_change"))


def gpa_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's exact percent rank of GPA within its school (0 lowest, 1 highest).

    Every delivered row is ranked among its school's non-null GPA values; a null GPA gets
    a null rank.  The ranking is histogram-based, so the school holding a large share of
    the records is spread over many tasks.
    """
    df = _records(spark, data_dir).select("RecordID", "SchoolID", "GPA")
    return agg.percent_rank(df, ["SchoolID"], "GPA", "gpa_percent_rank")


def attendance_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean GPA and perfect-GPA share per 0.1-wide attendance band (a full 1.0 is its own band).

    Rows without a usable attendance value form the null band.
    """
    df = _records(spark, data_dir)
    band = (F.floor(F.round(attendance_share(F.col("AttendanceRate")) * 10, 9)) / 10).alias("band_start")
    return (agg.target_rate(df.select(band, "GPA"), ["band_start"], "GPA", 4.0, "perfect_gpa", avg_GPA=F.avg("GPA"))
            .select("band_start", "total_count", "perfect_gpa_count", "perfect_gpa_percentage", "avg_GPA"))


def gpa_change_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's records in term order with the GPA change from the previous record.

    Repeated deliveries are removed first (one row per RecordID); records are ordered by
    term, then RecordedAt, then RecordID.  The first record of a student has no previous GPA.
    A student's records are few, so the window per student stays small.
    """
    df = _records(spark, data_dir).select("RecordID", "StudentID", "Term", "RecordedAt", "GPA").dropDuplicates(["RecordID"])
    w = Window.partitionBy("StudentID").orderBy(term_order(F.col("Term")), "RecordedAt", "RecordID")
    prev = F.lag("GPA").over(w)
    return df.select("StudentID", "RecordID", "Term", "GPA", prev.alias("previous_GPA"),
                     (F.col("GPA") - prev).alias("gpa_change"))


SURVEY_QUESTIONS = ("Romantic", "GoOut", "Extracurricular", "ParentalEducation")


def survey_top_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school, term and survey question: the most common answer, no answer being one of them.

    The smallest answer wins a tie (numbers by value) and null loses it; ``n_tied`` answers share the count.
    """
    records = read_table(spark, data_dir, RECORDS)
    number = {q: F.col(q).cast("int") if records.schema[q].dataType.typeName() != "string" else F.lit(None).cast("int") for q in SURVEY_QUESTIONS}
    answers = F.array(*(F.struct(F.lit(q).alias("question"), number[q].alias("number"), F.col(q).cast("string").alias("answer")) for q in SURVEY_QUESTIONS))
    counted = (records.select("SchoolID", "Term", F.inline(answers)).groupBy("SchoolID", "Term", "question", "number", "answer")
               .agg(F.count("*").alias("n")))
    first = F.min(F.struct((-F.col("n")).alias("order"), F.col("answer").isNull().alias("missing"), "number", "answer"))
    top = counted.groupBy("SchoolID", "Term", "question").agg(first.alias("top"), F.collect_list("n").alias("counts"), F.sum("n").alias("n_rows"))
    best = -F.col("top.order")
    return top.select("SchoolID", "Term", "question", "top.answer", best.alias("answer_count"),
                      F.size(F.filter("counts", lambda n: n == best)).cast("long").alias("n_tied"), "n_rows")


def school_capacity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records and students per directory school and term, against the school's seats.

    Load and over-capacity are null for schools without a positive capacity.
    """
    held = read_table(spark, data_dir, RECORDS).groupBy("SchoolID", "Term").agg(
        F.count_distinct("RecordID").alias("n_records"), F.count_distinct("StudentID").alias("n_students"))
    seats = F.when(F.col("Capacity") > 0, F.col("Capacity"))
    return (held.join(read_table(spark, data_dir, "schools").select("SchoolID", "SchoolName", "Capacity"), "SchoolID")
            .select("SchoolID", "Term", "SchoolName", "Capacity", "n_records", "n_students",
                    (F.col("n_students") / seats * 100).alias("load_percentage"), (F.col("n_students") > seats).alias("over_capacity")))


MEASURES = ("Absences", "Age", "AttendanceRate", "Extracurricular", "GPA", "GoOut", "Romantic", "StudyTimeWeekly")
PROFILED = ("Age", "Romantic", "GoOut", "AttendanceRate", "StudyTimeWeekly", "Absences", "Extracurricular")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two numeric measures over the records that have both within their domains."""
    return correlations(read_table(spark, data_dir, RECORDS), {m: known_measure(m) for m in MEASURES})


def perfect_gpa_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure: how records with a perfect GPA differ in the mean from all others with a GPA."""
    return compare_sides(read_table(spark, data_dir, RECORDS), known_measure("GPA") == 4.0, {m: known_measure(m) for m in PROFILED}, ("perfect", "other"))


# ---- DuckDB SQL stating the same results, used by the tests ------------------------------

GOOUT_ALL_MODES_SQL = """
SELECT SchoolID, Term, GoOut AS mode_GoOut, c AS mode_count FROM (
  SELECT SchoolID, Term, GoOut, count(*) AS c FROM student_records WHERE GoOut IS NOT NULL
  GROUP BY SchoolID, Term, GoOut)
QUALIFY rank() OVER (PARTITION BY SchoolID, Term ORDER BY c DESC) = 1
"""

GOOUT_MODE_SQL = """
WITH g AS (SELECT DISTINCT SchoolID, Term FROM student_records),
c AS (SELECT SchoolID, Term, GoOut, count(*) AS n FROM student_records WHERE GoOut IS NOT NULL
      GROUP BY SchoolID, Term, GoOut
      QUALIFY row_number() OVER (PARTITION BY SchoolID, Term ORDER BY n DESC, GoOut) = 1)
SELECT g.SchoolID, g.Term, c.GoOut AS mode_GoOut FROM g LEFT JOIN c
  ON g.SchoolID IS NOT DISTINCT FROM c.SchoolID AND g.Term = c.Term
"""

GOOUT_BY_RACE_FREQUENCIES_SQL = "SELECT Race, GoOut, count(*) AS n_rows FROM student_records GROUP BY Race, GoOut"

STUDENT_GPA_VALUES_SQL = """
SELECT StudentID, coalesce(list_sort(list(GPA) FILTER (WHERE GPA IS NOT NULL)), []) AS gpa_values
FROM student_records GROUP BY StudentID
"""

STUDENT_GPA_MEDIAN_SQL = "SELECT StudentID, median(GPA) AS median_GPA FROM student_records GROUP BY StudentID"

PERFECT_GPA_COUNT_BY_TERM_SQL = """
SELECT Term, count(*) FILTER (WHERE GPA = 4.0) AS perfect_gpa_count FROM student_records GROUP BY Term
"""

STUDY_TIME_ABOVE_MEAN_SQL = """
SELECT * FROM student_records WHERE StudyTimeWeekly > (SELECT avg(StudyTimeWeekly) FROM student_records)
"""

STUDY_TIME_BELOW_MEAN_SQL = """
SELECT * FROM student_records WHERE StudyTimeWeekly < (SELECT avg(StudyTimeWeekly) FROM student_records)
"""

GOOUT_FREQUENCY_RANK_SQL = """
SELECT Romantic, Race, GoOut, n_rows,
       CAST(row_number() OVER (PARTITION BY Romantic, Race ORDER BY n_rows DESC, GoOut) AS INTEGER) AS freq_rank
FROM (SELECT Romantic, Race, GoOut, count(*) AS n_rows FROM student_records WHERE GoOut IS NOT NULL
      GROUP BY Romantic, Race, GoOut)
"""

PREVIEW_ROWS_SQL = "SELECT * FROM student_records ORDER BY RecordID LIMIT 10"

SCHOOL_GROUP_STATS_SQL = """
WITH m AS (
  SELECT SchoolID, count(*) AS n_rows, avg(GPA) AS avg_GPA, stddev_pop(GPA) AS std_GPA,
         var_pop(GPA) AS var_GPA, max(GPA) AS max_GPA, min(GPA) AS min_GPA, median(GPA) AS median_GPA
  FROM student_records GROUP BY SchoolID
), d AS (
  SELECT SchoolID, GPA AS mode_GPA FROM (
    SELECT SchoolID, GPA, count(*) AS c FROM student_records WHERE GPA IS NOT NULL GROUP BY SchoolID, GPA)
  QUALIFY row_number() OVER (PARTITION BY SchoolID ORDER BY c DESC, GPA) = 1
)
SELECT m.*, d.mode_GPA FROM m LEFT JOIN d ON m.SchoolID IS NOT DISTINCT FROM d.SchoolID
"""

REGION_TYPE_STATS_SQL = """
SELECT s.Region, s.SchoolType, count(*) AS n_rows, avg(r.GPA) AS avg_GPA, median(r.GPA) AS median_GPA
FROM student_records r LEFT JOIN schools s ON r.SchoolID = s.SchoolID
GROUP BY s.Region, s.SchoolType
"""

TERM_MEASURE_STATS_SQL = """
SELECT Term, count(*) AS n_rows,
       avg(GPA) AS avg_GPA, stddev_pop(GPA) AS std_GPA, median(GPA) AS median_GPA,
       avg(StudyTimeWeekly) AS avg_StudyTimeWeekly, stddev_pop(StudyTimeWeekly) AS std_StudyTimeWeekly,
       median(StudyTimeWeekly) AS median_StudyTimeWeekly,
       avg(Absences) AS avg_Absences, stddev_pop(Absences) AS std_Absences,
       median(CAST(Absences AS DOUBLE)) AS median_Absences
FROM student_records GROUP BY Term
"""

PERFECT_GPA_RATE_BY_SCHOOL_SQL = """
SELECT s.SchoolID, s.SchoolName, count(r.SchoolID) AS total_count,
       count(r.SchoolID) FILTER (WHERE r.GPA = 4.0) AS perfect_gpa_count,
       CASE WHEN count(r.SchoolID) > 0
            THEN (count(r.SchoolID) FILTER (WHERE r.GPA = 4.0) / count(r.SchoolID)) * 100 END AS perfect_gpa_percentage
FROM schools s LEFT JOIN student_records r ON r.SchoolID = s.SchoolID
GROUP BY s.SchoolID, s.SchoolName
"""

THRESHOLD_SHARE_BY_GROUP_SQL = """
SELECT Romantic, Race, count(*) AS total_count,
       count(*) FILTER (WHERE GoOut >= 3 AND AttendanceRate <= 0.8) AS pass_count,
       (count(*) FILTER (WHERE GoOut >= 3 AND AttendanceRate <= 0.8) / count(*)) * 100 AS pass_percentage
FROM student_records GROUP BY Romantic, Race
"""

EXTRACT_GROUP_STATS_SQL = """
WITH x AS (SELECT * FROM student_records WHERE GoOut >= 3 AND AttendanceRate <= 0.8),
m AS (
  SELECT Romantic, Race, avg(GPA) AS avg_GPA, stddev_pop(GPA) AS std_GPA, var_pop(GPA) AS var_GPA,
         max(GPA) AS max_GPA, min(GPA) AS min_GPA, median(GPA) AS median_GPA
  FROM x GROUP BY Romantic, Race
), d AS (
  SELECT Romantic, Race, GPA AS mode_GPA FROM (
    SELECT Romantic, Race, GPA, count(*) AS c FROM x WHERE GPA IS NOT NULL GROUP BY Romantic, Race, GPA)
  QUALIFY row_number() OVER (PARTITION BY Romantic, Race ORDER BY c DESC, GPA) = 1
)
SELECT m.*, d.mode_GPA FROM m LEFT JOIN d
  ON m.Romantic IS NOT DISTINCT FROM d.Romantic AND m.Race IS NOT DISTINCT FROM d.Race
"""

MEAN_SPLIT_BY_SCHOOL_SQL = """
WITH m AS (SELECT SchoolID, avg(Age) AS a FROM student_records GROUP BY SchoolID)
SELECT m.SchoolID, max(m.a) AS avg_Age,
       avg(r.GPA) FILTER (WHERE r.Age > m.a) AS avg_GPA_above,
       avg(r.GPA) FILTER (WHERE r.Age < m.a) AS avg_GPA_below
FROM student_records r JOIN m ON r.SchoolID IS NOT DISTINCT FROM m.SchoolID
GROUP BY m.SchoolID
"""

GPA_BY_TERM_GOOUT_SQL = """
SELECT Term, GoOut, count(*) AS n_rows, avg(GPA) AS avg_GPA FROM student_records GROUP BY Term, GoOut
"""

LATEST_RECORD_PER_STUDENT_SQL = """
SELECT StudentID, RecordID, SchoolID, Term, GPA, RecordedAt FROM student_records
QUALIFY row_number() OVER (PARTITION BY StudentID ORDER BY RecordedAt DESC, RecordID DESC) = 1
"""

LATE_ROW_REPORT_SQL = """
SELECT CAST(LoadedAt AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(LoadedAt) - epoch_us(RecordedAt) > 86400000000) AS n_late,
       max(epoch_us(LoadedAt) - epoch_us(RecordedAt)) / 3600000000.0 AS max_delay_hours
FROM student_records GROUP BY 1
"""

NORMALIZED_RACE_STATS_SQL = """
SELECT lower(regexp_replace(Race, '^\\s+|\\s+$', '', 'g')) AS race_key, count(*) AS n_rows,
       avg(GPA) AS avg_GPA, median(GPA) AS median_GPA
FROM student_records GROUP BY 1
"""

SCHOOL_TERM_TREND_SQL = """
WITH t AS (
  SELECT SchoolID, Term, count(*) AS n_rows, avg(GPA) AS avg_GPA,
         (count(*) FILTER (WHERE GPA = 4.0) / count(*)) * 100 AS perfect_gpa_percentage,
         CAST(split_part(Term, '-', 1) AS INTEGER) * 3
           + CASE split_part(Term, '-', 2) WHEN 'SPRING' THEN 0 WHEN 'SUMMER' THEN 1 ELSE 2 END AS k
  FROM student_records GROUP BY SchoolID, Term)
SELECT SchoolID, Term, n_rows, avg_GPA, perfect_gpa_percentage,
       avg_GPA - lag(avg_GPA) OVER (PARTITION BY SchoolID ORDER BY k) AS avg_GPA_change,
       perfect_gpa_percentage - lag(perfect_gpa_percentage) OVER (PARTITION BY SchoolID ORDER BY k)
         AS perfect_gpa_percentage_change
FROM t
"""

GPA_PERCENTILE_RANK_SQL = """
SELECT RecordID, SchoolID, GPA,
       CASE WHEN GPA IS NOT NULL THEN
         percent_rank() OVER (PARTITION BY SchoolID, GPA IS NULL ORDER BY GPA) END AS gpa_percent_rank
FROM student_records
"""

ATTENDANCE_BAND_RATES_SQL = """
WITH b AS (
  SELECT GPA, floor(round(CASE WHEN isnan(AttendanceRate) THEN NULL
                               WHEN AttendanceRate BETWEEN 0 AND 1 THEN AttendanceRate
                               WHEN AttendanceRate > 1 AND AttendanceRate <= 100 THEN AttendanceRate / 100 END * 10, 9)) / 10
         AS band_start
  FROM student_records)
SELECT band_start, count(*) AS total_count, count(*) FILTER (WHERE GPA = 4.0) AS perfect_gpa_count,
       (count(*) FILTER (WHERE GPA = 4.0) / count(*)) * 100 AS perfect_gpa_percentage, avg(GPA) AS avg_GPA
FROM b GROUP BY band_start
"""

GPA_CHANGE_PER_STUDENT_SQL = """
WITH r AS (SELECT DISTINCT RecordID, StudentID, Term, RecordedAt, GPA FROM student_records),
k AS (SELECT *, CAST(split_part(Term, '-', 1) AS INTEGER) * 3
              + CASE split_part(Term, '-', 2) WHEN 'SPRING' THEN 0 WHEN 'SUMMER' THEN 1 ELSE 2 END AS t FROM r)
SELECT StudentID, RecordID, Term, GPA,
       lag(GPA) OVER (PARTITION BY StudentID ORDER BY t, RecordedAt, RecordID) AS previous_GPA,
       GPA - lag(GPA) OVER (PARTITION BY StudentID ORDER BY t, RecordedAt, RecordID) AS gpa_change
FROM k
"""

SURVEY_TOP_ANSWERS_SQL = """
WITH answers AS (
    SELECT SchoolID, Term, 'Romantic' AS question, Romantic AS number, CAST(Romantic AS VARCHAR) AS answer FROM student_records
    UNION ALL SELECT SchoolID, Term, 'GoOut', GoOut, CAST(GoOut AS VARCHAR) FROM student_records
    UNION ALL SELECT SchoolID, Term, 'Extracurricular', Extracurricular, CAST(Extracurricular AS VARCHAR) FROM student_records
    UNION ALL SELECT SchoolID, Term, 'ParentalEducation', NULL, ParentalEducation FROM student_records),
counted AS (SELECT SchoolID, Term, question, number, answer, count(*) AS n FROM answers GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (w ORDER BY n DESC, answer IS NULL, number, answer) AS place, rank() OVER (w ORDER BY n DESC) AS level,
           sum(n) OVER (w) AS n_rows
    FROM counted WINDOW w AS (PARTITION BY SchoolID, Term, question))
SELECT SchoolID, Term, question, max(answer) FILTER (place = 1) AS answer, max(n) AS answer_count, count(*) FILTER (level = 1) AS n_tied,
       CAST(max(n_rows) AS BIGINT) AS n_rows
FROM ranked GROUP BY SchoolID, Term, question
"""

SCHOOL_CAPACITY_LOAD_SQL = """
SELECT s.SchoolID, r.Term, any_value(s.SchoolName) AS SchoolName, any_value(s.Capacity) AS Capacity, count(DISTINCT r.RecordID) AS n_records,
       count(DISTINCT r.StudentID) AS n_students,
       CASE WHEN any_value(s.Capacity) > 0 THEN count(DISTINCT r.StudentID) / any_value(s.Capacity) * 100 END AS load_percentage,
       CASE WHEN any_value(s.Capacity) > 0 THEN count(DISTINCT r.StudentID) > any_value(s.Capacity) END AS over_capacity
FROM student_records r JOIN schools s USING (SchoolID) GROUP BY s.SchoolID, r.Term
"""

_KNOWN_MEASURES_SQL = """
SELECT CAST(Absences AS DOUBLE) AS Absences, CASE WHEN Age BETWEEN 10 AND 25 THEN Age END AS Age,
       CASE WHEN AttendanceRate BETWEEN 0 AND 1 AND NOT isnan(AttendanceRate) THEN AttendanceRate END AS AttendanceRate,
       CASE WHEN Extracurricular IN (0, 1) THEN Extracurricular END AS Extracurricular, CASE WHEN GPA BETWEEN 0 AND 4 AND NOT isnan(GPA) THEN GPA END AS GPA,
       CASE WHEN GoOut BETWEEN 1 AND 5 THEN GoOut END AS GoOut, CASE WHEN Romantic IN (0, 1) THEN Romantic END AS Romantic,
       CASE WHEN NOT isnan(StudyTimeWeekly) THEN StudyTimeWeekly END AS StudyTimeWeekly
FROM student_records
"""

MEASURE_CORRELATIONS_SQL = f"WITH known AS ({_KNOWN_MEASURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_rows, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation "
    f"FROM known WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:])

PERFECT_GPA_PROFILE_SQL = f"WITH known AS ({_KNOWN_MEASURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count({m}) FILTER (WHERE GPA = 4) AS n_perfect, avg({m}) FILTER (WHERE GPA = 4) AS avg_perfect, "
    f"count({m}) FILTER (WHERE GPA <> 4) AS n_other, avg({m}) FILTER (WHERE GPA <> 4) AS avg_other, "
    f"avg({m}) FILTER (WHERE GPA = 4) - avg({m}) FILTER (WHERE GPA <> 4) AS difference FROM known"
    for m in PROFILED)
