import os

import pytest

from gradewise.plans import statistics as st
from tests.oracle import compare_query

ORACLES = [
    (st.goout_all_modes, st.GOOUT_ALL_MODES_SQL, False),
    (st.goout_mode, st.GOOUT_MODE_SQL, False),
    (st.goout_by_race_frequencies, st.GOOUT_BY_RACE_FREQUENCIES_SQL, False),
    (st.student_gpa_values, st.STUDENT_GPA_VALUES_SQL, False),
    (st.student_gpa_median, st.STUDENT_GPA_MEDIAN_SQL, False),
    (st.perfect_gpa_count_by_term, st.PERFECT_GPA_COUNT_BY_TERM_SQL, False),
    (st.study_time_above_mean, st.STUDY_TIME_ABOVE_MEAN_SQL, False),
    (st.study_time_below_mean, st.STUDY_TIME_BELOW_MEAN_SQL, False),
    (st.goout_frequency_rank, st.GOOUT_FREQUENCY_RANK_SQL, False),
    (st.preview_rows, st.PREVIEW_ROWS_SQL, True),
    (st.school_group_stats, st.SCHOOL_GROUP_STATS_SQL, False),
    (st.region_type_stats, st.REGION_TYPE_STATS_SQL, False),
    (st.term_measure_stats, st.TERM_MEASURE_STATS_SQL, False),
    (st.perfect_gpa_rate_by_school, st.PERFECT_GPA_RATE_BY_SCHOOL_SQL, False),
    (st.threshold_share_by_group, st.THRESHOLD_SHARE_BY_GROUP_SQL, False),
    (st.extract_group_stats, st.EXTRACT_GROUP_STATS_SQL, False),
    (st.mean_split_by_school, st.MEAN_SPLIT_BY_SCHOOL_SQL, False),
    (st.gpa_by_term_goout, st.GPA_BY_TERM_GOOUT_SQL, False),
    (st.latest_record_per_student, st.LATEST_RECORD_PER_STUDENT_SQL, False),
    (st.late_row_report, st.LATE_ROW_REPORT_SQL, False),
    (st.normalized_race_stats, st.NORMALIZED_RACE_STATS_SQL, False),
    (st.school_term_trend, st.SCHOOL_TERM_TREND_SQL, False),
    (st.gpa_percentile_rank, st.GPA_PERCENTILE_RANK_SQL, False),
    (st.attendance_band_rates, st.ATTENDANCE_BAND_RATES_SQL, False),
    (st.gpa_change_per_student, st.GPA_CHANGE_PER_STUDENT_SQL, False),
    (st.survey_top_answers, st.SURVEY_TOP_ANSWERS_SQL, False),
    (st.school_capacity_load, st.SCHOOL_CAPACITY_LOAD_SQL, False),
]


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


@pytest.mark.parametrize("fn,sql,ordered", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, fn, sql, ordered, dataset):
    compare_query(spark, fn, sql, _dir(dataset), ordered=ordered)
