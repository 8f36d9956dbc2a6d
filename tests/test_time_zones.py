"""Results do not depend on the session time zone: dates and parsed times are taken in UTC."""

import os

import pytest

from gradewise.plans import records, report, statistics
from gradewise.streaming import queries as streams
from tests.oracle import compare_query


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, dataset)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("fn,sql", [
    (statistics.late_row_report, statistics.LATE_ROW_REPORT_SQL),
    (report.threshold_extract, report.THRESHOLD_EXTRACT_SQL),
    (records.incremental_load, records.INCREMENTAL_LOAD_SQL),
    (streams.stream_daily_intake, streams.DAILY_INTAKE_SQL),
], ids=["late_row_report", "threshold_extract", "incremental_load", "stream_daily_intake"])
def test_same_results_in_another_session_time_zone(new_york, fn, sql):
    compare_query(new_york, fn, sql, _dir("sf0.01"))
