import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.operators import models
from gradewise.plans import estimates as es
from gradewise.plans import modeling as md
from gradewise.plans.report import RECORDS
from gradewise.sources.tables import read_table
from tests.oracle import duck_rows


def _dir(dataset):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, dataset)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), dataset)


def _groups(data, keys):
    rows = duck_rows(data, f"SELECT {', '.join(keys)}, GPA FROM student_records")[1]
    out = {}
    for r in rows:
        out.setdefault(tuple(r[:-1]), [])
        if r[-1] is not None:
            out[tuple(r[:-1])].append(r[-1])
    return out


def _rank_ok(values, x, p):
    vals = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == x or (math.isnan(v) and math.isnan(x))]
    return any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_median_rank_bound(spark, dataset):
    data = _dir(dataset)
    groups = _groups(data, ["Romantic", "Race"])
    rows = es.approx_group_median(spark, data).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.Romantic, r.Race)]
        assert r.n_values == len(vals)
        assert (r.approx_median_GPA is None) == (len(vals) == 0)
        if vals:
            assert _rank_ok(vals, r.approx_median_GPA, 0.5)


def test_school_quantiles_rank_bound(spark):
    data = _dir("sf0.01")
    groups = _groups(data, ["SchoolID"])
    for r in es.approx_school_quantiles(spark, data).collect():
        vals = groups[(r.SchoolID,)]
        qs = [r.p10_GPA, r.p25_GPA, r.p50_GPA, r.p75_GPA, r.p90_GPA]
        if vals:
            for p, q in zip(es.QUANTILES, qs):
                assert _rank_ok(vals, q, p)


def test_approx_distinct_within_five_percent(spark):
    data = _dir("sf0.01")
    got = {r.column_name: r.approx_distinct for r in es.approx_column_distincts(spark, data).collect()}
    assert len(got) == 19
    for c, d in got.items():
        exact = duck_rows(data, f"SELECT count(DISTINCT {c}) FROM student_records")[1][0][0]
        assert abs(d - exact) <= 0.05 * exact + 1, c


def test_approx_rate_within_bound(spark):
    data = _dir("sf0.01")
    exact = dict(duck_rows(data, "SELECT SchoolID, count(*) FILTER (WHERE GPA = 4.0) / count(*) * 100 FROM student_records GROUP BY 1")[1])
    for r in es.approx_perfect_rate_by_school(spark, data).collect():
        assert abs(r.approx_percentage - exact[r.SchoolID]) <= 0.5


def _clip(values, k=3.0):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        rounds += 1
        m, s = kept.mean(), kept.std()
        keep = ~(np.abs(kept - m) > k * s)
        if keep.all():
            return m, s, len(kept), rounds
        kept = kept[keep]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sigma_clip_matches_brute_force(spark, dataset):
    data = _dir(dataset)
    groups = _groups(data, ["GoOut"])
    rows = es.sigma_clipped_gpa(spark, data).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.GoOut,)]
        if not vals:
            assert (r.clipped_mean, r.n_kept, r.n_rounds) == (None, 0, 0)
            continue
        m, s, n, rounds = _clip(vals)
        assert (r.n_kept, r.n_rounds) == (n, rounds)
        if math.isnan(m):
            assert math.isnan(r.clipped_mean)
        else:
            assert r.clipped_mean == pytest.approx(m, rel=1e-9) and r.clipped_std == pytest.approx(s, rel=1e-7)


def test_sigma_clip_outlier(spark):
    # Made-up values: eleven values near 1 and one far outlier that is clipped in round one.
    vals = [1.0 + 0.01 * i for i in range(11)] + [100.0]
    df = spark.createDataFrame([(1, v) for v in vals] + [(2, None)], "g int, x double")
    from gradewise.operators.clipping import sigma_clip
    got = {r.g: r for r in sigma_clip(df, ["g"], "x").collect()}
    m, s, n, rounds = _clip(vals)
    assert (got[1].n_kept, got[1].n_rounds) == (n, rounds) and n == 11
    assert got[2].n_rounds == 0 and got[2].n_kept == 0


def test_linear_fit_matches_least_squares(spark):
    data = _dir("sf0.01")
    feats = list(models.FIT_FEATURES)
    rows = models.fit_rows(read_table(spark, data, RECORDS), feats).select("GPA", *feats).collect()
    X = np.array([[1.0] + [float(r[f]) for f in feats] for r in rows])
    y = np.array([r.GPA for r in rows])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in md.gpa_linear_fit(spark, data).collect()}
    for name, b in zip(["intercept"] + feats, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_holdout_and_classifier_and_segments(spark):
    data = _dir("sf0.01")
    ev = md.gpa_model_holdout_eval(spark, data).first()
    assert ev.n_train_rows > 0 and ev.n_test_rows > 0 and ev.rmse > 0
    scored, auc = models.perfect_classifier(read_table(spark, data, RECORDS))
    assert auc > 0.5
    assert scored.count() == read_table(spark, data, RECORDS).count()
    assigned, centres = models.student_segments(read_table(spark, data, RECORDS))
    c = np.array([r.centre for r in centres.orderBy("segment").collect()])
    for r in assigned.limit(200).collect():
        d = ((c - np.array(r.scaled)) ** 2).sum(axis=1)
        assert d[r.segment] <= d.min() + 1e-9  # each student sits with its nearest centre


def test_models_find_a_known_pattern(spark):
    # Made-up records: GPA follows study time, and one in forty, those who study most, have exactly 4.0.
    hours = (F.col("id") % 40).cast("double")
    df = spark.range(8000).select(
        F.col("id").alias("RecordID"), F.xxhash64("id").alias("StudentID"), hours.alias("StudyTimeWeekly"),
        F.when(F.col("id") % 3 == 0, 90.0).otherwise(0.9).alias("AttendanceRate"), (F.col("id") % 7).alias("Absences"), (F.col("id") % 5).alias("GoOut"),
        (F.col("id") % 2).alias("Romantic"), F.lit(1).alias("Extracurricular"), (F.col("id") % 4 + 14).alias("Age"),
        F.when(F.col("id") % 11 > 0, "Graduate").alias("ParentalEducation"),
        F.when(hours == 39, 4.0).otherwise(1 + hours / 20).alias("GPA"))
    scored, auc = models.perfect_classifier(df)
    assert auc > 0.95
    assert scored.where("is_perfect = 1 and predicted_perfect = 1").count() > 0.9 * 200
    held_out = models.holdout_eval(df).first()
    assert held_out.r2 > 0.95 and held_out.rmse < 0.2
