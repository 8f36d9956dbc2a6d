"""Models of GPA on record attributes, trained with Spark MLlib.

Training statistics are distributed aggregates (the normal-equation solver sums
``X^T X`` across tasks; logistic regression and k-means aggregate gradients and centre
sums per iteration), so only small summaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.columns import attendance_share
from gradewise.operators.records import dedup_records, known_measure
from gradewise.session import checkpoint_root

FIT_FEATURES = ("AttendanceRate", "StudyTimeWeekly", "Absences", "GoOut", "Romantic", "Extracurricular")
CLASSIFIER_FEATURES = ("AttendanceRate", "StudyTimeWeekly", "Absences", "GoOut", "Romantic", "Extracurricular", "Age")
SEGMENT_FEATURES = ("AttendanceRate", "StudyTimeWeekly", "GoOut", "GPA")


# Far beyond what the tolerance needs: it ends the run, not this number.
MAX_ITERATIONS = 10_000


def in_range(c: str, lo: float, hi: float) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x.cast("double")) & (x >= lo) & (x <= hi)


def fit_rows(df: DataFrame, features: Sequence[str] = FIT_FEATURES) -> DataFrame:
    """Rows usable for the GPA regression: all inputs present, shares and GPA in range."""
    cond = in_range("AttendanceRate", 0, 1) & in_range("GPA", 0, 4)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return df.where(cond)


def _regression(features: Sequence[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="__x"),
        LinearRegression(featuresCol="__x", labelCol="GPA", solver="normal", regParam=0.0,
                         fitIntercept=True, standardization=False)])


def linear_fit(df: DataFrame, features: Sequence[str] = FIT_FEATURES) -> DataFrame:
    """Ordinary least squares of GPA on the features: ``(term, coefficient)`` with the intercept."""
    model = _regression(features).fit(fit_rows(df.select("GPA", *features), features).withColumn("GPA", F.col("GPA").cast("double")))
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients)]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double")


def student_holdout(student: Column, folds: int = 5) -> Column:
    """True for the students held out: a hash of the id picks one fold of ``folds``."""
    return F.pmod(F.xxhash64(student), F.lit(folds)) == 0


def holdout_eval(df: DataFrame, features: Sequence[str] = FIT_FEATURES, folds: int = 5) -> DataFrame:
    """Fit the regression on students outside the held-out fold and score the held-out students."""
    rows = fit_rows(df.select("StudentID", "GPA", *features), features).withColumn("__test", student_holdout(F.col("StudentID"), folds))
    train, test = rows.where(~F.col("__test")), rows.where(F.col("__test"))
    model = _regression(features).fit(train)
    scored = model.transform(test)
    metrics = {m: RegressionEvaluator(labelCol="GPA", predictionCol="prediction", metricName=m).evaluate(scored)
               for m in ("rmse", "mae", "r2")}
    counts = rows.agg(F.count_if(~F.col("__test")).alias("n_train_rows"), F.count_if(F.col("__test")).alias("n_test_rows"),
                      F.count_distinct(F.when(F.col("__test"), F.col("StudentID"))).alias("n_test_students"))
    return counts.select("n_train_rows", "n_test_rows", "n_test_students",
                         *[F.lit(v).alias(k) for k, v in metrics.items()])


def perfect_classifier(df: DataFrame, features: Sequence[str] = CLASSIFIER_FEATURES, folds: int = 5) -> tuple[DataFrame, float]:
    """Logistic model of ``GPA == 4.0``: every record scored, and the held-out students' ROC AUC.

    Missing inputs are imputed with training means, attendance given in percent becomes a share, and the
    parents' education enters by level.  The held-out fold is chosen by student.
    """
    label = F.when(F.col("GPA").isNotNull() & ~F.isnan("GPA"), (F.col("GPA") == 4.0).cast("double"))
    inputs = [(attendance_share(F.col(f)) if f == "AttendanceRate" else F.col(f)).cast("double").alias(f) for f in features]
    data = df.select("RecordID", "StudentID", *inputs, "ParentalEducation", label.alias("is_perfect"))
    imputed = [f"__i_{f}" for f in features]
    pipe = Pipeline(stages=[
        Imputer(inputCols=list(features), outputCols=imputed, strategy="mean"),
        StringIndexer(inputCol="ParentalEducation", outputCol="__level", handleInvalid="keep"),
        OneHotEncoder(inputCol="__level", outputCol="__levels", handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, "__levels"], outputCol="__x"),
        StandardScaler(inputCol="__x", outputCol="__z"),
        LogisticRegression(featuresCol="__z", labelCol="is_perfect", maxIter=MAX_ITERATIONS, regParam=0.001, weightCol="__weight")])
    labelled = data.where(F.col("is_perfect").isNotNull())
    # Perfect records are rare: both classes get the same total weight, so the model does find them.
    rate = min(max(labelled.agg(F.avg("is_perfect")).first()[0] or 0.5, 1e-6), 1 - 1e-6)
    labelled = labelled.withColumn("__weight", F.when(F.col("is_perfect") == 1, 0.5 / rate).otherwise(0.5 / (1 - rate)))
    holdout = student_holdout(F.col("StudentID"), folds)
    model = pipe.fit(labelled.where(~holdout))
    auc = BinaryClassificationEvaluator(labelCol="is_perfect", rawPredictionCol="rawPrediction").evaluate(
        model.transform(labelled.where(holdout)))
    scored = model.transform(data).select(
        "RecordID", "StudentID", "is_perfect", F.get(vector_to_array("probability"), 1).alias("perfect_probability"),
        F.col("prediction").alias("predicted_perfect"))
    return scored, auc


def student_segments(df: DataFrame, k: int = 4, seed: int = 7, features: Sequence[str] = SEGMENT_FEATURES) -> tuple[DataFrame, DataFrame]:
    """K-means segments of students by their mean attributes; returns (assignments, centres).

    Attributes outside their domain (shares outside 0..1, GPA outside 0..4, NaN) are ignored
    in the means; missing means are imputed with the overall mean; features are scaled to
    unit variance.  Iteration runs until the centres move less than the tolerance.
    """
    clean = {"AttendanceRate": in_range("AttendanceRate", 0, 1), "GPA": in_range("GPA", 0, 4)}
    per_student = df.groupBy("StudentID").agg(*[
        F.avg(F.when(clean.get(f, F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))), F.col(f).cast("double"))).alias(f)
        for f in features])
    imputed = [f"__i_{f}" for f in features]
    pipe = Pipeline(stages=[
        Imputer(inputCols=list(features), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="__x"),
        StandardScaler(inputCol="__x", outputCol="__z", withMean=True, withStd=True),
        KMeans(featuresCol="__z", predictionCol="segment", k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-6)])
    model = pipe.fit(per_student)
    assigned = model.transform(per_student).select("StudentID", F.col("segment").cast("int").alias("segment"), *features,
                                                   vector_to_array("__z").alias("scaled"))
    centres = model.stages[-1].clusterCenters()
    centre_df = df.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "segment int, centre array<double>")
    return assigned, centre_df


def forecast_latest(records: DataFrame) -> DataFrame:
    """Each student's latest GPA beside a forecast of it from the student's earlier ones.

    A student's mean so far is drawn towards the mean of all students, the more so the fewer records it rests on.  How much follows
    from how far students differ from each other and from themselves (an empirical Bayes estimate).  Both are learnt from
    earlier records alone, so no latest GPA has any influence on a forecast.  Students need two records with a GPA from 0 to 4;
    repeated deliveries count once.
    """
    checkpoint_root(records.sparkSession)
    at = F.struct("RecordedAt", "RecordID")
    rows = dedup_records(records.select("StudentID", "RecordID", "RecordedAt", known_measure("GPA").alias("GPA")).where("GPA IS NOT NULL"))
    latest = rows.groupBy("StudentID").agg(F.max(at).alias("last"), F.max_by("GPA", at).alias("actual_GPA"))
    earlier = (rows.join(latest, "StudentID").where(at < F.col("last")).groupBy("StudentID")
               .agg(F.first("last.RecordID").alias("RecordID"), F.first("actual_GPA").alias("actual_GPA"), F.count("GPA").alias("n_earlier"),
                    F.avg("GPA").alias("mean"), F.var_pop("GPA").alias("var"))).checkpoint()
    n, mean, var = F.col("n_earlier"), F.col("mean"), F.col("var")
    known = earlier.agg(F.sum(n).alias("rows"), F.try_divide(F.sum(n * mean), F.sum(n)).alias("mean"), F.sum(n - 1).alias("free"), F.sum(n * var).alias("within")).first()
    overall = known["mean"] or 0.0
    spread = earlier.agg(F.sum(n * (var + (mean - overall) * (mean - overall)))).first()[0] or 0.0
    total = spread / max(1, (known["rows"] or 0) - 1)
    # Without a student who has two earlier records, half of the spread is taken to lie within students.
    within = known["within"] / known["free"] if known["free"] else total / 2
    between = max(total - within, 0.0)
    weight = F.coalesce(F.try_divide(n * between, n * between + within), F.lit(1.0))
    forecast = F.least(F.greatest(overall + (mean - overall) * weight, F.lit(0.0)), F.lit(4.0))
    return earlier.select("StudentID", "RecordID", "n_earlier", "actual_GPA", forecast.alias("predicted_GPA"))
