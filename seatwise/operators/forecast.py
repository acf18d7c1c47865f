"""Learned and statistical estimates over enrollment history.

* ``pass_prediction``: probability that an enrollment ends with a passing
  grade, from a logistic regression (Spark ML) on features that use only
  rows of strictly earlier terms: the student's earlier graded attempts,
  passes and average grade, and the course's earlier pass share.
* ``demand_forecast``: expected head count of each offering of a term from
  the head counts of the same course in earlier terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.schemas import PASS_GRADE
from seatwise.sources.tables import Tables

FEATURES = ["s_graded", "s_pass_share", "s_mean_grade", "s_attempts", "c_graded", "c_pass_share",
            "s_has_history", "c_has_history"]


def _prior_totals(per_term: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Running totals of ``cols`` over a key's strictly earlier terms."""
    w = Window.partitionBy(key).orderBy("term_code").rowsBetween(Window.unboundedPreceding, -1)
    out = per_term
    for c in cols:
        out = out.withColumn(f"prior_{c}", F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out


def history_features(enrollments: DataFrame) -> DataFrame:
    """Per enrollment row: features from rows of strictly earlier terms only."""
    grade = F.col("grade")
    student_terms = enrollments.groupBy("student_id", "term_code").agg(
        F.count(F.lit(1)).alias("n"), F.count(grade).alias("g"),
        F.count(F.when(grade >= PASS_GRADE, 1)).alias("p"),
        F.coalesce(F.sum(grade), F.lit(0)).alias("gsum"))
    student_terms = _prior_totals(student_terms, "student_id", ["n", "g", "p", "gsum"])
    course_terms = enrollments.groupBy("course_id", "term_code").agg(
        F.count(grade).alias("g"), F.count(F.when(grade >= PASS_GRADE, 1)).alias("p"))
    course_terms = _prior_totals(course_terms, "course_id", ["g", "p"])
    s = student_terms.select("student_id", "term_code", F.col("prior_n").alias("sn"),
                             F.col("prior_g").alias("sg"), F.col("prior_p").alias("sp"),
                             F.col("prior_gsum").alias("sgsum"))
    c = course_terms.select("course_id", "term_code", F.col("prior_g").alias("cg"), F.col("prior_p").alias("cp"))
    rows = enrollments.join(s, ["student_id", "term_code"], "left").join(c, ["course_id", "term_code"], "left")
    z = F.lit(0.0)
    return rows.select(
        "course_id", "term_code", "student_id", "grade",
        F.coalesce(F.col("sg"), z).cast("double").alias("s_graded"),
        F.when(F.col("sg") > 0, F.col("sp") / F.col("sg")).otherwise(F.lit(0.5)).alias("s_pass_share"),
        F.when(F.col("sg") > 0, F.col("sgsum") / F.col("sg") / 100.0).otherwise(F.lit(0.5)).alias("s_mean_grade"),
        F.coalesce(F.col("sn"), z).cast("double").alias("s_attempts"),
        F.coalesce(F.col("cg"), z).cast("double").alias("c_graded"),
        F.when(F.col("cg") > 0, F.col("cp") / F.col("cg")).otherwise(F.lit(0.5)).alias("c_pass_share"),
        F.when(F.col("sg") > 0, F.lit(1.0)).otherwise(z).alias("s_has_history"),
        F.when(F.col("cg") > 0, F.lit(1.0)).otherwise(z).alias("c_has_history"))


def pass_probabilities(enrollments: DataFrame, train_before: int, score_term: int,
                       score_graded_only: bool = False) -> DataFrame:
    """Train on graded rows of terms before ``train_before``; score ``score_term`` rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = history_features(enrollments)
    train = (feats.filter((F.col("term_code") < train_before) & F.col("grade").isNotNull())
             .withColumn("label", (F.col("grade") >= PASS_GRADE).cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = feats.filter(F.col("term_code") == score_term)
    if score_graded_only:
        scored = scored.filter(F.col("grade").isNotNull())
    out = model.transform(scored)
    return out.select("course_id", "term_code", "student_id", "grade",
                      vector_to_array("probability")[1].alias("p_pass"))


def pass_prediction(tables: Tables, score_term: int = 202605) -> DataFrame:
    """Pass probability of every enrollment of ``score_term``."""
    return pass_probabilities(tables.enrollments, score_term, score_term).select(
        "course_id", "term_code", "student_id", "p_pass")


def demand_forecast(tables: Tables, term_code: int | None = None, fading: float = 0.7) -> DataFrame:
    """Forecast head count per offering of ``term_code`` (default: the latest offered term).

    The forecast is the weighted mean head count of all earlier offerings of
    the course in the same season (month of the term code); each step back in
    time multiplies the weight by ``fading``.  A course without such offerings
    takes all its earlier ones, and a new course the median forecast of the
    term (0 if no course has a history).
    """
    offerings = tables.course_offerings
    counts = tables.enrollments.groupBy("course_id", "term_code").agg(F.count(F.lit(1)).alias("enrolled"))
    past = offerings.select("course_id", "term_code").join(counts, ["course_id", "term_code"], "left") \
        .fillna(0, subset=["enrolled"])
    if term_code is None:
        target_term = offerings.agg(F.max("term_code")).scalar()
    else:
        target_term = F.lit(term_code)
    targets = offerings.filter(F.col("term_code") == target_term).select("course_id", "term_code", "capacity")
    earlier = past.filter(F.col("term_code") < target_term).withColumn("season", F.col("term_code") % 100)

    def faded_mean(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        age = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("term_code").desc())) - 1
        weighted = rows.withColumn("weight", F.pow(F.lit(fading), age))
        return weighted.groupBy(*keys).agg(
            (F.sum(F.col("weight") * F.col("enrolled")) / F.sum("weight")).alias(f"{name}_mean"),
            F.count(F.lit(1)).alias(f"{name}_terms"))

    out = (targets.withColumn("season", F.col("term_code") % 100)
           .join(faded_mean(earlier, ["course_id", "season"], "season"), ["course_id", "season"], "left")
           .join(faded_mean(earlier, ["course_id"], "course"), "course_id", "left")
           .withColumn("mean", F.coalesce("season_mean", "course_mean")))
    return out.select(
        "course_id", "term_code", "capacity",
        F.round(F.coalesce("mean", out.agg(F.median("mean")).scalar(), F.lit(0.0)), 2).alias("forecast"),
        F.coalesce(F.col("season_terms"), F.col("course_terms"), F.lit(0)).cast("int").alias("history_terms"))
