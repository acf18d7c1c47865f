"""How hard courses grade, once the strength of their students is allowed for.

Each grade is a course's level plus a student's strength plus chance.  Levels
and strengths make the squared differences smallest, together with the squared
strengths.  For given levels the best strength of a student is a plain
formula, which leaves one linear equation per course.  The equations are solved
by conjugate gradients: Spark applies them to a trial vector in one pass over
the students, and only vectors with one number per course leave the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize


def _by_student(graded: DataFrame) -> DataFrame:
    """One row per student: rows and summed grades by course number."""
    return (graded.groupBy("student_id", "course").agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("total"))
            .groupBy("student_id").agg(F.collect_list(F.struct("course", "n", "total")).alias("taken"),
                                       F.sum("n").alias("n"), F.sum("total").alias("total")))


def _spread(students: DataFrame, strength: Column, size: int) -> np.ndarray:
    """Per course, the strengths of its students, once for each of their grades."""
    rows = (students.select(F.explode("taken").alias("t"), strength.alias("strength"))
            .groupBy("t.course").agg(F.sum(F.col("t.n") * F.col("strength")).alias("total")).toArrow())
    out = np.zeros(size)
    out[rows["course"].to_numpy()] = rows["total"].to_numpy()
    return out


def solve_levels(students: DataFrame, counts: np.ndarray, totals: np.ndarray, tolerance: float = 1e-11) -> np.ndarray:
    """Levels by course number, from ``_by_student`` rows and each course's number and sum of grades."""
    def apply(levels: np.ndarray) -> np.ndarray:
        given = F.lit(levels.tolist())
        expected = F.aggregate("taken", F.lit(0.0), lambda total, t: total + t["n"] * F.get(given, t["course"]))
        return counts * levels - _spread(students, expected / (F.col("n") + 1), len(counts))

    target = totals - _spread(students, F.col("total") / (F.col("n") + 1), len(counts))
    levels = totals / counts
    rest = target - apply(levels)
    scaled = rest / counts
    way, size = scaled, rest @ scaled
    goal = tolerance ** 2 * max(float(target @ (target / counts)), 1e-300)
    for _ in range(10 * len(counts)):
        if size <= goal:
            break
        along = apply(way)
        step = size / (way @ along)
        levels, rest = levels + step * way, rest - step * along
        scaled = rest / counts
        before, size = size, rest @ scaled
        way = scaled + size / before * way
    return levels


def course_difficulty(enrollments: DataFrame) -> DataFrame:
    """Per course: its grades, their plain average, and the grade expected of a student of strength 0."""
    graded = enrollments.where(F.col("grade").isNotNull()).select("course_id", "student_id", "grade")
    courses = graded.groupBy("course_id").agg(F.count(F.lit(1)).alias("graded"), F.sum("grade").alias("total")).orderBy("course_id").toArrow()
    spark = enrollments.sparkSession
    if not len(courses):
        return spark.createDataFrame([], "course_id string, graded bigint, mean_grade double, level double")
    numbers = spark.createDataFrame(courses.select(["course_id"]).append_column("course", [np.arange(len(courses), dtype=np.int32)]))
    students = materialize(_by_student(graded.join(numbers, "course_id")))
    counts, totals = (courses[name].to_numpy().astype(float) for name in ("graded", "total"))
    table = courses.select(["course_id", "graded"]).append_column("mean_grade", [totals / counts])
    return spark.createDataFrame(table.append_column("level", [solve_levels(students, counts, totals)]))
