"""Exam timetable by parallel local search on the graph of shared students.

Two courses conflict by the number of students enrolled in both.  Starting from
any timetable, every course finds the sitting where it clashes least.  Courses
that would gain move together, but only those whose gain exceeds whatever
moves of better-placed courses could take back from it.  So every round lowers
all clashes together, and the search ends when no course alone can gain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize


def shared_students(enrollments: DataFrame) -> DataFrame:
    """(course_id, other, shared) for each course and every other that shares students with it."""
    taken = enrollments.select("student_id", "course_id").distinct()
    pairs = (taken.join(taken.withColumnRenamed("course_id", "other"), "student_id").where(F.col("course_id") < F.col("other"))
             .groupBy("course_id", "other").agg(F.count(F.lit(1)).alias("shared")))
    return pairs.unionByName(pairs.select(F.col("other").alias("course_id"), F.col("course_id").alias("other"), "shared"))


def _wishes(placed: DataFrame, shared: DataFrame, sittings: int) -> DataFrame:
    """Each course's clashes where it is, and the sitting where it would have least."""
    other = placed.select(F.col("course_id").alias("other"), F.col("sitting").alias("at"))
    loads = shared.join(other, "other").groupBy("course_id").agg(F.array(*(
        F.coalesce(F.sum(F.when(F.col("at") == s, F.col("shared"))), F.lit(0)) for s in range(1, sittings + 1))).alias("loads"))
    least = F.array_min("loads")
    return (placed.join(loads, "course_id", "left")
            .select("course_id", "sitting", F.coalesce(F.element_at("loads", F.col("sitting")), F.lit(0)).alias("clashes"),
                    F.array_position("loads", least).cast("int").alias("wish"), least.alias("least"))
            .withColumn("gain", F.col("clashes") - F.coalesce("least", F.lit(0))))


def exam_timetable(enrollments: DataFrame, term_code: int, sittings: int = 10) -> DataFrame:
    """A sitting for every course of a term, such that no course alone would clash less in another.

    ``clashes`` adds up the students a course shares with each other course of its sitting.
    """
    rows = enrollments.where(F.col("term_code") == term_code)
    courses = materialize(rows.groupBy("course_id").agg(F.count(F.lit(1)).alias("students")))
    shared = materialize(shared_students(rows))
    placed = courses.select("course_id", (F.pmod(F.xxhash64("course_id"), F.lit(sittings)) + 1).cast("int").alias("sitting"))
    while True:
        wishes = materialize(_wishes(placed, shared, sittings))
        movers = wishes.where(F.col("gain") > 0)
        if movers.isEmpty():
            break
        # Two courses that leave one sitting or enter one together gain less than each alone.
        a, b = movers.alias("a"), movers.alias("b")
        first = F.struct("b.gain", "b.course_id") > F.struct("a.gain", "a.course_id")
        spoiled = F.col("shared") * ((F.col("a.sitting") == F.col("b.sitting")).cast("int") + (F.col("a.wish") == F.col("b.wish")).cast("int"))
        lost = (shared.alias("s").join(a, F.col("s.course_id") == F.col("a.course_id"))
                .join(b, (F.col("s.other") == F.col("b.course_id")) & first)
                .groupBy(F.col("a.course_id").alias("course_id")).agg(F.sum(spoiled).alias("lost")))
        moves = F.col("gain") > F.coalesce("lost", F.lit(0))
        placed = wishes.join(lost, "course_id", "left").select(
            "course_id", F.when(moves, F.col("wish")).otherwise(F.col("sitting")).alias("sitting"))
    return courses.join(wishes, "course_id").select("course_id", "sitting", "students", F.col("clashes").cast("bigint").alias("clashes"))
