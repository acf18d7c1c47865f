"""Guarded deletes and key changes on the stored tables.

* ``delete_ungraded``: delete enrollments matching a condition, keeping every
  graded row (grade 0 is a grade).
* ``delete_students``: delete students only where no enrollment refers to
  them; referenced ones are refused with REFERENCED.
* ``rename_student``: change a student id and carry it to every enrollment,
  refused when the old id is unknown or the new id is taken.
* ``delete_catalog``: delete past offerings that nothing refers to, then
  courses that nothing refers to once those offerings are gone.
* ``move_term``: change a term's code, decided for each offering alone, and
  carry it to the offering's prerequisites and enrollments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize
from seatwise.sources.tables import Tables

OFFERING = ["course_id", "term_code"]


@dataclass(frozen=True)
class Deletion:
    enrollments: DataFrame
    kept_graded: DataFrame  # one row: matching rows kept because graded


def delete_ungraded(enrollments: DataFrame, condition: Column) -> Deletion:
    matches = F.coalesce(condition, F.lit(False))
    kept = enrollments.filter(~(matches & F.col("grade").isNull()))
    kept_graded = enrollments.filter(matches & F.col("grade").isNotNull()).agg(
        F.count(F.lit(1)).alias("kept_graded"))
    return Deletion(enrollments=kept, kept_graded=kept_graded)


@dataclass(frozen=True)
class StudentDeletion:
    students: DataFrame
    outcomes: DataFrame  # student_id, status, reason, refs


def delete_students(students: DataFrame, enrollments: DataFrame, chosen: DataFrame) -> StudentDeletion:
    chosen = chosen.select("student_id").distinct()
    refs = (enrollments.join(chosen, "student_id", "left_semi")
            .groupBy("student_id").agg(F.count(F.lit(1)).alias("refs")))
    judged = chosen.join(refs, "student_id", "left").fillna(0, subset=["refs"])
    outcomes = judged.select(
        "student_id",
        F.when(F.col("refs") == 0, F.lit("deleted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("refs") > 0, F.lit("REFERENCED")).alias("reason"),
        F.col("refs").cast("bigint").alias("refs"))
    deleted = outcomes.filter(F.col("status") == "deleted").select("student_id")
    return StudentDeletion(students=students.join(deleted, "student_id", "left_anti"), outcomes=outcomes)


@dataclass(frozen=True)
class Rename:
    students: DataFrame
    enrollments: DataFrame
    refused: str | None  # NO_SUCH_STUDENT or ID_TAKEN when refused


def rename_student(students: DataFrame, enrollments: DataFrame, old_id: str, new_id: str) -> Rename:
    """Change ``old_id`` to ``new_id`` in students and every enrollment."""
    sid = F.col("student_id")
    found = students.filter(sid.isin(old_id, new_id)).agg(
        F.count(F.when(sid == old_id, 1)).alias("old"), F.count(F.when(sid == new_id, 1)).alias("new")).first()
    refused = None
    if found["old"] == 0:
        refused = "NO_SUCH_STUDENT"
    elif found["new"] > 0:
        refused = "ID_TAKEN"
    if refused:
        return Rename(students=students, enrollments=enrollments, refused=refused)
    swap = F.when(sid == old_id, F.lit(new_id)).otherwise(sid)
    return Rename(students=students.withColumn("student_id", swap),
                  enrollments=enrollments.withColumn("student_id", swap).select(
                      "course_id", "term_code", "student_id", "grade"),
                  refused=None)


@dataclass(frozen=True)
class CatalogDeletion:
    courses: DataFrame
    course_offerings: DataFrame
    outcomes: DataFrame  # table_name, course_id, term_code, status, reason, refs


def _references(key: list[str], *tables: DataFrame) -> DataFrame:
    """How many rows of the tables hold each key."""
    counts = [table.groupBy(*key).agg(F.count(F.lit(1)).alias("refs")) for table in tables]
    together = counts[0]
    for part in counts[1:]:
        together = together.unionByName(part)
    return together.groupBy(*key).agg(F.sum("refs").alias("refs"))


def _judge_deletions(rows: DataFrame, references: DataFrame, key: list[str], table_name: str) -> DataFrame:
    refs = F.coalesce("refs", F.lit(0))
    return rows.join(references, key, "left").select(
        F.lit(table_name).alias("table_name"), "course_id", "term_code",
        F.when(refs == 0, F.lit("deleted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(refs > 0, F.lit("REFERENCED")).alias("reason"), refs.cast("bigint").alias("refs"))


def delete_catalog(tables: Tables, before_term: int) -> CatalogDeletion:
    """Delete offerings of terms before ``before_term``, then all courses, where no row refers to them."""
    past = tables.course_offerings.where(F.col("term_code") < before_term).select(*OFFERING)
    offerings = materialize(_judge_deletions(past, _references(OFFERING, tables.enrollments, tables.prerequisites), OFFERING,
                                             "course_offerings"))
    gone = offerings.where(F.col("status") == "deleted").select(*OFFERING)
    left = tables.course_offerings.join(gone, OFFERING, "left_anti")
    required = tables.prerequisites.select(F.col("prereq").alias("course_id"))
    courses = materialize(_judge_deletions(tables.courses.withColumn("term_code", F.lit(None).cast("int")),
                                           _references(["course_id"], left.select("course_id"), required), ["course_id"], "courses"))
    unused = courses.where(F.col("status") == "deleted").select("course_id")
    return CatalogDeletion(courses=tables.courses.join(unused, "course_id", "left_anti"), course_offerings=left,
                           outcomes=offerings.unionByName(courses))


@dataclass(frozen=True)
class TermMove:
    tables: Tables
    refused: DataFrame  # course_id, term_code, reason


def move_term(tables: Tables, old_term: int, new_term: int) -> TermMove:
    """Give the offerings of ``old_term`` the code ``new_term``, with all rows that refer to them.

    An offering stays as it is, with its rows, when its course already has a
    row under the new code in any table, or requires a course never offered.
    """
    changing = [tables.course_offerings, tables.prerequisites, tables.enrollments]
    taken = _references(["course_id"], *(t.where(F.col("term_code") == new_term) for t in changing)).select(
        "course_id", F.lit(True).alias("taken"))
    offered = tables.course_offerings.select(F.col("course_id").alias("prereq")).distinct()
    unmet = (tables.prerequisites.where(F.col("term_code") == old_term).join(offered, "prereq", "left_anti")
             .select("course_id", F.lit(True).alias("unmet")).distinct())
    reason = F.when(F.col("taken"), F.lit("DUPLICATE_KEY")).when(F.col("unmet"), F.lit("PREREQ_NOT_OFFERED"))
    judged = materialize(tables.course_offerings.where(F.col("term_code") == old_term).select(*OFFERING)
                         .join(taken, "course_id", "left").join(unmet, "course_id", "left").select(*OFFERING, reason.alias("reason")))
    moved = judged.where(F.col("reason").isNull()).select(*OFFERING, F.lit(new_term).alias("moved_to"))

    def carried(rows: DataFrame) -> DataFrame:
        found = rows.join(moved, OFFERING, "left").withColumn("term_code", F.coalesce("moved_to", "term_code"))
        return found.select(*rows.columns)

    return TermMove(
        tables=tables.with_(course_offerings=carried(changing[0]), prerequisites=carried(changing[1]), enrollments=carried(changing[2])),
        refused=judged.where(F.col("reason").isNotNull()))


# Expected-result SQL (DuckDB) for the maintenance jobs with their fixed parameters.

DELETE_WHERE_SQL = """
SELECT course_id, term_code, student_id, grade FROM enrollments
WHERE NOT (coalesce(course_id = 'WRIT 100', false) AND grade IS NULL)
"""

DELETE_RESTRICT_SQL = """
SELECT s.student_id,
       CASE WHEN count(e.student_id) = 0 THEN 'deleted' ELSE 'rejected' END AS status,
       CASE WHEN count(e.student_id) = 0 THEN NULL ELSE 'REFERENCED' END AS reason,
       count(e.student_id) AS refs
FROM (SELECT DISTINCT student_id FROM students WHERE student_id LIKE '%7') s
LEFT JOIN enrollments e ON e.student_id = s.student_id
GROUP BY s.student_id
"""

UPDATE_KEY_CASCADE_SQL = """
SELECT course_id, term_code,
       CASE WHEN student_id = 'V00000003'
             AND EXISTS (SELECT 1 FROM students WHERE student_id = 'V00000003')
             AND NOT EXISTS (SELECT 1 FROM students WHERE student_id = 'V00999999')
            THEN 'V00999999' ELSE student_id END AS student_id,
       grade
FROM enrollments
"""

DELETE_CATALOG_SQL = """
WITH refs AS (
  SELECT o.course_id, o.term_code,
         (SELECT count(*) FROM enrollments e WHERE e.course_id = o.course_id AND e.term_code = o.term_code)
         + (SELECT count(*) FROM (SELECT DISTINCT * FROM prerequisites) p
            WHERE p.course_id = o.course_id AND p.term_code = o.term_code) AS refs
  FROM (SELECT DISTINCT course_id, term_code FROM course_offerings) o),
past AS (SELECT * FROM refs WHERE term_code < 202601),
kept AS (SELECT * FROM refs WHERE term_code >= 202601 OR refs > 0),
unused AS (
  SELECT c.course_id,
         (SELECT count(*) FROM kept k WHERE k.course_id = c.course_id)
         + (SELECT count(*) FROM (SELECT DISTINCT * FROM prerequisites) p WHERE p.prereq = c.course_id) AS refs
  FROM (SELECT DISTINCT course_id FROM courses) c),
judged AS (
  SELECT 'course_offerings' AS table_name, course_id, term_code, refs FROM past
  UNION ALL
  SELECT 'courses', course_id, NULL, refs FROM unused)
SELECT table_name, course_id, CAST(term_code AS INT) AS term_code,
       CASE WHEN refs = 0 THEN 'deleted' ELSE 'rejected' END AS status,
       CASE WHEN refs > 0 THEN 'REFERENCED' END AS reason, CAST(refs AS BIGINT) AS refs
FROM judged
"""

MOVE_TERM_SQL = """
WITH offerings AS (SELECT DISTINCT * FROM course_offerings), edges AS (SELECT DISTINCT * FROM prerequisites),
moved AS (
  SELECT course_id FROM offerings o
  WHERE term_code = 202605
    AND course_id NOT IN (SELECT course_id FROM offerings WHERE term_code = 202606
                          UNION ALL SELECT course_id FROM edges WHERE term_code = 202606
                          UNION ALL SELECT course_id FROM enrollments WHERE term_code = 202606)
    AND NOT EXISTS (SELECT 1 FROM edges p WHERE p.course_id = o.course_id AND p.term_code = 202605
                    AND p.prereq NOT IN (SELECT course_id FROM offerings))),
rows AS (
  SELECT 'course_offerings' AS table_name, course_id, term_code, NULL AS other_id, NULL AS grade FROM offerings
  UNION ALL
  SELECT 'prerequisites', course_id, term_code, prereq, NULL FROM edges
  UNION ALL
  SELECT 'enrollments', course_id, term_code, student_id, grade FROM enrollments)
SELECT table_name, course_id,
       CAST(CASE WHEN term_code = 202605 AND course_id IN (SELECT course_id FROM moved) THEN 202606 ELSE term_code END AS INT)
         AS term_code,
       other_id, CAST(grade AS INT) AS grade
FROM rows
"""
