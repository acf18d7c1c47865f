"""Grade load: overwrite grades of existing enrollments from the grade feed.

A line matches the enrollment with exactly equal course, term and student.
Among matching lines whose grade text is valid, the last in ``seq`` order
wins; the text ``null`` clears a grade.  No row is ever inserted or removed.
Outcomes, first that holds: SHORT_LINE / AFTER_SHORT_LINE (cut-off),
BAD_VALUE (term not an integer, or grade neither ``null`` nor a number),
NOT_FOUND (``noop``: no matching enrollment), GRADE_RANGE (matching, but
the rounded grade is outside 0..100), else applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.fields import is_null_word
from seatwise.session import materialize
from seatwise.sources.feeds import parse_grade_lines, stored_split

ENROLLMENT_KEY = ["course_id", "term_code", "student_id"]


@dataclass(frozen=True)
class GradeLoad:
    enrollments: DataFrame
    outcomes: DataFrame


def judge_grade_lines(parsed: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Parsed grade lines with ``status`` and ``reason`` against ``enrollments``."""
    keys = enrollments.select(*ENROLLMENT_KEY).distinct().withColumn("matched", F.lit(True))
    judged = parsed.join(keys, ENROLLMENT_KEY, "left")
    reason = (F.when(F.col("term_code").isNull()
                     | ~(is_null_word(F.col("raw_grade")) | F.col("is_number")), F.lit("BAD_VALUE"))
              .when(F.col("matched").isNull(), F.lit("NOT_FOUND"))
              .when(~F.col("grade_ok"), F.lit("GRADE_RANGE")))
    status = (F.when(reason.isNull(), F.lit("applied"))
              .when(reason == "NOT_FOUND", F.lit("noop")).otherwise(F.lit("rejected")))
    return judged.withColumn("reason", reason).withColumn("status", status)


def apply_grade_updates(enrollments: DataFrame, judged: DataFrame) -> DataFrame:
    """Enrollments with the last applied grade of each key."""
    updates = (judged.filter(F.col("status") == "applied")
               .groupBy(*ENROLLMENT_KEY)
               .agg(F.max(F.struct("seq", "grade")).alias("last"))
               .select(*ENROLLMENT_KEY, F.col("last.grade").alias("new_grade"), F.lit(True).alias("updated")))
    return (enrollments.join(updates, ENROLLMENT_KEY, "left")
            .select(*ENROLLMENT_KEY,
                    F.when(F.col("updated"), F.col("new_grade")).otherwise(F.col("grade")).alias("grade")))


def apply_grades(enrollments: DataFrame, lines: DataFrame, seq_offset: int = 0) -> GradeLoad:
    """Apply a grade feed (raw lines, copies removed) to ``enrollments``."""
    lines = stored_split(lines)
    cut_rows = lines.filter("cut_off").select(
        "file_name", "line_no", F.lit(None).cast("bigint").alias("seq"), F.lit("rejected").alias("status"),
        F.when(F.col("n_fields") < 4, F.lit("SHORT_LINE")).otherwise(F.lit("AFTER_SHORT_LINE")).alias("reason"))
    # Enrollments and outcomes both come from the judged lines.
    judged = materialize(judge_grade_lines(parse_grade_lines(lines, seq_offset), enrollments)
                         .select("file_name", "line_no", "seq", *ENROLLMENT_KEY, "grade", "status", "reason"))
    outcomes = cut_rows.unionByName(judged.select("file_name", "line_no", "seq", "status", "reason"))
    return GradeLoad(enrollments=apply_grade_updates(enrollments, judged), outcomes=outcomes)


def grade_history(enrollments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every grade that each enrollment has held: the stored one (step 0), then one step per change.

    Lines that are refused, match no row or repeat the grade held give no step.
    """
    applied = judge_grade_lines(parse_grade_lines(lines), enrollments).where(F.col("status") == "applied")
    stored = enrollments.select(*ENROLLMENT_KEY, F.lit(0).cast("bigint").alias("seq"), "grade")
    in_order = Window.partitionBy(*ENROLLMENT_KEY).orderBy("seq")
    # Enrollments without an applied line need no ordering.
    regraded = applied.select(*ENROLLMENT_KEY).distinct()
    held = stored.join(regraded, ENROLLMENT_KEY, "left_semi").unionByName(
        applied.select(*ENROLLMENT_KEY, "seq", "grade", "file_name", "line_no"), allowMissingColumns=True)
    changes = held.withColumn(
        "changed", (F.col("seq") == 0) | ~F.col("grade").eqNullSafe(F.lag("grade").over(in_order)))
    steps = (changes.where("changed").withColumn("step", F.row_number().over(in_order) - 1)
             .unionByName(stored.join(regraded, ENROLLMENT_KEY, "left_anti").withColumn("step", F.lit(0)), allowMissingColumns=True))
    arrivals = lines.select("file_name", "line_no", "received_at")
    return steps.join(arrivals, ["file_name", "line_no"], "left").select(
        *ENROLLMENT_KEY, F.col("step").cast("int"), "grade", "file_name", "line_no", "received_at")
