"""Loads and maintenance that save what they produce.

Each function reads tables and a feed, writes the tables that change and the
log of what happened into a store, and publishes both as one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import maintenance
from seatwise.operators.add_drop import OUTCOME_COLUMNS, apply_add_drop
from seatwise.operators.catalog import load_catalog
from seatwise.operators.corrections import correct_offerings
from seatwise.operators.grades import apply_grades
from seatwise.operators.registration_followups import withdraw_after_grades
from seatwise.operators.students import register_students
from seatwise.plans.cycle import SettledCycle
from seatwise.sources import feeds
from seatwise.sources.tables import Tables, empty_tables
from seatwise.sources.versions import Draft, Version


def reset_tables(spark: SparkSession, store: str) -> Version:
    """Start a registrar anew: five empty tables."""
    draft = Draft(spark, store)
    for name, rows in empty_tables(spark).as_dict().items():
        draft.table(name, rows)
    return draft.publish()


def save_catalog_load(tables: Tables, lines: DataFrame, store: str) -> Version:
    """Courses, offerings and prerequisites after a catalog feed, and each line's outcome."""
    run, draft = load_catalog(tables, lines), Draft(lines.sparkSession, store)
    for name in ("courses", "course_offerings", "prerequisites"):
        draft.table(name, getattr(run.tables, name))
    draft.log("catalog_feed_outcomes", run.outcomes)
    return draft.publish()


def save_registration(students: DataFrame, lines: DataFrame, store: str) -> Version:
    """Students after the new ones of a request feed are registered, and the lines whose id or name is refused."""
    run, draft = register_students(students, feeds.parse_add_drop_lines(lines)), Draft(lines.sparkSession, store)
    draft.table("students", run.students)
    draft.log("refused_students", run.log)
    return draft.publish()


def save_add_drop_load(tables: Tables, lines: DataFrame, store: str, atomic: bool = False) -> Version:
    """Students and enrollments after a request feed, and each request's outcome.

    An ``atomic`` load with a refused request saves its log and no table.
    """
    run, draft = apply_add_drop(tables, lines), Draft(lines.sparkSession, store)
    outcomes = draft.log("add_drop_outcomes", run.outcomes.select(*OUTCOME_COLUMNS))
    if not atomic or outcomes.where(F.col("status") == "rejected").isEmpty():
        draft.table("students", run.tables.students)
        draft.table("enrollments", run.tables.enrollments)
    return draft.publish()


def save_grade_load(enrollments: DataFrame, lines: DataFrame, store: str) -> Version:
    """Enrollments after a grade feed, and each line's outcome."""
    run, draft = apply_grades(enrollments, lines), Draft(lines.sparkSession, store)
    draft.table("enrollments", run.enrollments)
    draft.log("grade_feed_outcomes", run.outcomes)
    return draft.publish()


def save_corrections(course_offerings: DataFrame, sent: dict[str, DataFrame], store: str) -> Version:
    """Offerings corrected by catalog lines sent again (by feed name), and the lines of stored offerings that break a rule."""
    run, draft = correct_offerings(course_offerings, sent), Draft(course_offerings.sparkSession, store)
    draft.table("course_offerings", run.course_offerings)
    draft.log("refused_corrections", run.refused)
    return draft.publish()


def save_withdrawals(cycle: SettledCycle, store: str) -> Version:
    """Enrollments without those whose prerequisites the new grades took away, and a log of these."""
    tables, draft = cycle.requests.tables, Draft(cycle.graded.sparkSession, store)
    run = withdraw_after_grades(tables.enrollments, cycle.graded, tables.prerequisites)
    draft.log("withdrawals", run.withdrawn)
    draft.table("enrollments", run.enrollments)
    return draft.publish()


def initial_load(spark: SparkSession, root: str, store: str) -> Version:
    """A registrar set up from its feeds alone: catalog, requests, then grades, on tables that start empty."""
    tables = reset_tables(spark, store).all_tables()
    tables = save_catalog_load(tables, feeds.read_feed(spark, root, "course_feed"), store).all_tables()
    tables = save_add_drop_load(tables, feeds.read_feed(spark, root, "add_drop_feed"), store).all_tables()
    return save_grade_load(tables.enrollments, feeds.read_feed(spark, root, "grade_feed"), store)


def save_deleted_enrollments(enrollments: DataFrame, condition: Column, store: str) -> Version:
    """Enrollments without the ungraded rows that match, and how many graded ones were kept."""
    run, draft = maintenance.delete_ungraded(enrollments, condition), Draft(enrollments.sparkSession, store)
    draft.table("enrollments", run.enrollments)
    draft.log("kept_graded", run.kept_graded)
    return draft.publish()


def save_deleted_students(tables: Tables, chosen: DataFrame, store: str) -> Version:
    """Students without the chosen ones that nothing refers to, and what became of each."""
    run, draft = maintenance.delete_students(tables.students, tables.enrollments, chosen), Draft(chosen.sparkSession, store)
    draft.log("student_deletions", run.outcomes)
    draft.table("students", run.students)
    return draft.publish()


def save_renamed_student(tables: Tables, old_id: str, new_id: str, store: str) -> Version:
    """Students and enrollments after an id changed, and why it was refused if it was."""
    spark = tables.students.sparkSession
    run, draft = maintenance.rename_student(tables.students, tables.enrollments, old_id, new_id), Draft(spark, store)
    draft.log("id_changes", spark.createDataFrame([(old_id, new_id, run.refused)], "old_id string, new_id string, refused string"))
    draft.table("students", run.students)
    draft.table("enrollments", run.enrollments)
    return draft.publish()


def save_deleted_catalog(tables: Tables, before_term: int, store: str) -> Version:
    """Courses and offerings without past offerings and courses that nothing refers to, and what became of each."""
    run, draft = maintenance.delete_catalog(tables, before_term), Draft(tables.courses.sparkSession, store)
    draft.log("catalog_deletions", run.outcomes)
    draft.table("courses", run.courses)
    draft.table("course_offerings", run.course_offerings)
    return draft.publish()


def save_moved_term(tables: Tables, old_term: int, new_term: int, store: str) -> Version:
    """Offerings, prerequisites and enrollments after a term changed its code, and each refused offering."""
    run, draft = maintenance.move_term(tables, old_term, new_term), Draft(tables.courses.sparkSession, store)
    draft.log("refused_offerings", run.refused)
    for name in ("course_offerings", "prerequisites", "enrollments"):
        draft.table(name, getattr(run.tables, name))
    return draft.publish()
