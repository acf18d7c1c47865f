"""Physical plans: no pair-producing joins, no Python stages in relational jobs,
filters and column pruning reach the Parquet scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from seatwise.operators import maintenance
from seatwise.operators.grades import apply_grades
from seatwise.plans import jobs
from seatwise.sources.feeds import read_feed
from seatwise.sources.tables import load_tables

RELATIONAL = [
    "enrollment_report", "class_list", "class_list_for_offering", "transcript", "transcript_for_student",
    "class_roster", "enrollment_count_rows", "roster_summary", "student_term_load", "term_summary",
    "course_pass_rates", "student_standing", "retakes", "instructor_load", "cohort_retention",
    "grade_percentiles_approx", "distinct_students_approx", "eligible_student_counts", "prereq_listing",
    "check_student_id", "check_not_null", "check_max_length", "check_offering", "check_self_prereq",
    "check_prereq_offered", "check_primary_key", "check_foreign_key", "check_grade_range",
    "check_already_enrolled", "check_graded_drop", "audit_capacity", "audit_prereqs_met",
    "prereq_diagnostics", "name_conflicts", "feed_cutoff_lines", "feed_file_stats",
]
# What these jobs save is planned by the operators; the jobs return stored rows.
SAVED = {
    "grades": lambda t, lines: apply_grades(t.enrollments, lines).enrollments,
    "grade outcomes": lambda t, lines: apply_grades(t.enrollments, lines).outcomes,
    "ungraded rows": lambda t, lines: maintenance.delete_ungraded(t.enrollments, F.col("course_id") == "WRIT 100").enrollments,
    "students": lambda t, lines: maintenance.delete_students(t.students, t.enrollments, t.students).outcomes,
    "moved term": lambda t, lines: maintenance.move_term(t, 202605, 202606).tables.enrollments,
}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [*RELATIONAL, *SAVED])
def test_no_pair_joins_or_python(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    text = plan_text(SAVED[name](load_tables(spark, root), read_feed(spark, root, "grade_feed")) if name in SAVED
                     else getattr(jobs, name)(spark, root))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    for node in PYTHON_NODES:
        assert node not in text


def test_offering_filter_reaches_both_scans(spark, data_dir):
    text = plan_text(jobs.class_list_for_offering(spark, f"{data_dir}/sf0.001"))
    assert text.count("EqualTo(course_id,WRIT 100)") >= 2
    assert text.count("EqualTo(term_code,202601)") >= 2


def test_enrollment_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.enrollment_report(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<course_id:string,term_code:int>" in text
