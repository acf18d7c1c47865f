"""The add/drop, grade and parse jobs against the line-by-line model."""

import pytest

from seatwise.plans import jobs
from tests import sequential_model as model

SCALES = ["sf0.001", "sf0.01", "odd"]


def _enrollments(df):
    return {(r.course_id, r.term_code, r.student_id): r.grade for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_apply_add_drop_matches_model(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected_rows, expected_outcomes, expected_students = model.add_drop(root)
    got = _enrollments(jobs.apply_add_drop_feed(spark, root))
    assert got == expected_rows
    outcomes = {(r.file_name, r.line_no): (r.seq, r.status, r.reason)
                for r in jobs.add_drop_outcomes(spark, root).collect()}
    assert outcomes == expected_outcomes
    students = {r.student_id: r.name for r in jobs.register_students_from_feed(spark, root).collect()}
    assert students == expected_students


@pytest.mark.parametrize("scale", SCALES)
def test_apply_grade_feed_matches_model(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected_rows, expected_outcomes = model.grades(root)
    assert _enrollments(jobs.apply_grade_feed(spark, root)) == expected_rows
    got = {(r.file_name, r.line_no): (r.seq, r.status, r.reason)
           for r in jobs.grade_feed_outcomes(spark, root).collect()}
    assert got == expected_outcomes


@pytest.mark.parametrize("scale", SCALES)
def test_parse_feeds_match_csv_module(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    for feed, job in (("course_feed", jobs.parse_course_feed), ("add_drop_feed", jobs.parse_add_drop_feed),
                      ("grade_feed", jobs.parse_grade_feed)):
        rows = [r for r in model.feed_rows(root, feed) if r["seq"] is not None]
        expected = {(r["file_name"], r["line_no"]): (r["seq"], r["fields"][0]) for r in rows}
        got = {(r.file_name, r.line_no): (r.seq, r[3]) for r in job(spark, root).collect()}
        assert got == expected, feed
