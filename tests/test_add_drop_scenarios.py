"""Hand-built request feeds for the ordered add/drop load.

All names, ids and courses here are made up for the test.
"""

import datetime as dt

import pandas as pd
import pytest

from seatwise.plans import jobs


def _write_root(root, offerings, prereqs, enrollments, students, request_files):
    pd.DataFrame({"student_id": [s for s, _ in students], "name": [n for _, n in students]}).to_parquet(
        f"{root}/students.parquet", index=False)
    courses = sorted({c for c, *_ in offerings} | {p for p, *_ in prereqs})
    pd.DataFrame({"course_id": courses}).to_parquet(f"{root}/courses.parquet", index=False)
    off = pd.DataFrame(offerings, columns=["course_id", "term_code", "name", "instructor", "capacity"])
    off["term_code"] = off["term_code"].astype("int32")
    off["capacity"] = off["capacity"].astype("Int32")
    off.to_parquet(f"{root}/course_offerings.parquet", index=False)
    pre = pd.DataFrame(prereqs, columns=["prereq", "course_id", "term_code"])
    pre["term_code"] = pre["term_code"].astype("int32")
    pre.to_parquet(f"{root}/prerequisites.parquet", index=False)
    enr = pd.DataFrame(enrollments, columns=["course_id", "term_code", "student_id", "grade"])
    enr["term_code"] = enr["term_code"].astype("int32")
    enr["grade"] = enr["grade"].astype("Int32")
    enr.to_parquet(f"{root}/enrollments.parquet", index=False)
    rows = []
    for i, (name, lines) in enumerate(request_files):
        landed = dt.datetime(2026, 1, 1 + i, tzinfo=dt.timezone.utc)
        rows += [(name, n, line, landed) for n, line in enumerate(lines, 1)]
    feed = pd.DataFrame(rows, columns=["file_name", "line_no", "line", "received_at"])
    feed["line_no"] = feed["line_no"].astype("int64")
    feed["received_at"] = pd.to_datetime(feed["received_at"], utc=True).astype("datetime64[us, UTC]")
    feed.to_parquet(f"{root}/add_drop_feed.parquet", index=False)


@pytest.fixture()
def scenario(scratch_dir):
    offerings = [
        ("CS 110", 202509, "Intro", "Prof A", 10),
        ("CS 115", 202601, "Next", "Prof B", 10),
        ("SEM 1", 202601, "Seminar", "Prof C", 1),     # one seat
        ("OPEN 1", 202601, "Open", "Prof D", None),    # no seat limit
        ("CS 225", 202605, "Later", "Prof E", 5),
    ]
    prereqs = [("CS 110", "CS 115", 202601), ("CS 115", "CS 225", 202605)]
    enrollments = [("CS 110", 202509, "V00000003", 49),   # failed: does not satisfy
                   ("CS 110", 202509, "V00000004", 0),     # graded 0: drop is skipped
                   ("OPEN 1", 202601, "V00000005", None)]
    students = [("V00000003", "Student Three"), ("V00000004", "Student Four"), ("V00000005", "Student Five")]
    files = [
        ("reqs-1.csv", [
            "ADD,V00000001,Student One,CS 115,202601",        # 1 prerequisite not yet taken
            "ADD,V00000001,Student One,CS 110,202509",        # 2 applied
            "ADD,V00000001,Student Uno,CS 115,202601",        # 3 applied now (ungraded counts)
            "ADD,V00000001,Student One,SEM 1,202601",         # 4 applied (takes the seat)
            "ADD,V00000002,Student Two,SEM 1,202601",         # 5 full
            "DROP,V00000001,Student One,SEM 1,202601",        # 6 applied, frees the seat
            "ADD,V00000002,Student Two,SEM 1,202601",         # 7 applied
            "ADD,V00000002,Student Two,SEM 1,202601",         # 8 already enrolled
            "DROP,V00000004,Student Four,CS 110,202509",      # 9 graded: skipped
            "add,V00000005,Student Five,OPEN 1,202601",       # 10 lowercase: a drop, applied
            "ADD,V0000006,Bad Id,OPEN 1,202601",              # 11 id not registered
            "ADD,V00000003,Student Three,CS 115,202601",      # 12 failed prerequisite
            "DROP,V00000009,Nobody Yet,OPEN 1,202601",        # 13 registers the student; not found
            "ADD,V00000001,Student One,CS 225,202605",        # 14 applied (CS 115 held earlier)
            "ADD,V00000001,Student One,NOPE 1,202601",        # 15 no such offering
            "ADD,V00000001,Student One,OPEN 1,2026O1",        # 16 term is not a number
            "ADD,V00000001,Student One,OPEN 1",               # 17 four fields
        ]),
        ("reqs-2.csv", [
            "ADD,V00000001,Student One,OPEN 1,202601",        # applied
            "",                                               # empty: skipped
            "ADD,V00000001",                                  # short line: cut-off starts
            "ADD,V00000002,Student Two,OPEN 1,202601",        # after the short line
        ]),
    ]
    root = scratch_dir
    _write_root(root, offerings, prereqs, enrollments, students, files)
    return root


def test_outcomes(spark, scenario):
    got = {(r.file_name, r.line_no): (r.seq, r.status, r.reason) for r in jobs.add_drop_outcomes(spark, scenario).collect()}
    f1 = "reqs-1.csv"
    expected = {
        (f1, 1): (1, "rejected", "PREREQ_MISSING"), (f1, 2): (2, "applied", None), (f1, 3): (3, "applied", None),
        (f1, 4): (4, "applied", None), (f1, 5): (5, "rejected", "OVER_CAPACITY"), (f1, 6): (6, "applied", None),
        (f1, 7): (7, "applied", None), (f1, 8): (8, "rejected", "ALREADY_ENROLLED"), (f1, 9): (9, "noop", "GRADED"),
        (f1, 10): (10, "applied", None), (f1, 11): (11, "rejected", "NO_STUDENT"),
        (f1, 12): (12, "rejected", "PREREQ_MISSING"), (f1, 13): (13, "noop", "NOT_FOUND"),
        (f1, 14): (14, "applied", None), (f1, 15): (15, "rejected", "NO_OFFERING"),
        (f1, 16): (16, "rejected", "BAD_VALUE"), (f1, 17): (17, "rejected", "SHORT_LINE"),
        ("reqs-2.csv", 1): (18, "applied", None),
        ("reqs-2.csv", 3): (None, "rejected", "SHORT_LINE"),
        ("reqs-2.csv", 4): (None, "rejected", "AFTER_SHORT_LINE"),
    }
    assert got == expected


def test_final_tables(spark, scenario):
    rows = {(r.course_id, r.term_code, r.student_id): r.grade for r in jobs.apply_add_drop_feed(spark, scenario).collect()}
    assert rows == {
        ("CS 110", 202509, "V00000003"): 49, ("CS 110", 202509, "V00000004"): 0,
        ("CS 110", 202509, "V00000001"): None, ("CS 115", 202601, "V00000001"): None,
        ("SEM 1", 202601, "V00000002"): None, ("CS 225", 202605, "V00000001"): None,
        ("OPEN 1", 202601, "V00000001"): None,
    }
    students = {r.student_id: r.name for r in jobs.register_students_from_feed(spark, scenario).collect()}
    assert students["V00000001"] == "Student One"        # the first name seen wins
    assert students["V00000009"] == "Nobody Yet"         # registered by a drop line
    assert "V0000006" not in students


def test_atomic_keeps_tables_when_a_line_is_refused(spark, scenario):
    rows = {(r.course_id, r.term_code, r.student_id) for r in jobs.apply_add_drop_atomic(spark, scenario).collect()}
    assert rows == {("CS 110", 202509, "V00000003"), ("CS 110", 202509, "V00000004"), ("OPEN 1", 202601, "V00000005")}


def test_waitlist(spark, scenario):
    got = [tuple(r) for r in jobs.waitlist_demand(spark, scenario).collect()]
    assert got == [("SEM 1", 202601, 1, 1, 1, 0)]
