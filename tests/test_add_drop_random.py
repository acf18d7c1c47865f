"""Randomly generated small registrars (made up for the test): the ordered
add/drop load must equal the line-by-line model, whatever the number of
shuffle partitions."""

import datetime as dt
import random

import pandas as pd
import pytest

from seatwise.plans import jobs
from tests import sequential_model as model

TERMS = [202509, 202601, 202605]
COURSES = ["C1", "C2", "C3", "C4"]


def _make(root, seed):
    rng = random.Random(seed)
    students = [f"V00{n:06d}" for n in range(1, 9)]
    offerings, prereqs = [], []
    for term in TERMS:
        for course in COURSES:
            if rng.random() < 0.85:
                offerings.append((course, term, f"T {course}", "I", rng.choice([1, 2, 3, None])))
                for p in COURSES:
                    if p != course and rng.random() < 0.25:
                        prereqs.append((p, course, term))
    enrollments = []
    for s in students[:4]:
        course = rng.choice(COURSES)
        enrollments.append((course, 202509, s, rng.choice([None, 40, 50, 90])))
    files, seq_day = [], 0
    for f in range(3):
        lines = []
        for _ in range(rng.randint(15, 30)):
            op = rng.choice(["ADD", "ADD", "ADD", "DROP", "add"])
            s = rng.choice(students + ["V0000001", "V00000099 "])
            lines.append(f"{op},{s},Name {s.strip()},{rng.choice(COURSES)},{rng.choice(TERMS)}")
        if rng.random() < 0.3:
            lines.insert(rng.randint(0, len(lines)), "ADD,V00000001")
        files.append((f"reqs-{f}.csv", lines))
    off = pd.DataFrame(offerings, columns=["course_id", "term_code", "name", "instructor", "capacity"])
    off["term_code"] = off["term_code"].astype("int32")
    off["capacity"] = off["capacity"].astype("Int32")
    off.to_parquet(f"{root}/course_offerings.parquet", index=False)
    pre = pd.DataFrame(prereqs, columns=["prereq", "course_id", "term_code"])
    pre["term_code"] = pre["term_code"].astype("int32")
    pre.to_parquet(f"{root}/prerequisites.parquet", index=False)
    enr = pd.DataFrame(enrollments, columns=["course_id", "term_code", "student_id", "grade"]) \
        .drop_duplicates(["course_id", "term_code", "student_id"])
    enr["term_code"] = enr["term_code"].astype("int32")
    enr["grade"] = enr["grade"].astype("Int32")
    enr.to_parquet(f"{root}/enrollments.parquet", index=False)
    pd.DataFrame({"student_id": students[:3], "name": ["A", "B", "C"]}).to_parquet(
        f"{root}/students.parquet", index=False)
    pd.DataFrame({"course_id": COURSES}).to_parquet(f"{root}/courses.parquet", index=False)
    rows = []
    for i, (name, lines) in enumerate(files):
        landed = dt.datetime(2026, 1, 1, i, tzinfo=dt.timezone.utc)
        rows += [(name, n, line, landed) for n, line in enumerate(lines, 1)]
    feed = pd.DataFrame(rows, columns=["file_name", "line_no", "line", "received_at"])
    feed["line_no"] = feed["line_no"].astype("int64")
    feed["received_at"] = pd.to_datetime(feed["received_at"], utc=True).astype("datetime64[us, UTC]")
    feed.to_parquet(f"{root}/add_drop_feed.parquet", index=False)


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 3), (3, 8), (4, 17), (5, 5)])
def test_random_feed_matches_model(spark, scratch_dir, seed, partitions):
    _make(scratch_dir, seed)
    rows, outcomes, students = model.add_drop(scratch_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got_rows = {(r.course_id, r.term_code, r.student_id): r.grade
                    for r in jobs.apply_add_drop_feed(spark, scratch_dir).collect()}
        got_outcomes = {(r.file_name, r.line_no): (r.seq, r.status, r.reason)
                        for r in jobs.add_drop_outcomes(spark, scratch_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got_rows == rows
    assert got_outcomes == outcomes
