"""Exam timetable, first possible terms and course difficulty against plain versions."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from seatwise.operators.difficulty import course_difficulty
from seatwise.operators.schedule import earliest_course_terms
from seatwise.operators.timetable import exam_timetable
from seatwise.plans import jobs
from seatwise.schemas import TABLES
from tests import sequential_model as model


def check_timetable(rows, found, sittings):
    """Every course sits once, clashes are counted right, and no course alone would gain."""
    students = Counter(course for course, _ in rows)
    place = {r.course_id: r.sitting for r in found}
    assert {r.course_id: r.students for r in found} == students and len(found) == len(students)
    taken = {}
    for course, student in set(rows):
        taken.setdefault(student, set()).add(course)
    loads = {course: Counter() for course in students}
    for courses in taken.values():
        for a, b in combinations(courses, 2):
            loads[a][place[b]] += 1
            loads[b][place[a]] += 1
    for r in found:
        assert r.clashes == loads[r.course_id][r.sitting] == min(loads[r.course_id][s] for s in range(1, sittings + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_no_course_gains_from_another_sitting(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = model.read(root, "enrollments").query("term_code == 202605")
    check_timetable(list(zip(rows.course_id, rows.student_id)), jobs.exam_timetable(spark, root).collect(), 10)


def test_dense_timetable_settles(spark):
    # Made-up enrollments in which almost all courses share students.
    random = np.random.default_rng(4)
    rows = sorted({(f"C{c}", f"S{s}") for s in range(300) for c in random.choice(60, 6, p=np.arange(1, 61) / 1830)})
    table = spark.createDataFrame([(c, 1, s, None) for c, s in rows], TABLES["enrollments"])
    check_timetable(rows, exam_timetable(table, 1, 4).collect(), 4)
    assert exam_timetable(table, 2, 4).collect() == []


def walk_terms(offerings, prerequisites):
    """First terms found by walking through the terms once for each entry term."""
    needs = {}
    for prereq, course, term in prerequisites:
        needs.setdefault((course, term), set()).add(prereq)
    found = {}
    for start in {term for _, term in offerings}:
        first, able = {}, {}
        for course, term in sorted(offerings, key=lambda o: o[1]):
            if term >= start:
                first.setdefault(course, term)
                if all(able.get(p, term) < term for p in needs.get((course, term), ())):
                    able.setdefault(course, term)
        found |= {(start, course): (term, able.get(course)) for course, term in first.items()}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_earliest_course_terms(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    offerings = {(r.course_id, int(r.term_code)) for r in model.read(root, "course_offerings").itertuples()}
    edges = {(r.prereq, r.course_id, int(r.term_code)) for r in model.read(root, "prerequisites").itertuples()}
    found = {(r.entry_term, r.course_id): (r.first_offered, r.earliest_term) for r in jobs.earliest_course_terms(spark, root).collect()}
    assert found == walk_terms(offerings, edges)


def test_earliest_terms_with_cycles(spark):
    # A and B require each other from term 2 on, C requires itself, D a course never offered, E a chain.
    offerings = [(c, t) for c in "ABCDE" for t in (1, 2, 3, 5)]
    edges = [("B", "A", t) for t in (1, 2, 3, 5)] + [("A", "B", t) for t in (2, 3, 5)]
    edges += [("C", "C", t) for t in (1, 2, 3, 5)] + [("X", "D", 3), ("A", "E", 3), ("B", "E", 3), ("A", "E", 5)]
    tables = (spark.createDataFrame([(c, t, None, None, None) for c, t in offerings], TABLES["course_offerings"]),
              spark.createDataFrame(edges, TABLES["prerequisites"]))
    found = {(r.entry_term, r.course_id): (r.first_offered, r.earliest_term) for r in earliest_course_terms(*tables).collect()}
    assert found == walk_terms(set(offerings), set(edges))
    assert found[1, "A"] == (1, 2) and found[2, "A"] == (2, None)


def direct_levels(rows):
    """Levels from one dense least-squares problem over all courses and students."""
    courses, students = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    table = np.zeros((len(rows) + len(students), len(courses) + len(students)))
    for i, (course, student, _) in enumerate(rows):
        table[i, courses.index(course)] = table[i, len(courses) + students.index(student)] = 1
    table[len(rows):, len(courses):] = np.eye(len(students))
    target = np.array([r[2] for r in rows] + [0] * len(students), float)
    return dict(zip(courses, np.linalg.lstsq(table, target)[0]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_course_difficulty_equals_a_direct_solution(spark, data_dir, scale):
    rows = model.read(f"{data_dir}/{scale}", "enrollments").dropna(subset=["grade"])
    levels = direct_levels(list(zip(rows.course_id, rows.student_id, rows.grade)))
    found = {r.course_id: r for r in jobs.course_difficulty(spark, f"{data_dir}/{scale}").collect()}
    assert set(found) == set(levels)
    for course, grades in rows.groupby("course_id").grade:
        assert found[course].level == pytest.approx(levels[course], abs=1e-6)
        assert (found[course].graded, found[course].mean_grade) == (len(grades), pytest.approx(grades.mean()))


def test_difficulty_moves_with_all_grades(spark):
    # Made-up grades in two groups of courses that share no student.
    rows = [("A", 1, "s1", 60), ("B", 1, "s1", 80), ("A", 2, "s2", 40), ("A", 1, "s2", 45), ("C", 1, "s3", 90), ("C", 1, "s4", None)]
    levels = [{r.course_id: r.level for r in course_difficulty(spark.createDataFrame(
        [(c, t, s, None if g is None else g + more) for c, t, s, g in rows], TABLES["enrollments"])).collect()} for more in (0, 7)]
    assert all(levels[1][c] == pytest.approx(levels[0][c] + 7) for c in "ABC")
    assert course_difficulty(spark.createDataFrame(rows[-1:], TABLES["enrollments"])).collect() == []
