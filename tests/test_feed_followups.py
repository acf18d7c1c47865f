"""Suggested student ids and the history of grades against plain versions."""

import re

import pytest

from seatwise.operators.id_suggestions import suggest_student_ids
from seatwise.plans import jobs
from tests import sequential_model as model

VALID = re.compile(r"V00[0-9]{6}")


def one_edit(a, b):
    """Whether one character replaced, inserted or left out turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain(name):
    return "".join(name.split()).upper()


def suggestions(rows, students):
    found = {}
    for key, student, name in rows:
        sent = model.cut(student, 9)
        if not VALID.fullmatch(sent):
            near = {i for i, known in students if plain(known) == plain(name) and one_edit(i, sent)}
            found[key] = (student, name, len(near), min(near) if len(near) == 1 else None)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_suggested_ids_equal_a_search_of_all_pairs(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    _, _, students = model.add_drop(root)
    rows = [((r["file_name"], r["line_no"]), *r["fields"][1:3]) for r in model.feed_rows(root, "add_drop_feed") if r["seq"]]
    expected = suggestions(rows, students.items())
    found = {(r.file_name, r.line_no): tuple(r)[2:] for r in jobs.suggest_student_ids(spark, root).collect()}
    assert found == expected
    assert any(row[3] for row in expected.values())


def test_suggested_ids_of_unusual_names_and_ids(spark):
    # Made-up students and requests.
    students = [("V00000001", "Zoë  Weiß"), ("V00000011", "Zoë Weiß"), ("V00000002", ""), ("V00000003", "李　雷")]
    sent = [("V0000001", "ZOË WEISS"), ("V000000001", "zoë weiß"), ("V00000O02", " "), ("v00000003", "李雷"), ("", ""), ("X" * 500, "x"),
            ("V00000012 ", "Zoe Weiß"), ("V0000002  ", "\t"), ("V00000001   ", "Zoë Weiß"), ("V000000021", "")]
    requests = spark.createDataFrame([("f", i, *row) for i, row in enumerate(sent)], "file_name string, line_no long, student_id string, student_name string")
    found = {r.line_no: tuple(r)[2:] for r in suggest_student_ids(requests, spark.createDataFrame(students, "student_id string, name string")).collect()}
    assert found == suggestions([(i, *row) for i, row in enumerate(sent)], students)
    assert found[0][2:] == (2, None) and found[3][2:] == (1, "V00000003")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_grade_history(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    after, outcomes = model.grades(root)
    expected = {(r.course_id, int(r.term_code), r.student_id): [(None if r.grade != r.grade else int(r.grade), None, None, None)]
                for r in model.read(root, "enrollments").itertuples()}
    for r in sorted((r for r in model.feed_rows(root, "grade_feed") if r["seq"]), key=lambda r: r["seq"]):
        if outcomes[r["file_name"], r["line_no"]][1] == "applied":
            steps = expected[r["fields"][0], model.to_int(r["fields"][1]), r["fields"][2]]
            grade = model.grade_of(r["fields"][3])[0]
            if grade != steps[-1][0]:
                steps.append((grade, r["file_name"], r["line_no"], r["received_at"].to_pydatetime().replace(tzinfo=None)))
    found = {}
    for r in sorted(jobs.grade_change_audit(spark, root).collect(), key=lambda r: r.step):
        steps = found.setdefault((r.course_id, r.term_code, r.student_id), [])
        assert r.step == len(steps)
        steps.append((r.grade, r.file_name, r.line_no, r.received_at))
    assert found == expected
    assert {key: steps[-1][0] for key, steps in found.items()} == after
