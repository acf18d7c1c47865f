"""Text exports against Python's own %-formatting (pads by characters, never cuts)."""

import pytest

from seatwise.plans import jobs


def s(value):
    return "None" if value is None else str(value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_enrollment_text(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    report = jobs.enrollment_report(spark, root).collect()
    expected = [(i, "%6s %10s %-35s %-25s %s/%s" % (s(r.term_code), s(r.course_id), s(r.course_name),
                                                    s(r.instructor), s(r.total_enrollment), s(r.capacity)))
                for i, r in enumerate(report, 1)]
    got = [(r.line_no, r.line) for r in jobs.enrollment_text(spark, root).orderBy("line_no").collect()]
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_class_list_text(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = []
    groups = {}
    for r in jobs.class_list(spark, root).collect():
        groups.setdefault((r.course_id, r.term_code), []).append(r)
    for (course, term), rows in groups.items():
        first = rows[0]
        lines = ["Class list for %s (%s)" % (s(course), s(first.course_name)), "  Term %s" % s(term),
                 "  Instructor: %s" % s(first.instructor)]
        for r in rows:
            if r.grade is not None:
                lines.append("%10s %-25s   GRADE: %s" % (s(r.student_id), s(r.name), s(r.grade)))
            else:
                lines.append("%10s %-25s" % (s(r.student_id), s(r.name)))
        lines.append("%s/%s students enrolled" % (len(rows), s(first.capacity)))
        expected += [(course, term, i, line) for i, line in enumerate(lines, 1)]
    got = [tuple(r) for r in jobs.class_list_text(spark, root).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_transcript_text(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = []
    groups = {}
    for r in jobs.transcript(spark, root).collect():
        groups.setdefault(r.student_id, []).append(r)
    for sid, rows in groups.items():
        lines = ["Transcript for %s (%s)" % (s(sid), s(rows[0].name))]
        for r in rows:
            if r.grade is not None:
                lines.append("%6s %10s %-35s   GRADE: %s" % (s(r.term_code), s(r.course_id), s(r.course_name), s(r.grade)))
            else:
                lines.append("%6s %10s %-35s   (NO GRADE ASSIGNED)" % (s(r.term_code), s(r.course_id), s(r.course_name)))
        expected += [(sid, i, line) for i, line in enumerate(lines, 1)]
    got = [tuple(r) for r in jobs.transcript_text(spark, root).collect()]
    assert sorted(got) == sorted(expected)
