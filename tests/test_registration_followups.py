"""Catalog corrections, enrollment periods, waiting lists and withdrawals against line-by-line versions."""

import shutil

import pytest

from seatwise.operators.corrections import catalog_differences, correct_offerings
from seatwise.operators.registration_followups import withdraw_after_grades
from seatwise.plans import cycle, jobs
from seatwise.schemas import FEED_LINES, TABLES
from seatwise.sources.versions import latest
from tests import sequential_model as model

SCALES = ["sf0.001", "sf0.01", "odd"]


def known(value):
    return None if value is None or value != value else value


def stored_offerings(root):
    return {(r.course_id, int(r.term_code)): (known(r.name), known(r.instructor), None if known(r.capacity) is None else int(r.capacity))
            for r in model.read(root, "course_offerings").itertuples(name="Row")}


def sent_lines(root):
    """Lines of both feeds for stored offerings in order of arrival: place, key, texts, capacity text."""
    found, stored = [], stored_offerings(root)
    for number, feed in enumerate(("course_feed", "course_feed_resent")):
        for r in model.feed_rows(root, feed):
            if r["seq"]:
                f = r["fields"]
                key = (model.cut(f[0], 10), model.to_int(f[2]))
                if key in stored:
                    found.append(((r["received_at"], number, r["file_name"], r["line_no"]), feed, key, model.cut(f[1], 128),
                                  model.cut(f[3], 255), f[4] if len(f) > 4 else None))
    return sorted(found)


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_lines_sent_again(spark, data_dir, scratch_dir, scale):
    root = f"{data_dir}/{scale}"
    stored, differences = stored_offerings(root), {}
    after, refused = dict(stored), set()
    for place, feed, key, name, instructor, capacity in sent_lines(root):
        number, (old_name, old_instructor, old_capacity) = model.to_int(capacity), stored[key]
        differs = old_capacity is not None if not capacity else number is None or number != old_capacity
        differences[feed, *place[2:]] = (*key, name != (old_name or ""), instructor != (old_instructor or ""), differs)
        if number is None or number < 1 or not 0 < len(name) <= 128 or not 0 < len(instructor) <= 255:
            refused.add((feed, *place[2:]))
        else:
            after[key] = (name, instructor, number)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.course_feed_diff(spark, root).collect()} == differences
    corrected = jobs.apply_catalog_corrections(spark, root, scratch_dir)
    assert {(r.course_id, r.term_code): (r.name, r.instructor, r.capacity) for r in corrected.collect()} == after
    assert corrected.count() == len(after)
    assert {tuple(r)[:3] for r in latest(spark, scratch_dir).log("refused_corrections").collect()} == refused
    assert after != stored and refused


def test_missing_values_and_ties_among_lines_sent_again(spark):
    # Made-up offerings and lines; all land at the same unknown time.
    offerings = spark.createDataFrame([("A 1", 1, None, "", None), ("B 1", 1, "t", "i", 5)], TABLES["course_offerings"])
    first = spark.createDataFrame([("f", 1, "A 1,,1,", None), ("f", 2, "B 1,new,1,j,7", None), ("f", 3, "B 1,,1,j,7", None)], FEED_LINES)
    later = spark.createDataFrame([("a", 1, "B 1,newer,1,k, 8 ", None), ("a", 2, "B 1,x,1,k,7.5", None)], FEED_LINES)
    sent = {"one": first, "two": later}
    found = {tuple(r)[:3]: tuple(r)[5:] for r in catalog_differences(offerings, sent).collect()}
    assert found == {("one", "f", 1): (False, False, False), ("one", "f", 2): (True, True, True), ("one", "f", 3): (True, True, True),
                     ("two", "a", 1): (True, True, True), ("two", "a", 2): (True, True, True)}
    run = correct_offerings(offerings, sent)
    assert {tuple(r) for r in run.course_offerings.collect()} == {("A 1", 1, None, "", None), ("B 1", 1, "newer", "k", 8)}
    assert {(r.file_name, r.line_no, r.reason) for r in run.refused.collect()} == {
        ("f", 1, "SHORT_LINE"), ("f", 3, "BAD_OFFERING"), ("a", 2, "BAD_VALUE")}


@pytest.fixture(scope="module", params=SCALES)
def settled(request, spark, data_dir, tmp_path_factory):
    """A folder of tables, and what the line-by-line model makes of it once the catalog feed is loaded."""
    root, loaded = f"{data_dir}/{request.param}", str(tmp_path_factory.mktemp("loaded"))
    jobs.load_catalog_feed(spark, root, f"{loaded}/store")
    catalog = latest(spark, f"{loaded}/store")
    for name in ("course_offerings", "prerequisites"):
        catalog.table(name).toPandas().to_parquet(f"{loaded}/{name}.parquet")
    for name in ("students", "enrollments", "add_drop_feed", "grade_feed"):
        shutil.copy(f"{root}/{name}.parquet", f"{loaded}/{name}.parquet")
    before, outcomes, _ = model.add_drop(loaded)
    after, _ = model.grades(loaded, before)
    edges = {}
    for r in model.read(loaded, "prerequisites").itertuples():
        edges.setdefault((r.course_id, int(r.term_code)), set()).add(r.prereq)
    requests = []
    rows = {r["seq"]: r for r in model.feed_rows(loaded, "add_drop_feed") if r["seq"]}
    for seq, status, reason in sorted(o for o in outcomes.values() if o[0]):
        op, student, _, course, *term = rows[seq]["fields"]
        if op == "ADD":
            course, student = model.cut(course, 10), model.cut(student, 9)
        requests.append(((course, model.to_int(term[0]) if term else None, student), op == "ADD", status, reason,
                         rows[seq]["received_at"].to_pydatetime().replace(tzinfo=None)))
    # The jobs share one run of the loads.
    run = cycle.settle_cycle(spark, root)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cycle, "settle_cycle", lambda *_: run)
        yield root, loaded, before, after, edges, requests


def meets(history, course, term):
    return any(c == course and t < term and (g is None or g >= 50) for (c, t), g in history.items())


def by_student(rows):
    found = {}
    for (course, term, student), grade in rows.items():
        found.setdefault(student, {})[course, term] = grade
    return found


def test_enrollment_periods(spark, settled):
    root, loaded, before, _, _, requests = settled
    held = {(r.course_id, int(r.term_code), r.student_id): [[None, None]] for r in model.read(loaded, "enrollments").itertuples()}
    for key, is_add, status, _, at in requests:
        if status == "applied" and is_add:
            held.setdefault(key, []).append([at, None])
        elif status == "applied":
            held[key][-1][1] = at
    found = {tuple(r)[:4]: [r.held_from, r.held_to] for r in jobs.enrollment_periods(spark, root).collect()}
    assert found == {(*key, i): period for key, periods in held.items() for i, period in enumerate(periods, 1)}
    assert any(len(periods) > 1 for periods in held.values())
    open_now = [key for key, periods in held.items() if periods[-1][1] is None]
    assert set(open_now) == set(before)


def test_waitlist_offers(spark, settled):
    root, loaded, _, after, edges, requests = settled
    waiting = {}
    for number, (key, is_add, status, reason, at) in enumerate(requests):
        if not is_add or status == "applied":
            waiting.pop(key, None)
        elif reason == "OVER_CAPACITY":
            waiting.setdefault(key, (number, at))
    seats = {key: capacity for key, (_, _, capacity) in stored_offerings(loaded).items()}
    for course, term, _ in after:
        if seats.get((course, term)) is not None:
            seats[course, term] -= 1
    histories, queues, expected = by_student(after), {}, {}
    for (course, term, student), (_, at) in sorted(waiting.items(), key=lambda item: item[1][0]):
        if all(meets(histories.get(student, {}), p, term) for p in edges.get((course, term), ())):
            place = queues[course, term] = queues.get((course, term), 0) + 1
            expected[course, term, student] = (at, place, place <= seats[course, term])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.waitlist_offers(spark, root).collect()} == expected
    assert expected or root.endswith("sf0.001")


def withdraw_one_by_one(before, after, edges):
    """Withdraw any row that lost a prerequisite until none is left."""
    then, now, lost = by_student(before), by_student(after), {}
    changed = True
    while changed:
        changed = False
        for (course, term, student), grade in after.items():
            gone = {p for p in edges.get((course, term), ()) if grade is None
                    and meets(then[student], p, term) and not meets(now[student], p, term)}
            if gone and lost.get((course, term, student)) != sorted(gone):
                lost[course, term, student], changed = sorted(gone), True
                now[student].pop((course, term), None)
    return lost


def test_withdrawals_after_grades(spark, settled, scratch_dir):
    root, _, before, after, edges, _ = settled
    expected = withdraw_one_by_one(before, after, edges)
    found = jobs.recheck_prereqs_after_grades(spark, root, scratch_dir)
    assert {tuple(r)[:3]: r.lost_prereqs for r in found.collect()} == expected
    assert expected or root.endswith("sf0.001")
    left = {(r.course_id, r.term_code, r.student_id): r.grade for r in latest(spark, scratch_dir).table("enrollments").collect()}
    assert left == {key: grade for key, grade in after.items() if key not in expected}


def test_a_withdrawal_causes_others(spark):
    # Made-up courses: each needs the one before; D also needs A, which was passed on a second attempt by one student.
    edges = [("A", "B", 2), ("B", "C", 3), ("C", "D", 4), ("A", "D", 4), ("X", "B", 2)]
    rows = [("A", 1, "s", None), ("B", 2, "s", None), ("C", 3, "s", None), ("D", 4, "s", None),
            ("A", 0, "t", 60), ("A", 1, "t", None), ("B", 2, "t", None), ("C", 3, "t", 40), ("D", 4, "t", None)]
    graded = [(c, t, s, 30 if (c, t) == ("A", 1) else g) for c, t, s, g in rows]
    run = withdraw_after_grades(spark.createDataFrame(rows, TABLES["enrollments"]), spark.createDataFrame(graded, TABLES["enrollments"]),
                                spark.createDataFrame(edges, TABLES["prerequisites"]))
    assert {tuple(r)[:3]: r.lost_prereqs for r in run.withdrawn.collect()} == {
        ("B", 2, "s"): ["A"], ("C", 3, "s"): ["B"], ("D", 4, "s"): ["A", "C"]}
    assert run.enrollments.count() == 6
