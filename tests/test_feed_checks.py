"""Feed screens, catalog load and feed monitoring against brute-force Python."""

import re

import pytest

from seatwise.plans import jobs
from tests import sequential_model as model

SCALES = ["sf0.001", "sf0.01", "odd"]
SID_RE = re.compile(r"^V00[0-9]{6}$")


def parsed(root, feed):
    return [r for r in model.feed_rows(root, feed) if r["seq"] is not None]


def stored(root, name):
    return model.read(root, name)


@pytest.mark.parametrize("scale", SCALES)
def test_check_student_id(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = {}
    sources = [("students", list(stored(root, "students").drop_duplicates().student_id))]
    sources.append(("add_drop_feed", [r["fields"][1] for r in parsed(root, "add_drop_feed")]))
    sources.append(("grade_feed", [r["fields"][2] for r in parsed(root, "grade_feed")]))
    for source, ids in sources:
        for sid in ids:
            cut = model.cut(sid, 9)
            if not SID_RE.match(cut):
                reason = "TOO_LONG" if len(cut) > 9 else "BAD_STUDENT_ID"
                key = (source, sid, reason)
                expected[key] = expected.get(key, 0) + 1
    got = {(r.source, r.student_id, r.reason): r.n_rows for r in jobs.check_student_id(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_feed_cutoff_and_file_stats(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected_cut, expected_stats = set(), {}
    for feed, label in (("course_feed", "course"), ("add_drop_feed", "add_drop"), ("grade_feed", "grade")):
        raw = model.read(root, feed)
        copies = raw.groupby(["file_name", "line_no"]).size()
        rows = model.feed_rows(root, feed)
        for r in rows:
            if r["cut_off"]:
                expected_cut.add((label, r["file_name"], r["line_no"], r["line"], r["line_no"] == r["short_line_no"]))
        by_file = {}
        for r in rows:
            by_file.setdefault(r["file_name"], []).append(r)
        for f, rs in by_file.items():
            short = rs[0]["short_line_no"]
            expected_stats[(label, f)] = (
                len(rs), sum(r["empty"] for r in rs), int(copies[f].sum() - len(copies[f])),
                short, sum(r["cut_off"] for r in rs), sum((not r["empty"]) and not r["cut_off"] for r in rs))
    got_cut = {(r.feed, r.file_name, r.line_no, r.line, r.is_short) for r in jobs.feed_cutoff_lines(spark, root).collect()}
    assert got_cut == expected_cut
    got_stats = {(r.feed, r.file_name): (r.lines, r.empty_lines, r.copies, r.short_line_no, r.ignored_lines, r.used_lines)
                 for r in jobs.feed_file_stats(spark, root).collect()}
    assert got_stats == expected_stats


@pytest.mark.parametrize("scale", SCALES)
def test_screens_against_stored_enrollments(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    enroll = {(r.course_id, int(r.term_code), r.student_id): (None if r.grade != r.grade else int(r.grade))
              for r in stored(root, "enrollments").itertuples()}
    already, graded = set(), set()
    for r in parsed(root, "add_drop_feed"):
        f = r["fields"]
        term = model.to_int(f[4]) if len(f) > 4 else None
        if term is None:
            continue
        key = (f[3], term, f[1])
        if f[0] == "ADD" and key in enroll:
            already.add((r["file_name"], r["line_no"], enroll[key]))
        if f[0] != "ADD" and key in enroll and enroll[key] is not None:
            graded.add((r["file_name"], r["line_no"], enroll[key]))
    assert {(r.file_name, r.line_no, r.stored_grade) for r in jobs.check_already_enrolled(spark, root).collect()} == already
    assert {(r.file_name, r.line_no, r.grade) for r in jobs.check_graded_drop(spark, root).collect()} == graded


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_screens(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    lines = parsed(root, "course_feed")
    offerings = stored(root, "course_offerings")
    prereqs = stored(root, "prerequisites")
    offered = set(offerings.course_id)
    stored_keys = set(zip(offerings.course_id, offerings.term_code))
    bad_offering, self_prereq, not_offered, dup = [], [], [], set()
    for r in offerings.itertuples():
        cap = None if r.capacity != r.capacity else r.capacity
        if r.name == "" or r.instructor == "" or (cap is not None and cap < 1):
            bad_offering.append(("stored", None, None, r.course_id, int(r.term_code)))
    for r in prereqs.itertuples():
        if r.prereq == r.course_id:
            self_prereq.append(("stored", None, None, r.course_id, int(r.term_code)))
        if r.prereq not in offered:
            not_offered.append(("stored", None, None, r.prereq, r.course_id, int(r.term_code)))
    first = {}
    for r in sorted(lines, key=lambda r: r["seq"]):
        f = r["fields"]
        get = lambda i: f[i] if len(f) > i else None
        term, cap = model.to_int(get(2)), model.to_int(get(4))
        if get(1) == "" or get(3) == "" or (cap is not None and cap < 1):
            bad_offering.append(("course_feed", r["file_name"], r["line_no"], f[0], term))
        for p in f[5:]:
            if p == f[0]:
                self_prereq.append(("course_feed", r["file_name"], r["line_no"], f[0], term))
            if p == "" or p not in offered:
                not_offered.append(("course_feed", r["file_name"], r["line_no"], p, f[0], term))
        if term is not None:
            key = (f[0], term)
            if key in stored_keys:
                dup.add((r["file_name"], r["line_no"], "stored"))
            elif key in first:
                dup.add((r["file_name"], r["line_no"], "feed"))
            else:
                first[key] = r["seq"]
    got = sorted(map(str, (tuple(r)[:5] for r in jobs.check_offering(spark, root).collect())))
    assert got == sorted(map(str, bad_offering))
    got = sorted(map(str, (tuple(r)[:5] for r in jobs.check_self_prereq(spark, root).collect())))
    assert got == sorted(map(str, self_prereq))
    got = sorted(map(str, (tuple(r)[:6] for r in jobs.check_prereq_offered(spark, root).collect())))
    assert got == sorted(map(str, not_offered))
    got = {(r.file_name, r.line_no, r.first_seen) for r in jobs.check_primary_key(spark, root).collect()}
    assert got == dup


@pytest.mark.parametrize("scale", SCALES)
def test_load_catalog_feed(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    offerings = stored(root, "course_offerings").drop_duplicates()
    keys = {(r.course_id, int(r.term_code)) for r in offerings.itertuples()}
    edges = {(r.prereq, r.course_id, int(r.term_code)) for r in stored(root, "prerequisites").itertuples()}
    rows = model.feed_rows(root, "course_feed")
    outcomes, accepted = {}, []
    for r in rows:
        if r["empty"]:
            continue
        k = (r["file_name"], r["line_no"])
        if r["cut_off"]:
            outcomes[(*k, 0)] = "SHORT_LINE" if r["n_fields"] < 5 else "AFTER_SHORT_LINE"
    live = sorted((r for r in rows if r["seq"] is not None), key=lambda r: r["seq"])
    for r in live:
        f = r["fields"]
        k = (r["file_name"], r["line_no"])
        term = model.to_int(f[2])
        cap = model.to_int(f[4]) if len(f) > 4 else None
        if len(f) < 5:
            reason = "SHORT_LINE"
        elif term is None or cap is None:
            reason = "BAD_VALUE"
        elif len(model.cut(f[0], 10)) > 10 or len(model.cut(f[1], 128)) > 128 or len(model.cut(f[3], 255)) > 255:
            reason = "TOO_LONG"
        elif f[1] == "" or f[3] == "" or cap < 1:
            reason = "BAD_OFFERING"
        elif (model.cut(f[0], 10), term) in keys:
            reason = "DUPLICATE_KEY"
        else:
            reason = None
            keys.add((model.cut(f[0], 10), term))
            accepted.append(r)
        outcomes[(*k, 0)] = reason
    offered = {c for c, _ in keys}
    for r in live:
        f = r["fields"]
        k = (r["file_name"], r["line_no"])
        loaded = outcomes[(*k, 0)] is None
        term = model.to_int(f[2])
        for i, p in enumerate(f[5:], 1):
            cp = model.cut(p, 10)
            if not loaded:
                reason = "NOT_LOADED"
            elif len(cp) > 10:
                reason = "TOO_LONG"
            elif cp == model.cut(f[0], 10):
                reason = "SELF_PREREQ"
            elif p == "" or cp not in offered:
                reason = "PREREQ_NOT_OFFERED"
            elif (cp, model.cut(f[0], 10), term) in edges:
                reason = "DUPLICATE_KEY"
            else:
                reason = None
                edges.add((cp, model.cut(f[0], 10), term))
            outcomes[(*k, i)] = reason
    got = {(r.file_name, r.line_no, r.item): r.reason for r in jobs.catalog_feed_outcomes(spark, root).collect()}
    assert got == outcomes
    got_rows = {(r.course_id, r.term_code) for r in jobs.load_catalog_feed(spark, root).collect()}
    assert got_rows == keys


@pytest.mark.parametrize("scale", SCALES)
def test_prereq_diagnostics(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    enroll = model.read(root, "enrollments")
    history = {}
    for r in enroll.itertuples():
        history.setdefault((r.student_id, r.course_id), []).append(
            (int(r.term_code), None if r.grade != r.grade else int(r.grade)))
    edges = {}
    for r in model.read(root, "prerequisites").drop_duplicates().itertuples():
        edges.setdefault((r.course_id, int(r.term_code)), []).append(r.prereq)
    expected = {}
    for r in parsed(root, "add_drop_feed"):
        f = r["fields"]
        term = model.to_int(f[4]) if len(f) > 4 else None
        if f[0] != "ADD" or term is None:
            continue
        for no, p in enumerate(sorted(edges.get((f[3], term), [])), 1):
            attempts = history.get((f[1], p), [])
            if any(t < term and (g is None or g >= 50) for t, g in attempts):
                status = "SATISFIED"
            elif any(g is not None and g < 50 for t, g in attempts):
                status = "FAILED"
            elif any(t >= term for t, g in attempts):
                status = "CONCURRENT"
            else:
                status = "NOT_TAKEN"
            expected[(r["file_name"], r["line_no"], p)] = (no, len(attempts), status)
    got = {(r.file_name, r.line_no, r.prereq): (r.prereq_no, r.attempts, r.status)
           for r in jobs.prereq_diagnostics(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_name_conflicts(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    stored_names = {r.student_id: r.name for r in stored(root, "students").itertuples()}
    feed = {}
    for r in sorted(parsed(root, "add_drop_feed"), key=lambda r: r["seq"]):
        feed.setdefault(r["fields"][1], []).append(r["fields"][2])
    expected = {}
    for sid, names in feed.items():
        stored_name = stored_names.get(sid)
        all_names = set(names) | ({stored_name} if stored_name is not None else set())
        if len(all_names) >= 2:
            ref = stored_name if stored_name is not None else names[0]
            expected[sid] = (stored_name, sorted(all_names), sum(n != ref for n in names))
    got = {r.student_id: (r.stored_name, list(r.names), r.n_lines) for r in jobs.name_conflicts(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_grade_range_and_lengths(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = set()
    for r in stored(root, "enrollments").itertuples():
        if r.grade == r.grade and not (0 <= r.grade <= 100):
            expected.add(("stored", None, None, r.course_id, int(r.term_code), r.student_id, int(r.grade)))
    for r in parsed(root, "grade_feed"):
        f = r["fields"]
        g, ok, is_num = model.grade_of(f[3])
        if is_num and not ok:
            expected.add(("grade_feed", r["file_name"], r["line_no"], f[0], model.to_int(f[1]), f[2], g))
    got = {tuple(r)[:7] for r in jobs.check_grade_range(spark, root).collect()}
    assert got == expected

    limits = {("students", "student_id"): 9, ("students", "name"): 255, ("courses", "course_id"): 10,
              ("course_offerings", "course_id"): 10, ("course_offerings", "name"): 128,
              ("course_offerings", "instructor"): 255, ("prerequisites", "prereq"): 10,
              ("prerequisites", "course_id"): 10, ("enrollments", "course_id"): 10,
              ("enrollments", "student_id"): 9}
    counts = {}
    for (table, column), n in limits.items():
        for v in stored(root, table)[column]:
            if v is not None and len(model.cut(v, n)) > n:
                counts[(table, column, v)] = counts.get((table, column, v), 0) + 1
    for r in parsed(root, "course_feed"):
        f = r["fields"]
        values = [("course_id", f[0], 10), ("name", f[1], 128), ("instructor", f[3], 255)]
        values += [("prereq", p, 10) for p in f[5:]]
        for column, v, n in values:
            if len(model.cut(v, n)) > n:
                counts[("course_feed", column, v)] = counts.get(("course_feed", column, v), 0) + 1
    got = {(r.table_name, r.column_name, r.value): r.n_rows for r in jobs.check_max_length(spark, root).collect()}
    assert got == counts
