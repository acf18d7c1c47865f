"""A slow, line-by-line model of the registrar loads, written straight from
the rules, used to check the Spark jobs on small tables.

It reads the Parquet tables with pandas, splits CSV with Python's csv module
and applies every request one at a time.
"""

from __future__ import annotations

import csv
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")
DEC_RE = re.compile(r"^ *[+-]?[0-9]+(\.[0-9]+)? *$")
SID_RE = re.compile(r"^V00[0-9]{6}$")


def read(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def to_int(text):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text.strip())
    return v if -2**31 <= v < 2**31 else None


def cut(value, n):
    if value is not None and len(value) > n:
        return value[:n] + value[n:].rstrip(" ")
    return value


def feed_rows(root, feed):
    """Parsed lines of a feed: dicts with fields, n_fields, seq (None if cut off)."""
    raw = read(root, feed).drop_duplicates(["file_name", "line_no"])
    raw = raw.sort_values(["file_name", "line_no"])
    rows = []
    for file_name, grp in raw.groupby("file_name", sort=False):
        cut_at = None
        for r in grp.itertuples():
            line = r.line
            fields = next(csv.reader([line])) if line != "" else []
            n = len(fields)
            if line != "" and n < 4 and cut_at is None:
                cut_at = r.line_no
            rows.append(dict(file_name=r.file_name, line_no=r.line_no, line=line,
                             received_at=r.received_at, fields=fields, n_fields=n,
                             empty=(line == ""), cut_off=cut_at is not None and r.line_no >= cut_at,
                             short_line_no=None))
        for row in rows:
            if row["file_name"] == file_name:
                row["short_line_no"] = cut_at
    kept = sorted((r for r in rows if not r["empty"] and not r["cut_off"]),
                  key=lambda r: (r["received_at"], r["file_name"], r["line_no"]))
    for i, r in enumerate(kept, 1):
        r["seq"] = i
    for r in rows:
        r.setdefault("seq", None)
    return rows


def grade_of(text):
    if text is None:
        return None, False, False
    if text.lower() == "null":
        return None, True, False
    if not DEC_RE.match(text):
        return None, False, False
    try:
        v = int(Decimal(text.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None, False, True
    if not (-2**31 <= v < 2**31):
        return None, False, True
    return v, 0 <= v <= 100, True


def add_drop(root):
    """(enrollments dict key->grade, outcomes dict (file,line)->(seq, status, reason), students dict)."""
    students = {r.student_id: r.name for r in read(root, "students").drop_duplicates().itertuples()}
    offerings = {(r.course_id, r.term_code): (None if pd.isna(r.capacity) else int(r.capacity))
                 for r in read(root, "course_offerings").drop_duplicates().itertuples()}
    edges = {}
    for r in read(root, "prerequisites").drop_duplicates().itertuples():
        edges.setdefault((r.course_id, r.term_code), set()).add(r.prereq)
    enroll = {}
    for r in read(root, "enrollments").itertuples():
        enroll[(r.course_id, int(r.term_code), r.student_id)] = None if pd.isna(r.grade) else int(r.grade)
    rows = feed_rows(root, "add_drop_feed")
    outcomes = {}
    live = []
    for r in rows:
        if r["empty"]:
            continue
        if r["cut_off"]:
            reason = "SHORT_LINE" if r["n_fields"] < 4 else "AFTER_SHORT_LINE"
            outcomes[(r["file_name"], r["line_no"])] = (None, "rejected", reason)
        else:
            live.append(r)
    live.sort(key=lambda r: r["seq"])
    for r in live:
        f = r["fields"]
        sid = cut(f[1], 9)
        if SID_RE.match(sid) and sid not in students and len(f[2]) <= 255:
            students[sid] = f[2]
    counts = {}
    by_student = {}
    for (c, t, s), g in enroll.items():
        counts[(c, t)] = counts.get((c, t), 0) + 1
        by_student.setdefault(s, {})[(c, t)] = g
    for r in live:
        f = r["fields"]
        key_out = (r["file_name"], r["line_no"])
        op, sid, cid = f[0], f[1], f[3]
        term = to_int(f[4]) if len(f) > 4 else None
        is_add = op == "ADD"
        if r["n_fields"] == 4:
            outcomes[key_out] = (r["seq"], "rejected", "SHORT_LINE"); continue
        if term is None:
            outcomes[key_out] = (r["seq"], "rejected", "BAD_VALUE"); continue
        if is_add:
            s, c = cut(sid, 9), cut(cid, 10)
            if len(s) > 9 or len(c) > 10:
                outcomes[key_out] = (r["seq"], "rejected", "TOO_LONG"); continue
            key = (c, term, s)
            if key in enroll:
                outcomes[key_out] = (r["seq"], "rejected", "ALREADY_ENROLLED"); continue
            ok = True
            for p in edges.get((c, term), ()):
                if not any(kc == p and kt < term and (g is None or g >= 50)
                           for (kc, kt), g in by_student.get(s, {}).items()):
                    ok = False
                    break
            if not ok:
                outcomes[key_out] = (r["seq"], "rejected", "PREREQ_MISSING"); continue
            if (c, term) not in offerings:
                outcomes[key_out] = (r["seq"], "rejected", "NO_OFFERING"); continue
            if s not in students:
                outcomes[key_out] = (r["seq"], "rejected", "NO_STUDENT"); continue
            cap = offerings[(c, term)]
            if cap is not None and counts.get((c, term), 0) + 1 > cap:
                outcomes[key_out] = (r["seq"], "rejected", "OVER_CAPACITY"); continue
            enroll[key] = None
            by_student.setdefault(s, {})[(c, term)] = None
            counts[(c, term)] = counts.get((c, term), 0) + 1
            outcomes[key_out] = (r["seq"], "applied", None)
        else:
            key = (cid, term, sid)
            if key not in enroll:
                outcomes[key_out] = (r["seq"], "noop", "NOT_FOUND")
            elif enroll[key] is not None:
                outcomes[key_out] = (r["seq"], "noop", "GRADED")
            else:
                del enroll[key]
                del by_student[sid][(cid, term)]
                counts[(cid, term)] -= 1
                outcomes[key_out] = (r["seq"], "applied", None)
    return enroll, outcomes, students


def grades(root, enroll=None):
    if enroll is None:
        enroll = {(r.course_id, int(r.term_code), r.student_id): (None if pd.isna(r.grade) else int(r.grade))
                  for r in read(root, "enrollments").itertuples()}
    else:
        enroll = dict(enroll)
    rows = feed_rows(root, "grade_feed")
    outcomes = {}
    for r in sorted((r for r in rows if not r["empty"]), key=lambda r: (r["seq"] is None, r["seq"] or 0)):
        k = (r["file_name"], r["line_no"])
        if r["cut_off"]:
            outcomes[k] = (None, "rejected", "SHORT_LINE" if r["n_fields"] < 4 else "AFTER_SHORT_LINE")
            continue
        f = r["fields"]
        term = to_int(f[1])
        g, ok, is_num = grade_of(f[3])
        if term is None or not (is_num or f[3].lower() == "null"):
            outcomes[k] = (r["seq"], "rejected", "BAD_VALUE"); continue
        key = (f[0], term, f[2])
        if key not in enroll:
            outcomes[k] = (r["seq"], "noop", "NOT_FOUND"); continue
        if not ok:
            outcomes[k] = (r["seq"], "rejected", "GRADE_RANGE"); continue
        enroll[key] = g
        outcomes[k] = (r["seq"], "applied", None)
    return enroll, outcomes
