"""Running totals, and freed seats replayed one request at a time."""

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from seatwise.functions.running import with_running
from seatwise.plans import jobs
from tests import sequential_model as model


def test_running_totals_of_groups_cut_into_blocks(spark):
    draw = random.Random(3)
    rows = [("hot" if draw.random() < 0.8 else f"g{i % 4}", i, draw.randint(-5, 5)) for i in range(400)]
    table = spark.createDataFrame(rows, "g string, seq long, x int").repartition(5)
    found = with_running(table, ["g"], "seq", {"total": F.col("x")}, {"least": F.col("x")}, block=7).collect()
    state, expected = {}, set()
    for group, seq, x in rows:
        total, least = state.get(group, (0, x))
        state[group] = total + x, min(least, x)
        expected.add((group, seq, x, *state[group]))
    assert {tuple(r) for r in found} == expected


def replay(root):
    """Freed seats and their takers, from the outcomes of the line-by-line load."""
    _, outcomes, _ = model.add_drop(root)
    rows = {r["seq"]: r for r in model.feed_rows(root, "add_drop_feed") if r["seq"]}
    capacity = {(r.course_id, int(r.term_code)): r.capacity for r in model.read(root, "course_offerings").itertuples()}
    seated, refused, waiting, found = {}, {}, {}, {}
    for r in model.read(root, "enrollments").itertuples():
        seated[r.course_id, int(r.term_code)] = seated.get((r.course_id, int(r.term_code)), 0) + 1
    for seq, status, reason in sorted(o for o in outcomes.values() if o[0]):
        op, student, _, course, *term = rows[seq]["fields"]
        if reason == "OVER_CAPACITY":
            refused.setdefault((model.cut(course, 10), model.to_int(term[0])), {}).setdefault(model.cut(student, 9), seq)
        if status != "applied":
            continue
        if op == "ADD":
            student, course = model.cut(student, 9), model.cut(course, 10)
        key, at = (course, model.to_int(term[0])), rows[seq]["received_at"].to_pydatetime().replace(tzinfo=None)
        seated[key] = seated.get(key, 0) + (1 if op == "ADD" else -1)
        queue = waiting.setdefault(key, deque())
        if op != "ADD":
            if seated[key] < capacity.get(key, 0):
                found[seq] = (*key, seq, at, student, None, None, None, None)
                queue.append(seq)
        elif queue:
            seat = queue.popleft()
            before = refused.get(key, {}).get(student, seq) < seq
            found[seat] = (*found[seat][:5], seq, at, student, before)
    return sorted(row for row in found.values() if row[:2] in refused)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_seat_release_timeline(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = replay(root)
    found = sorted(tuple(r) for r in jobs.seat_release_timeline(spark, root).collect())
    assert found == expected
    assert expected or scale == "sf0.001"
