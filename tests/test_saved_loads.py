"""What loads, maintenance and text reports save, read back from the store."""

import glob
import os
import shutil

import pytest

from seatwise.operators.maintenance import delete_catalog, move_term
from seatwise.plans import jobs, loads
from seatwise.schemas import TABLES
from seatwise.sources.tables import empty_tables, load_tables
from seatwise.sources.versions import Draft, latest
from tests import sequential_model as model


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def enrollments(df):
    return {(r.course_id, r.term_code, r.student_id): r.grade for r in df.collect()}


def test_a_change_is_seen_whole_or_not_at_all(spark, scratch_dir):
    first = Draft(spark, scratch_dir)
    first.table("courses", spark.createDataFrame([("A 1",)], TABLES["courses"]))
    first.log("log", spark.createDataFrame([("x", 1), ("y", 2)], "part string, n int"), ["part"])
    assert latest(spark, scratch_dir) is None
    first.publish()
    stopped, late = Draft(spark, scratch_dir), Draft(spark, scratch_dir)
    stopped.table("courses", spark.createDataFrame([], TABLES["courses"]))
    assert rows(latest(spark, scratch_dir).table("courses")) == [("A 1",)]
    assert rows(latest(spark, scratch_dir).log("log")) == [("x", 1), ("y", 2)]
    second = Draft(spark, scratch_dir)
    second.table("students", spark.createDataFrame([], TABLES["students"]))
    assert second.publish().number == 2
    newest = latest(spark, scratch_dir)
    assert rows(newest.table("courses")) == [("A 1",)] and newest.table("students").isEmpty() and not newest.logs
    with pytest.raises(FileExistsError):
        late.publish()


def test_each_load_saves_its_tables_and_log(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    after, outcomes, students = model.add_drop(root)
    jobs.apply_add_drop_feed(spark, root, f"{scratch_dir}/requests")
    saved = latest(spark, f"{scratch_dir}/requests")
    assert enrollments(saved.table("enrollments")) == after
    assert {r.student_id: r.name for r in saved.table("students").collect()} == students
    assert {(r.file_name, r.line_no): (r.seq, r.status, r.reason) for r in saved.log("add_drop_outcomes").collect()} == outcomes

    after, outcomes = model.grades(root)
    jobs.apply_grade_feed(spark, root, f"{scratch_dir}/grades")
    saved = latest(spark, f"{scratch_dir}/grades")
    assert enrollments(saved.table("enrollments")) == after and saved.log("grade_feed_outcomes").count() == len(outcomes)

    jobs.load_catalog_feed(spark, root, f"{scratch_dir}/catalog")
    saved, stored = latest(spark, f"{scratch_dir}/catalog"), load_tables(spark, root)
    assert set(saved.tables) == {"courses", "course_offerings", "prerequisites"}
    assert set(rows(stored.course_offerings)) < set(rows(saved.table("course_offerings")))
    brought = {(r["fields"][0],) for r in model.feed_rows(root, "course_feed") if r["seq"] and len(r["fields"][0].rstrip(" ")) <= 10}
    assert rows(saved.table("courses")) == sorted(set(rows(stored.courses)) | brought, key=str)
    assert saved.log("catalog_feed_outcomes").where("status = 'rejected'").count() > 0


def test_atomic_load_with_a_refusal_saves_only_its_log(spark, scratch_dir):
    # Made-up requests: the second file has an unknown offering.
    tables = empty_tables(spark).with_(course_offerings=spark.createDataFrame([("A 1", 202601, "t", "i", 9)], TABLES["course_offerings"]))
    lines = [("f", 1, "ADD,V00000001,Ann,A 1,202601", None), ("g", 1, "ADD,V00000001,Ann,B 1,202601", None)]
    for chosen, names in ((lines, set()), (lines[:1], {"students", "enrollments"})):
        feed = spark.createDataFrame(chosen, "file_name string, line_no long, line string, received_at timestamp")
        saved = loads.save_add_drop_load(tables, feed, f"{scratch_dir}/{len(chosen)}", atomic=True)
        assert set(saved.tables) == names and saved.log("add_drop_outcomes").count() == len(chosen)


def test_initial_load_starts_from_empty_tables(spark, data_dir, scratch_dir):
    root, store = f"{data_dir}/odd", f"{scratch_dir}/store"
    found = jobs.initial_load(spark, root, store).collect()
    version = latest(spark, store)
    assert version.number == 4 and set(version.tables) == set(TABLES)
    # The line-by-line model, on the loaded catalog and otherwise empty tables.
    for name in TABLES:
        table = version.table(name) if name in ("courses", "course_offerings", "prerequisites") else spark.createDataFrame([], TABLES[name])
        table.toPandas().to_parquet(f"{scratch_dir}/{name}.parquet")
    for feed in ("add_drop_feed", "grade_feed"):
        shutil.copy(f"{root}/{feed}.parquet", scratch_dir)
    after, _, students = model.add_drop(scratch_dir)
    after, _ = model.grades(scratch_dir, after)
    assert {(r.course_id, r.term_code, r.student_id): (r.grade, r.name) for r in found} == {
        key: (grade, students[key[2]]) for key, grade in after.items()}
    assert found == sorted(found, key=lambda r: (r.course_id, r.term_code, r.student_id)) and found
    offered = {(r["fields"][0].rstrip(" "), model.to_int(r["fields"][2])) for r in model.feed_rows(root, "course_feed") if r["seq"]}
    assert {(r.course_id, r.term_code) for r in version.table("course_offerings").collect()} <= offered


def text_files(folder):
    """Lines of each folder below ``folder``; every folder holds one file."""
    found = {}
    for path in glob.glob(f"{glob.escape(folder)}/**/part-*", recursive=True):
        key = os.path.dirname(path)
        assert key not in found
        with open(path, encoding="utf-8", newline="\n") as file:
            found[key] = file.read().split("\n")[:-1]
    return sorted(found.values())


def test_text_reports_are_written_as_files(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    for job, keys in ((jobs.class_list_text, ["course_id", "term_code"]), (jobs.transcript_text, ["student_id"])):
        lines = job(spark, root, folder=f"{scratch_dir}/{job.__name__}").toPandas().sort_values([*keys, "line_no"])
        assert text_files(f"{scratch_dir}/{job.__name__}") == sorted(group.line.tolist() for _, group in lines.groupby(keys))
    lines = jobs.enrollment_text(spark, root, f"{scratch_dir}/summary").orderBy("line_no").collect()
    written = []
    for path in sorted(glob.glob(f"{scratch_dir}/summary/part-*")):
        with open(path, encoding="utf-8", newline="\n") as file:
            written += file.read().split("\n")[:-1]
    assert written == [r.line for r in lines]


def test_text_of_one_offering_and_one_student(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    whole = jobs.class_list_text(spark, root).where("course_id = 'WRIT 100' and term_code = 202601")
    assert rows(jobs.class_list_text(spark, root, "WRIT 100", 202601, f"{scratch_dir}/one")) == rows(whole)
    assert len(text_files(f"{scratch_dir}/one")) == 1
    assert rows(jobs.transcript_text(spark, root, "V00000001")) == rows(jobs.transcript_text(spark, root).where("student_id = 'V00000001'"))
    assert jobs.transcript_text(spark, root, "nobody").isEmpty()


def small_catalog(spark):
    """Made-up tables: A is taken, B is required, C is free, D requires a course never offered, E has a row in the new term."""
    data = {
        "courses": [(c,) for c in "ABCDE"], "students": [],
        "course_offerings": [(c, t, "t", "i", None) for c in "ABCDE" for t in (1, 2)],
        "prerequisites": [("B", "D", 2), ("X", "D", 2), ("B", "C", 2)],
        "enrollments": [("A", 1, "s", 50), ("A", 2, "s", None), ("E", 3, "s", None), ("B", 2, "s", 1), ("F", 2, "s", 1)],
    }
    return empty_tables(spark).with_(**{name: spark.createDataFrame(rows, TABLES[name]) for name, rows in data.items()})


def test_catalog_deletion_sees_its_first_level(spark):
    run = delete_catalog(small_catalog(spark), before_term=3)
    status = {(r.table_name, r.course_id, r.term_code): (r.status, r.refs) for r in run.outcomes.collect()}
    assert status["course_offerings", "A", 1] == ("rejected", 1) and status["course_offerings", "D", 2] == ("rejected", 2)
    assert status["course_offerings", "B", 1] == ("deleted", 0) and status["course_offerings", "E", 2] == ("deleted", 0)
    assert status["courses", "E", None] == ("deleted", 0) and status["courses", "B", None] == ("rejected", 3)
    assert rows(run.courses) == [("A",), ("B",), ("C",), ("D",)]
    assert {tuple(r)[:2] for r in run.course_offerings.collect()} == {("A", 1), ("A", 2), ("B", 2), ("C", 2), ("D", 2)}


def test_term_moves_offering_by_offering(spark):
    run = move_term(small_catalog(spark), 2, 3)
    assert {(r.course_id, r.reason) for r in run.refused.collect()} == {("D", "PREREQ_NOT_OFFERED"), ("E", "DUPLICATE_KEY")}
    assert {tuple(r)[:2] for r in run.tables.course_offerings.collect()} == {
        *((c, 1) for c in "ABCDE"), ("A", 3), ("B", 3), ("C", 3), ("D", 2), ("E", 2)}
    assert rows(run.tables.prerequisites) == [("B", "C", 3), ("B", "D", 2), ("X", "D", 2)]
    assert rows(run.tables.enrollments) == [("A", 1, "s", 50), ("A", 3, "s", None), ("B", 3, "s", 1), ("E", 3, "s", None), ("F", 2, "s", 1)]
