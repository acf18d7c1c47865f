"""A load goes through its feed's lines once."""

import pytest
from pyspark.sql import functions as F

from seatwise.operators import add_drop
from seatwise.operators.add_drop import AddDropRun, apply_add_drop
from seatwise.operators.catalog import load_catalog
from seatwise.operators.grades import apply_grades
from seatwise.operators.registration_followups import enrollment_periods, waitlist_offers
from seatwise.plans import cycle, jobs
from seatwise.sources.feeds import parse_add_drop_lines, stored_split, with_arrival
from seatwise.sources.tables import empty_tables
from seatwise.streaming import incremental

# Made-up request lines: a quoted name, an empty line and a short line that ends its file.
LINES = ['ADD,V00000001,"Li, An",MATH 100,202601', "", "DROP,V00000002,Bo,MATH 100,202601", "DROP,x", "ADD,V00000003,Cy,MATH 100,202601"]


def _lines(spark):
    rows = [("f", i, line) for i, line in enumerate(LINES, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn("received_at", F.lit("2026-01-01").cast("timestamp"))


def test_parsers_take_stored_lines_in_place_of_raw_ones(spark):
    lines = _lines(spark)
    wanted = [(r.seq, r.student_id, r.student_name) for r in parse_add_drop_lines(lines).orderBy("seq").collect()]
    got = [(r.seq, r.student_id, r.student_name) for r in parse_add_drop_lines(stored_split(lines)).orderBy("seq").collect()]
    assert got == wanted == [(1, "V00000001", "Li, An"), (2, "V00000002", "Bo")]


def _counted(spark):
    """Lines that are counted in each pass over them, and their count so far."""
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    lines = _lines(spark).withColumn("line", F.udf(counted)("line"))
    return spark.createDataFrame(lines.rdd, lines.schema), read


def test_add_drop_load_reads_each_raw_line_once(spark):
    lines, read = _counted(spark)
    run = apply_add_drop(empty_tables(spark), lines)
    assert {(r.line_no, r.reason) for r in run.outcomes.collect()} == {
        (1, "NO_OFFERING"), (3, "NOT_FOUND"), (4, "SHORT_LINE"), (5, "AFTER_SHORT_LINE")}
    assert read.value == len(LINES)


def test_hourly_counts_join_lines_only_with_where_files_end(spark):
    counted = incremental.requests_by_hour(_lines(spark))
    assert [(r.is_add, r.student_id, r.n) for r in counted.orderBy("student_id").collect()] == [(True, "V00000001", 1), (False, "V00000002", 1)]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def _with_offerings(spark, terms=(202601,)):
    return empty_tables(spark).with_(course_offerings=spark.createDataFrame(
        [("MATH 100", term, "Sets", "Gauss", 9) for term in terms], "course_id string, term_code int, name string, instructor string, capacity int"))


def test_enrollment_periods_read_no_raw_line_again(spark):
    (lines, read), tables = _counted(spark), _with_offerings(spark)
    periods = enrollment_periods(apply_add_drop(tables, lines), tables.enrollments, lines).collect()
    assert [(r.student_id, r.period, str(r.held_from), r.held_to) for r in periods] == [("V00000001", 1, "2026-01-01 00:00:00", None)]
    assert read.value == len(LINES)


def test_rows_without_a_place_in_a_file_have_no_arrival(spark):
    lines = _lines(spark)
    rows = spark.createDataFrame([("f", 1), ("f", None), (None, 1)], "file_name string, line_no long")
    joined = with_arrival(rows, lines).collect()
    assert with_arrival(rows.withColumn("received_at", F.lit("2026-01-01").cast("timestamp")), lines).collect() == joined
    assert len(joined) == 1


def test_grades_are_applied_only_for_jobs_that_need_them(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cycle, "apply_grades", lambda *_: pytest.fail("grades were applied"))
    assert jobs.enrollment_periods(spark, f"{data_dir}/sf0.001").count() > 0


def test_large_joins_leave_requests_stored_by_term(spark, monkeypatch):
    # Made-up requests whose terms arrive in turns.
    rows = [("f", i, f"ADD,V0000000{i},x,MATH 100,{202601 + i % 2}") for i in range(1, 9)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn("received_at", F.lit("2026-01-01").cast("timestamp"))
    stored, store = [], add_drop.materialize
    monkeypatch.setattr(add_drop, "materialize", lambda rows: stored.append(store(rows)) or stored[-1])
    tables = _with_offerings(spark, (202601, 202602))
    held = spark.createDataFrame([("MATH 100", 202601, "V00000009", None)], tables.enrollments.schema)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        run = apply_add_drop(tables.with_(enrollments=held), lines)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert run.requests.where("status = 'applied'").count() == 8
    requests = next(rows for rows in stored if "static_reason" in rows.columns)
    for terms in requests.select("term_code").rdd.map(lambda r: r.term_code).glom().collect():
        assert terms == sorted(terms)


def test_waiting_list_goes_through_requests_once(spark):
    # Made-up requests: s is refused twice, t is refused and then asks to drop.
    rows = [("s", 1, True, "OVER_CAPACITY"), ("t", 2, True, "OVER_CAPACITY"), ("s", 3, True, "OVER_CAPACITY"), ("t", 4, False, "NOT_FOUND")]
    requests = spark.createDataFrame(rows, "key_student string, seq long, is_add boolean, reason string").selectExpr(
        "'MATH 100' key_course", "202601 term_code", "*", "'rejected' status", "'f' file_name", "seq line_no", "timestamp'2026-01-01' received_at")
    read = spark.sparkContext.accumulator(0)
    requests = spark.createDataFrame(requests.rdd.map(lambda row: read.add(1) or row), requests.schema)
    tables = _with_offerings(spark)
    offers = waitlist_offers(AddDropRun(tables, None, None, requests), tables.enrollments, _lines(spark)).collect()
    assert [(r.student_id, r.position, r.offered) for r in offers] == [("s", 1, True)]
    assert read.value == len(rows)


def test_loads_judge_lines_once_for_tables_and_log(spark):
    tables, lines = empty_tables(spark), _lines(spark)
    for load in (load_catalog(tables, lines), apply_grades(tables.enrollments, lines)):
        # Only lines after the end of their file are still looked up.
        assert load.outcomes._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
