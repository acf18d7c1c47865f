"""Incremental (streaming) loads: same result as the batch jobs, across a stop
and restart, with re-landed copies ignored."""

import os
import shutil
import time

import pandas as pd

from seatwise.operators.add_drop import apply_add_drop
from seatwise.plans import jobs
from seatwise.schemas import FEED_LINES
from seatwise.schemas import TABLES as SCHEMAS
from seatwise.sources.feeds import feed_stream
from seatwise.sources.tables import empty_tables, save_tables
from seatwise.streaming import incremental

TABLES = ["students", "courses", "course_offerings", "prerequisites", "enrollments"]


def _land_in_chunks(src_root, feed, landing, tables_root, n_chunks=3):
    """Copy the stored tables and split a feed into landed files by arrival time.

    Each chunk holds whole feed files; the last chunk also re-lands a copy of
    a few lines of the first one.
    """
    os.makedirs(landing)
    os.makedirs(tables_root)
    for name in TABLES:
        shutil.copy(f"{src_root}/{name}.parquet", f"{tables_root}/{name}.parquet")
    raw = pd.read_parquet(f"{src_root}/{feed}.parquet")
    files = raw.groupby("file_name")["received_at"].min().sort_values()
    bounds = [files.index[i * len(files) // n_chunks:(i + 1) * len(files) // n_chunks] for i in range(n_chunks)]
    chunks = [raw[raw.file_name.isin(b)] for b in bounds]
    chunks[-1] = pd.concat([chunks[-1], chunks[0].head(5)])
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{landing}/part-{i}.parquet"
        paths.append((path, chunk))
    return paths


def _write(path, chunk):
    chunk.to_parquet(path, index=False)
    time.sleep(1.1)


def test_add_drop_incremental_survives_restart(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    landing, tables_root, out_root = f"{scratch_dir}/landing", f"{scratch_dir}/tables", f"{scratch_dir}/out"
    chunks = _land_in_chunks(src, "add_drop_feed", landing, tables_root)
    _write(*chunks[0])
    handler = incremental.AddDropBatches(spark, tables_root, out_root)
    incremental.run_stream(spark, feed_stream(spark, landing, max_files_per_trigger=1), handler, out_root) \
        .awaitTermination()
    for path, chunk in chunks[1:]:
        _write(path, chunk)
    restarted = incremental.AddDropBatches(spark, tables_root, out_root)
    incremental.run_stream(spark, feed_stream(spark, landing, max_files_per_trigger=1), restarted, out_root) \
        .awaitTermination()
    assert len(restarted.state.completed()) == 3

    expected = sorted(map(tuple, jobs.apply_add_drop_feed(spark, src).collect()), key=str)
    assert sorted(map(tuple, restarted.enrollments().collect()), key=str) == expected
    expected_outcomes = sorted(map(tuple, jobs.add_drop_outcomes(spark, src).collect()), key=str)
    got_outcomes = restarted.outcomes().select("file_name", "line_no", "seq", "op", "status", "reason")
    assert sorted(map(tuple, got_outcomes.collect()), key=str) == expected_outcomes

    # Replaying a completed batch changes nothing.
    before = restarted.state.completed()
    restarted(spark.read.parquet(f"{landing}/part-0.parquet"), 0)
    assert restarted.state.completed() == before


def test_grade_incremental_matches_batch(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    landing, tables_root, out_root = f"{scratch_dir}/landing", f"{scratch_dir}/tables", f"{scratch_dir}/out"
    for path, chunk in _land_in_chunks(src, "grade_feed", landing, tables_root):
        _write(path, chunk)
    handler = incremental.GradeBatches(spark, tables_root, out_root)
    incremental.run_stream(spark, feed_stream(spark, landing, max_files_per_trigger=1), handler, out_root) \
        .awaitTermination()
    expected = sorted(map(tuple, jobs.apply_grade_feed(spark, src).collect()), key=str)
    assert sorted(map(tuple, handler.enrollments().collect()), key=str) == expected
    expected_outcomes = sorted(map(tuple, jobs.grade_feed_outcomes(spark, src).collect()), key=str)
    got = handler.outcomes().select("file_name", "line_no", "seq", "status", "reason")
    assert sorted(map(tuple, got.collect()), key=str) == expected_outcomes


def test_hourly_counts_match_parsed_requests(spark, data_dir):
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.001"
    parsed = jobs.parse_add_drop_feed(spark, root).join(
        spark.read.parquet(f"{root}/add_drop_feed.parquet").select("file_name", "line_no", "received_at").distinct(),
        ["file_name", "line_no"])
    expected = (parsed.groupBy(F.date_trunc("hour", "received_at").alias("w"), "is_add")
                .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("student_id").alias("students")))
    got = jobs.request_counts_hourly(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_live_seat_counts_match_batch(spark, data_dir):
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.001"
    final = jobs.apply_add_drop_feed(spark, root)
    board = {(r.course_id, r.term_code): (r.capacity, r.enrolled, r.seats_left)
             for r in jobs.live_seat_counts(spark, root).collect()}
    counts = {(r.course_id, r.term_code): r["count"] for r in final.groupBy("course_id", "term_code").count().collect()}
    offerings = spark.read.parquet(f"{root}/course_offerings.parquet").filter(F.col("term_code") >= 202601).distinct()
    expected = {}
    for r in offerings.collect():
        n = counts.get((r.course_id, r.term_code), 0)
        expected[(r.course_id, r.term_code)] = (r.capacity, n, None if r.capacity is None else r.capacity - n)
    assert board == expected


def test_file_landing_in_parts_ends_where_the_batch_job_ends_it(spark, scratch_dir):
    # Made-up requests; the second line of the file is short, and its last lines land later.
    lines = ["ADD,V00000001,Ann,A 1,202601", "ADD,V00000001", "ADD,V00000002,Bo,A 1,202601", "ADD,V00000003,Cy,A 1,202601"]
    landed = pd.Timestamp("2026-01-01", tz="UTC")
    parts = [pd.DataFrame({"file_name": name, "line_no": range(first + 1, first + 1 + len(part)), "line": part, "received_at": landed})
             for name, first, part in (("f", 0, lines[:2]), ("f", 2, lines[2:3]), ("f", 3, lines[3:]), ("g", 0, lines[2:3]))]
    tables = empty_tables(spark).with_(course_offerings=spark.createDataFrame([("A 1", 202601, "t", "i", 9)], SCHEMAS["course_offerings"]))
    save_tables(tables, f"{scratch_dir}/tables")
    os.makedirs(f"{scratch_dir}/landing")
    handler = incremental.AddDropBatches(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out")
    counts = incremental.HourlyRequestCounts(spark, f"{scratch_dir}/hours")
    for number, part in enumerate(parts):
        part.to_parquet(f"{scratch_dir}/part.parquet", index=False)
        batch = spark.read.schema(FEED_LINES).parquet(f"{scratch_dir}/part.parquet")
        handler(batch, number)
        counts(batch, number)
    pd.concat(parts).to_parquet(f"{scratch_dir}/whole.parquet", index=False)
    whole = apply_add_drop(tables, spark.read.schema(FEED_LINES).parquet(f"{scratch_dir}/whole.parquet"))
    assert sorted(map(tuple, handler.enrollments().collect())) == sorted(map(tuple, whole.tables.enrollments.collect()))
    assert {r.student_id for r in handler.enrollments().collect()} == {"V00000001", "V00000002"}
    columns = ["file_name", "line_no", "seq", "op", "status", "reason"]
    assert (sorted(map(str, handler.outcomes().select(*columns).collect()))
            == sorted(map(str, whole.outcomes.select(*columns).collect())))
    assert [(r.lines, r.students) for r in counts.counts().collect()] == [(2, 2)]
