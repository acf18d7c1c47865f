"""Incremental loads: apply feed files as they land, as a Structured Stream.

The landed feed is read with the file stream source; every micro-batch is
handed to ``foreachBatch``, which applies the same batch engine as the
one-shot loads to the state left by the previous batch:

* state lives in versioned folders ``state/<batch_id>-<attempt>`` under the
  output root and is never overwritten; a ``done/<batch_id>`` marker names
  the attempt that completed and how many lines have been numbered so far;
* a batch whose marker exists is skipped, so a retried or replayed batch
  never applies twice; the stream checkpoint records which files were read,
  so a restart neither skips nor re-reads a file;
* lines landing again after their copy was applied are dropped against the
  ``seen`` table of applied line keys;
* request numbering continues across batches, so outcomes carry the same
  ``seq`` as the batch job;
* a file may land in parts: the line that ended it is kept in ``ended``, and
  later parts are not read beyond it.

Files, and the parts of a file, must land in the order of their lines, which
is what ``received_at`` and ``line_no`` record.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.fields import csv_fields, field, field_count
from seatwise.operators.add_drop import OUTCOME_COLUMNS, apply_add_drop
from seatwise.operators.grades import apply_grades
from seatwise.session import checkpoint_dir
from seatwise.sources import fs
from seatwise.sources.feeds import feed_stream, readable_lines, split_lines
from seatwise.sources.tables import Tables, load_tables, read_table, table_path

LINE_KEY = ["file_name", "line_no"]


class _VersionedState:
    """Completed batches of one incremental run, recorded by marker files."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.out_root = out_root.rstrip("/")

    def marker(self, batch_id: int) -> str:
        return f"{self.out_root}/done/{batch_id:012d}"

    def completed(self) -> list[dict]:
        names = fs.list_names(self.spark, f"{self.out_root}/done")
        return [json.loads(fs.read_text(self.spark, f"{self.out_root}/done/{n}")) for n in names]

    def last(self, before: int) -> dict | None:
        done = [m for m in self.completed() if m["batch_id"] < before]
        return done[-1] if done else None

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.out_root}/state/{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def finish(self, batch_id: int, info: dict) -> None:
        fs.write_text(self.spark, self.marker(batch_id), json.dumps({"batch_id": batch_id, **info}))

    def seen_keys(self, before: int) -> DataFrame | None:
        paths = [f"{m['state']}/lines" for m in self.completed() if m["batch_id"] < before]
        if not paths:
            return None
        return self.spark.read.parquet(*paths).select(*LINE_KEY)

    def ended_files(self, before: int) -> DataFrame:
        """Where files ended in completed batches, one row per file that had a short line."""
        paths = [f"{m['state']}/ended" for m in self.completed() if m["batch_id"] < before]
        ended = self.spark.read.schema("file_name string, ended_at long")
        found = ended.parquet(*paths) if paths else self.spark.createDataFrame([], "file_name string, ended_at long")
        return found.groupBy("file_name").agg(F.min("ended_at").alias("ended_at"))

    def outcomes(self) -> DataFrame:
        paths = [f"{m['state']}/outcomes" for m in self.completed()]
        return self.spark.read.parquet(*paths)


def _land_new_lines(batch: DataFrame, state: _VersionedState, batch_id: int, attempt: str) -> DataFrame:
    """Store the batch's lines not applied before under ``attempt/lines`` and
    return them read back through the main session (adaptive execution on),
    with the line that ended their file in an earlier batch."""
    # The micro-batch session has adaptive execution off (streaming state needs
    # fixed partitioning); these batch jobs keep no stream state, so turn it on.
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    lines = batch.dropDuplicates(LINE_KEY)
    seen = state.seen_keys(batch_id)
    if seen is not None:
        lines = lines.join(seen, LINE_KEY, "left_anti")
    lines.write.parquet(f"{attempt}/lines")
    landed = state.spark.read.schema(batch.schema).parquet(f"{attempt}/lines")
    landed = landed.join(state.ended_files(batch_id), "file_name", "left")
    (split_lines(landed).where(F.col("ended_at").isNull() & F.col("short_line_no").isNotNull())
     .groupBy("file_name").agg(F.min("short_line_no").alias("ended_at")).write.parquet(f"{attempt}/ended"))
    return landed


class AddDropBatches:
    """``foreachBatch`` handler applying add/drop requests batch by batch."""

    def __init__(self, spark: SparkSession, tables_root: str, out_root: str):
        self.tables_root = tables_root
        self.state = _VersionedState(spark, out_root)

    def tables_before(self, batch_id: int) -> tuple[Tables, int]:
        spark = self.state.spark
        last = self.state.last(batch_id)
        if last is None:
            return load_tables(spark, self.tables_root), 0
        stored = load_tables(spark, self.tables_root)
        return stored.with_(students=read_table(spark, last["state"], "students"),
                            enrollments=read_table(spark, last["state"], "enrollments")), last["numbered"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.state.spark
        if fs.exists(spark, self.state.marker(batch_id)):
            return
        tables, numbered = self.tables_before(batch_id)
        attempt = self.state.new_attempt(batch_id)
        lines = _land_new_lines(batch, self.state, batch_id, attempt)
        run = apply_add_drop(tables, lines, seq_offset=numbered)
        run.tables.students.write.parquet(table_path(attempt, "students"))
        run.tables.enrollments.write.parquet(table_path(attempt, "enrollments"))
        run.outcomes.select(*OUTCOME_COLUMNS).write.parquet(f"{attempt}/outcomes")
        top = spark.read.parquet(f"{attempt}/outcomes").agg(F.max("seq")).first()[0]
        self.state.finish(batch_id, {"state": attempt, "numbered": int(top) if top is not None else numbered})

    def enrollments(self) -> DataFrame:
        last = self.state.last(2 ** 62)
        if last is None:
            return read_table(self.state.spark, self.tables_root, "enrollments")
        return read_table(self.state.spark, last["state"], "enrollments")

    def outcomes(self) -> DataFrame:
        return self.state.outcomes()


class GradeBatches:
    """``foreachBatch`` handler applying grade lines batch by batch."""

    def __init__(self, spark: SparkSession, tables_root: str, out_root: str):
        self.tables_root = tables_root
        self.state = _VersionedState(spark, out_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.state.spark
        if fs.exists(spark, self.state.marker(batch_id)):
            return
        last = self.state.last(batch_id)
        if last is None:
            enrollments, numbered = read_table(spark, self.tables_root, "enrollments"), 0
        else:
            enrollments, numbered = read_table(spark, last["state"], "enrollments"), last["numbered"]
        attempt = self.state.new_attempt(batch_id)
        lines = _land_new_lines(batch, self.state, batch_id, attempt)
        run = apply_grades(enrollments, lines, seq_offset=numbered)
        run.enrollments.write.parquet(table_path(attempt, "enrollments"))
        run.outcomes.write.parquet(f"{attempt}/outcomes")
        top = spark.read.parquet(f"{attempt}/outcomes").agg(F.max("seq")).first()[0]
        self.state.finish(batch_id, {"state": attempt, "numbered": int(top) if top is not None else numbered})

    def enrollments(self) -> DataFrame:
        last = self.state.last(2 ** 62)
        if last is None:
            return read_table(self.state.spark, self.tables_root, "enrollments")
        return read_table(self.state.spark, last["state"], "enrollments")

    def outcomes(self) -> DataFrame:
        return self.state.outcomes()


def requests_by_hour(lines: DataFrame) -> DataFrame:
    """How many read request lines each student sent in each hour, adds apart from others."""
    fields = F.col("fields")
    return (readable_lines(lines)
            .select("received_at", F.coalesce(field(fields, 1) == "ADD", F.lit(False)).alias("is_add"), field(fields, 2).alias("student_id"))
            .groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "is_add", "student_id")
            .agg(F.count(F.lit(1)).alias("n")))


class HourlyRequestCounts:
    """``foreachBatch`` handler keeping per-hour request counts.

    Each batch stores its read requests reduced to (hour, is_add, student)
    with a line count; the monitor's answer aggregates those partials, so
    the stored state grows with distinct students per hour, not with lines.
    """

    def __init__(self, spark: SparkSession, out_root: str):
        self.state = _VersionedState(spark, out_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.state.spark
        if fs.exists(spark, self.state.marker(batch_id)):
            return
        attempt = self.state.new_attempt(batch_id)
        lines = _land_new_lines(batch, self.state, batch_id, attempt)
        requests_by_hour(lines).write.parquet(f"{attempt}/outcomes")
        self.state.finish(batch_id, {"state": attempt, "numbered": 0})

    def counts(self) -> DataFrame:
        return (self.state.outcomes().groupBy("window_start", "is_add")
                .agg(F.sum("n").cast("bigint").alias("lines"),
                     F.countDistinct("student_id").cast("bigint").alias("students")))


def run_stream(spark: SparkSession, source: DataFrame, handler, out_root: str, available_now: bool = True):
    """Run ``handler`` over ``source`` with its progress kept under ``out_root``."""
    writer = (source.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{out_root.rstrip('/')}/stream-checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new output folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _feed_path(root: str, feed: str) -> str:
    return table_path(root, feed)


def apply_add_drop_incremental(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Enrollments after streaming the whole add/drop feed through the incremental load."""
    out_root = out_root or scratch_root(spark, "add-drop-stream")
    handler = AddDropBatches(spark, root, out_root)
    query = run_stream(spark, feed_stream(spark, _feed_path(root, "add_drop_feed")), handler, out_root)
    query.awaitTermination()
    return handler.enrollments()


def apply_grade_feed_incremental(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Enrollments after streaming the whole grade feed through the incremental load."""
    out_root = out_root or scratch_root(spark, "grade-stream")
    handler = GradeBatches(spark, root, out_root)
    query = run_stream(spark, feed_stream(spark, _feed_path(root, "grade_feed")), handler, out_root)
    query.awaitTermination()
    return handler.enrollments()


def request_counts_hourly(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Request lines and distinct students per landing hour and kind of request."""
    out_root = out_root or scratch_root(spark, "hourly-counts")
    handler = HourlyRequestCounts(spark, out_root)
    query = run_stream(spark, feed_stream(spark, _feed_path(root, "add_drop_feed")), handler, out_root)
    query.awaitTermination()
    return handler.counts()


def live_seat_counts(spark: SparkSession, root: str, out_root: str | None = None,
                     from_term: int = 202601) -> DataFrame:
    """Seat board after streaming the add/drop feed: head count and free seats
    of every offering from ``from_term`` on."""
    out_root = out_root or scratch_root(spark, "seat-board")
    handler = AddDropBatches(spark, root, out_root)
    query = run_stream(spark, feed_stream(spark, _feed_path(root, "add_drop_feed")), handler, out_root)
    query.awaitTermination()
    return seat_board(read_table(spark, root, "course_offerings"), handler.enrollments(), from_term)


def seat_board(offerings: DataFrame, enrollments: DataFrame, from_term: int) -> DataFrame:
    counts = (enrollments.filter(F.col("term_code") >= from_term)
              .groupBy("course_id", "term_code").agg(F.count(F.lit(1)).alias("enrolled")))
    return (offerings.filter(F.col("term_code") >= from_term)
            .join(counts, ["course_id", "term_code"], "left")
            .select("course_id", "term_code", "capacity",
                    F.coalesce(F.col("enrolled"), F.lit(0)).cast("bigint").alias("enrolled"),
                    (F.col("capacity") - F.coalesce(F.col("enrolled"), F.lit(0))).cast("bigint").alias("seats_left")))


def request_counts_with_watermark(spark: SparkSession, root: str, out_root: str | None = None,
                                  lateness: str = "6 hours") -> DataFrame:
    """Request lines per landing hour with a lateness allowance.

    A native streaming aggregation: windows close once the watermark
    (latest ``received_at`` seen minus ``lateness``) passes their end, and
    lines of files landing later than that are dropped.  Copies landing
    again are removed within the watermark.  Lines are counted when they are
    non-empty and have at least four fields.  Windows that the watermark has
    not passed when the run ends are not in the result; the next run closes them.
    """
    out_root = out_root or scratch_root(spark, "hourly-watermark")
    stream = feed_stream(spark, _feed_path(root, "add_drop_feed"))
    fields = csv_fields(F.col("line"))
    counted = (stream.withWatermark("received_at", lateness)
               .dropDuplicatesWithinWatermark(LINE_KEY)
               .withColumn("fields", fields)
               .filter(field_count(F.col("line"), F.col("fields")) >= 4)
               .withColumn("is_add", F.coalesce(field(F.col("fields"), 1) == "ADD", F.lit(False)))
               .groupBy(F.window("received_at", "1 hour"), "is_add")
               .agg(F.count(F.lit(1)).alias("lines"))
               .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "is_add", F.col("lines").cast("bigint")))
    sink = f"{out_root}/counts"
    query = (counted.writeStream.outputMode("append").format("parquet")
             .option("path", sink).option("checkpointLocation", f"{out_root}/stream-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, is_add boolean, lines bigint").parquet(sink)


__all__ = ["AddDropBatches", "GradeBatches", "HourlyRequestCounts", "apply_add_drop_incremental",
           "apply_grade_feed_incremental", "request_counts_hourly", "request_counts_with_watermark",
           "live_seat_counts", "seat_board", "run_stream"]
