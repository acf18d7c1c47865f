"""Composite registrar jobs built from the loads.

* ``run_registration_cycle``: catalog feed, then requests, then grades, then
  the enrollment summary over the final tables.  It writes each step's tables
  as a new version, restarts after a stop from the last completed step and
  publishes the version only when every step is done.
* ``enrollment_changes``: change feed between the stored enrollments and the
  enrollments after one run of the request and grade feeds.
* ``reject_log``: every refused feed line of the three loads, with its text.
* ``waitlist_demand``: adds refused for lack of seats, per offering.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.add_drop import AddDropRun, apply_add_drop
from seatwise.operators.catalog import load_catalog
from seatwise.operators.grades import apply_grades
from seatwise.plans.reports import enrollment_report
from seatwise.session import materialize
from seatwise.sources import feeds, fs
from seatwise.sources.tables import Tables, load_tables, save_tables, write_table

ENROLLMENT_KEY = ["course_id", "term_code", "student_id"]


def run_registration_cycle(spark: SparkSession, root: str, out_root: str, version: str) -> str:
    """Run the cycle into ``out_root/version``, resuming completed steps.

    Steps ``1_catalog``, ``2_requests`` and ``3_grades`` each write that
    step's tables and outcome log into a fresh attempt folder; the step
    counts as complete once its ``steps/<step>.done`` marker names the
    attempt, so a stop in the middle of a step re-runs just that step and
    never reads a half-written folder.  The report and the ``PUBLISHED``
    marker are written last.  ``out_root`` must be on a shared file system.
    """
    base = f"{out_root.rstrip('/')}/{version}"

    def run_step(name: str, make) -> str:
        marker = f"{base}/steps/{name}.done"
        done = fs.read_text(spark, marker)
        if done is not None:
            return json.loads(done)["tables"]
        attempt = f"{base}/steps/{name}-{uuid.uuid4().hex[:8]}"
        tables, log_name, log = make()
        save_tables(tables, attempt)
        write_table(log, attempt, log_name)
        fs.write_text(spark, marker, json.dumps({"tables": attempt}))
        return attempt

    catalog_dir = run_step("1_catalog", lambda: _catalog_step(spark, root))
    requests_dir = run_step("2_requests", lambda: _requests_step(spark, root, catalog_dir))
    grades_dir = run_step("3_grades", lambda: _grades_step(spark, root, requests_dir))

    if not fs.exists(spark, f"{base}/PUBLISHED"):
        report_path = f"{base}/report-{uuid.uuid4().hex[:8]}"
        enrollment_report(load_tables(spark, grades_dir)).write.parquet(report_path)
        fs.write_text(spark, f"{base}/PUBLISHED", json.dumps({"tables": grades_dir, "report": report_path}))
    return base


def published(spark: SparkSession, base: str) -> dict | None:
    """The tables and report folders of a published cycle, or None."""
    text = fs.read_text(spark, f"{base}/PUBLISHED")
    return json.loads(text) if text else None


def _catalog_step(spark: SparkSession, root: str):
    run = load_catalog(load_tables(spark, root), feeds.read_feed(spark, root, "course_feed"))
    return run.tables, "catalog_feed_outcomes", run.outcomes


def _requests_step(spark: SparkSession, root: str, catalog_dir: str):
    run = apply_add_drop(load_tables(spark, catalog_dir), feeds.read_feed(spark, root, "add_drop_feed"))
    return run.tables, "add_drop_outcomes", run.outcomes


def _grades_step(spark: SparkSession, root: str, requests_dir: str):
    tables = load_tables(spark, requests_dir)
    run = apply_grades(tables.enrollments, feeds.read_feed(spark, root, "grade_feed"))
    return tables.with_(enrollments=run.enrollments), "grade_feed_outcomes", run.outcomes


@dataclass(frozen=True)
class SettledCycle:
    requests: AddDropRun       # on the catalog that the catalog feed left
    request_lines: DataFrame
    grade_lines: DataFrame

    @cached_property
    def graded(self) -> DataFrame:
        """Enrollments after the grade feed, which is read only for jobs that ask for them."""
        return apply_grades(self.requests.tables.enrollments, self.grade_lines).enrollments


def settle_cycle(spark: SparkSession, root: str) -> SettledCycle:
    """The cycle's steps without its versions and report, for jobs that follow up on them."""
    catalog = load_catalog(load_tables(spark, root), feeds.read_feed(spark, root, "course_feed")).tables
    catalog = catalog.with_(course_offerings=materialize(catalog.course_offerings), prerequisites=materialize(catalog.prerequisites))
    lines = feeds.read_feed(spark, root, "add_drop_feed")
    return SettledCycle(apply_add_drop(catalog, lines), lines, feeds.read_feed(spark, root, "grade_feed"))


# --- all-or-nothing and change feed ----------------------------------------

def enrollment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, dropped or regraded by one run of the request and grade feeds."""
    stored = load_tables(spark, root)
    requests = apply_add_drop(stored, feeds.read_feed(spark, root, "add_drop_feed"))
    after = apply_grades(requests.tables.enrollments, feeds.read_feed(spark, root, "grade_feed")).enrollments
    return changes_between(stored.enrollments, after)


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.select(*ENROLLMENT_KEY, F.col("grade").alias("old_grade"), F.lit(True).alias("in_before"))
    a = after.select(*ENROLLMENT_KEY, F.col("grade").alias("new_grade"), F.lit(True).alias("in_after"))
    joined = b.join(a, ENROLLMENT_KEY, "full_outer")
    change = (F.when(F.col("in_before").isNull(), F.lit("added"))
              .when(F.col("in_after").isNull(), F.lit("dropped"))
              .when(~F.col("old_grade").eqNullSafe(F.col("new_grade")), F.lit("regraded")))
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*ENROLLMENT_KEY, "change", "old_grade", "new_grade"))


# --- reject log and waitlist -------------------------------------------------

def reject_log(spark: SparkSession, root: str) -> DataFrame:
    """Every refused line of the three loads, each run alone on the stored tables."""
    stored = load_tables(spark, root)
    course_lines = feeds.read_feed(spark, root, "course_feed")
    request_lines = feeds.read_feed(spark, root, "add_drop_feed")
    grade_lines = feeds.read_feed(spark, root, "grade_feed")
    parts = [
        load_catalog(stored, course_lines).outcomes.withColumn("feed", F.lit("course"))
        .join(course_lines.select("file_name", "line_no", "line"), ["file_name", "line_no"]),
        apply_add_drop(stored, request_lines).outcomes.withColumn("feed", F.lit("add_drop"))
        .withColumn("item", F.lit(0))
        .join(request_lines.select("file_name", "line_no", "line"), ["file_name", "line_no"]),
        apply_grades(stored.enrollments, grade_lines).outcomes.withColumn("feed", F.lit("grade"))
        .withColumn("item", F.lit(0))
        .join(grade_lines.select("file_name", "line_no", "line"), ["file_name", "line_no"]),
    ]
    out = None
    for part in parts:
        part = part.filter(F.col("status") == "rejected").select(
            "feed", "file_name", "line_no", F.col("item").cast("int"), "reason", "line")
        out = part if out is None else out.unionByName(part)
    return out


def waitlist_demand(spark: SparkSession, root: str) -> DataFrame:
    """Adds refused for lack of seats, per offering, and who is still without a seat."""
    stored = load_tables(spark, root)
    run = apply_add_drop(stored, feeds.read_feed(spark, root, "add_drop_feed"))
    return unmet_demand(run, stored)


def unmet_demand(run: AddDropRun, stored: Tables) -> DataFrame:
    """The refusals of one run; a student is the id text as sent, seated under the id as stored."""
    refused = run.requests.filter(F.col("reason") == "OVER_CAPACITY").select(
        F.col("key_course").alias("course_id"), "term_code", F.col("student_id").alias("sent_id"),
        F.col("key_student").alias("student_id"))
    per_student = refused.groupBy(*ENROLLMENT_KEY, "sent_id").agg(F.count(F.lit(1)).alias("n"))
    seated = run.tables.enrollments.select(*ENROLLMENT_KEY).withColumn("seated", F.lit(True))
    per_student = per_student.join(seated, ENROLLMENT_KEY, "left")
    per_offering = per_student.groupBy("course_id", "term_code").agg(
        F.sum("n").cast("bigint").alias("refused_requests"),
        F.count(F.lit(1)).alias("refused_students"),
        F.count(F.when(F.col("seated").isNull(), F.lit(1))).alias("still_refused"))
    capacity = stored.course_offerings.select("course_id", "term_code", "capacity")
    return (per_offering.join(capacity, ["course_id", "term_code"], "left")
            .select("course_id", "term_code", "capacity", "refused_requests",
                    F.col("refused_students").cast("bigint"), F.col("still_refused").cast("bigint")))


def request_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per term, kind of request, status and reason: request lines and distinct
    students, for watching why registration requests fail.

    Cut-off lines have no term and no parsed kind; they count under a null
    term with kind ``unread``.
    """
    run = apply_add_drop(load_tables(spark, root), feeds.read_feed(spark, root, "add_drop_feed"))
    unread = run.outcomes.filter(F.col("seq").isNull()).select("status", "reason")
    judged = run.requests.select("term_code", "is_add", "student_id", "status", "reason").unionByName(
        unread, allowMissingColumns=True)
    kind = (F.when(F.col("is_add").isNull(), F.lit("unread"))
            .when(F.col("is_add"), F.lit("add")).otherwise(F.lit("drop")))
    return (judged.withColumn("kind", kind)
            .groupBy("term_code", "kind", "status", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("student_id").alias("students")))
