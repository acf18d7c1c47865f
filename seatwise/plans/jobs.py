"""Registrar jobs over a folder of stored tables and landed feeds.

Each function takes a SparkSession and the folder holding the Parquet
tables (``students``, ``courses``, ``course_offerings``, ``prerequisites``,
``enrollments``) and feeds (``course_feed``, ``add_drop_feed``,
``grade_feed``), and returns a lazy DataFrame.  Parameters a caller would
choose (an offering, a student, a term) are keyword arguments.

Jobs that change tables save them with their log as a new version of
``store``, and return what they saved.  Without a store they use a new
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.operators import analytics, checks, corrections, difficulty, forecast, graph, registration_followups, schedule, seats, timetable
from seatwise.operators.add_drop import OUTCOME_COLUMNS, apply_add_drop
from seatwise.operators.catalog import load_catalog
from seatwise.operators.grades import apply_grades, grade_history
from seatwise.operators.id_suggestions import suggest_student_ids as suggest_ids
from seatwise.operators.students import register_students
from seatwise.plans import cycle, loads, reports, text_reports
from seatwise.session import materialize
from seatwise.sources import feeds
from seatwise.sources.tables import load_tables, read_table, table_path
from seatwise.sources.versions import Draft
from seatwise.streaming import incremental
from seatwise.streaming.incremental import scratch_root

ENROLLMENT_KEY = ["course_id", "term_code", "student_id"]


def _unnumbered(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Parsed feed rows without request numbers, for checks that never use them."""
    parse = {"course_feed": feeds.parse_course_lines, "add_drop_feed": feeds.parse_add_drop_lines,
             "grade_feed": feeds.parse_grade_lines}[feed]
    return parse(feeds.read_feed(spark, root, feed), numbered=False)


def _catalog_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Lines of the catalog feed and of lines sent again later."""
    return {feed: feeds.read_feed(spark, root, feed) for feed in ("course_feed", "course_feed_resent")}


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Stored tables exactly as stored (repeated rows kept), for audits."""
    return {name: spark.read.schema(schema).parquet(table_path(root, name))
            for name, schema in schemas.TABLES.items()}


def _saved_log(spark: SparkSession, store: str | None, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Publish a log of its own and read it back."""
    draft = Draft(spark, store or scratch_root(spark, "store"))
    draft.log(name, rows, partition_by)
    return draft.publish().log(name)


# --- reports --------------------------------------------------------------

def enrollment_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.enrollment_report(load_tables(spark, root))


def class_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.class_list(load_tables(spark, root))


def class_list_for_offering(spark: SparkSession, root: str, course_id: str = "WRIT 100",
                            term_code: int = 202601) -> DataFrame:
    return reports.class_list_for_offering(load_tables(spark, root), course_id, term_code)


def transcript(spark: SparkSession, root: str) -> DataFrame:
    return reports.transcript(load_tables(spark, root))


def transcript_for_student(spark: SparkSession, root: str, student_id: str = "V00000001") -> DataFrame:
    return reports.transcript_for_student(load_tables(spark, root), student_id)


def class_roster(spark: SparkSession, root: str) -> DataFrame:
    return reports.class_roster(load_tables(spark, root))


def enrollment_count_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.enrollment_count_rows(load_tables(spark, root))


def roster_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.roster_summary(load_tables(spark, root))


def enrollment_text(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The lines of the summary, also written to ``folder`` as text."""
    lines = materialize(text_reports.enrollment_text(load_tables(spark, root)))
    text_reports.write_lines(lines, folder or scratch_root(spark, "enrollment-text"))
    return lines


def class_list_text(spark: SparkSession, root: str, course_id: str | None = None, term_code: int | None = None,
                    folder: str | None = None) -> DataFrame:
    """The lines of all class lists, or of chosen ones, also written to ``folder`` as one text file each."""
    lines = materialize(text_reports.class_list_text(load_tables(spark, root), course_id, term_code))
    text_reports.write_grouped_lines(lines, ["course_id", "term_code"], folder or scratch_root(spark, "class-lists"))
    return lines


def transcript_text(spark: SparkSession, root: str, student_id: str | None = None, folder: str | None = None) -> DataFrame:
    """The lines of all transcripts, or of one student's, also written to ``folder`` as one text file each."""
    lines = materialize(text_reports.transcript_text(load_tables(spark, root), student_id))
    text_reports.write_grouped_lines(lines, ["student_id"], folder or scratch_root(spark, "transcripts"))
    return lines


# --- aggregate views --------------------------------------------------------

def student_term_load(spark: SparkSession, root: str) -> DataFrame:
    return analytics.student_term_load(load_tables(spark, root))


def term_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.term_summary(load_tables(spark, root))


def course_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.course_pass_rates(load_tables(spark, root))


def student_standing(spark: SparkSession, root: str) -> DataFrame:
    return analytics.student_standing(load_tables(spark, root))


def retakes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.retakes(load_tables(spark, root))


def instructor_load(spark: SparkSession, root: str) -> DataFrame:
    return analytics.instructor_load(load_tables(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention(load_tables(spark, root))


def grade_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.grade_percentiles_approx(load_tables(spark, root))


def distinct_students_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_students_approx(load_tables(spark, root))


def prereq_effect(spark: SparkSession, root: str) -> DataFrame:
    return analytics.prereq_effect(load_tables(spark, root))


def eligible_student_counts(spark: SparkSession, root: str, term_code: int = 202605) -> DataFrame:
    return checks.eligible_student_counts(load_tables(spark, root), term_code)


def prereq_listing(spark: SparkSession, root: str) -> DataFrame:
    return checks.prereq_listing(read_table(spark, root, "prerequisites"))


# --- audits and screens -----------------------------------------------------

def check_student_id(spark: SparkSession, root: str) -> DataFrame:
    return checks.student_id_violations({
        "students": read_table(spark, root, "students"),
        "add_drop_feed": _unnumbered(spark, root, "add_drop_feed"),
        "grade_feed": _unnumbered(spark, root, "grade_feed"),
    })


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.null_counts(_raw_tables(spark, root))


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    return checks.length_violations(_raw_tables(spark, root), _unnumbered(spark, root, "course_feed"))


def check_offering(spark: SparkSession, root: str) -> DataFrame:
    return checks.offering_violations(_raw_tables(spark, root)["course_offerings"],
                                      _unnumbered(spark, root, "course_feed"))


def check_self_prereq(spark: SparkSession, root: str) -> DataFrame:
    return checks.self_prereq_violations(_raw_tables(spark, root)["prerequisites"],
                                         _unnumbered(spark, root, "course_feed"))


def check_prereq_offered(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw_tables(spark, root)
    return checks.prereq_not_offered(raw["prerequisites"], raw["course_offerings"],
                                     _unnumbered(spark, root, "course_feed"))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_offering_keys(feeds.parse_course_feed(spark, root),
                                          read_table(spark, root, "course_offerings"))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return checks.foreign_key_violations(_raw_tables(spark, root))


def check_grade_range(spark: SparkSession, root: str) -> DataFrame:
    grade_lines = _unnumbered(spark, root, "grade_feed")
    return checks.grade_range_violations(read_table(spark, root, "enrollments"), grade_lines)


def check_already_enrolled(spark: SparkSession, root: str) -> DataFrame:
    return checks.already_enrolled(feeds.parse_add_drop_feed(spark, root), read_table(spark, root, "enrollments"))


def check_graded_drop(spark: SparkSession, root: str) -> DataFrame:
    return checks.graded_drops(feeds.parse_add_drop_feed(spark, root), read_table(spark, root, "enrollments"))


def audit_capacity(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return checks.over_capacity(t.course_offerings, t.enrollments)


def audit_prereqs_met(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return checks.unmet_prerequisites(t.enrollments, t.prerequisites)


def prereq_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return checks.prereq_diagnostics(feeds.parse_add_drop_feed(spark, root), t.prerequisites, t.enrollments)


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return checks.name_conflicts(read_table(spark, root, "students"), feeds.parse_add_drop_feed(spark, root))


# --- feeds ----------------------------------------------------------------

def parse_course_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_course_feed(spark, root)


def parse_add_drop_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_add_drop_feed(spark, root)


def parse_grade_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_grade_feed(spark, root)


def feed_cutoff_lines(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_cutoff_lines(spark, root)


def feed_file_stats(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_file_stats(spark, root)


# --- loads ----------------------------------------------------------------

def load_catalog_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    lines = feeds.read_feed(spark, root, "course_feed")
    return loads.save_catalog_load(load_tables(spark, root), lines, store or scratch_root(spark, "store")).table("course_offerings")


def catalog_feed_outcomes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    lines = feeds.read_feed(spark, root, "course_feed")
    return loads.save_catalog_load(load_tables(spark, root), lines, store or scratch_root(spark, "store")).log("catalog_feed_outcomes")


def register_students_from_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    lines = feeds.read_feed(spark, root, "add_drop_feed")
    return loads.save_registration(read_table(spark, root, "students"), lines, store or scratch_root(spark, "store")).table("students")


def apply_add_drop_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    lines = feeds.read_feed(spark, root, "add_drop_feed")
    return loads.save_add_drop_load(load_tables(spark, root), lines, store or scratch_root(spark, "store")).table("enrollments")


def add_drop_outcomes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    run = apply_add_drop(load_tables(spark, root), feeds.read_feed(spark, root, "add_drop_feed"))
    return _saved_log(spark, store, "add_drop_outcomes", run.outcomes.select(*OUTCOME_COLUMNS))


def apply_grade_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    enrollments, lines = read_table(spark, root, "enrollments"), feeds.read_feed(spark, root, "grade_feed")
    return loads.save_grade_load(enrollments, lines, store or scratch_root(spark, "store")).table("enrollments")


def grade_feed_outcomes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    run = apply_grades(read_table(spark, root, "enrollments"), feeds.read_feed(spark, root, "grade_feed"))
    return _saved_log(spark, store, "grade_feed_outcomes", run.outcomes)


def grade_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return grade_history(read_table(spark, root, "enrollments"), feeds.read_feed(spark, root, "grade_feed"))


def seat_release_timeline(spark: SparkSession, root: str) -> DataFrame:
    stored, lines = load_tables(spark, root), feeds.read_feed(spark, root, "add_drop_feed")
    return seats.seat_release_timeline(apply_add_drop(stored, lines), stored.enrollments, lines)


def course_feed_diff(spark: SparkSession, root: str) -> DataFrame:
    return corrections.catalog_differences(read_table(spark, root, "course_offerings"), _catalog_feeds(spark, root))


def apply_catalog_corrections(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    offerings = read_table(spark, root, "course_offerings")
    return loads.save_corrections(offerings, _catalog_feeds(spark, root), store or scratch_root(spark, "store")).table("course_offerings")


def enrollment_periods(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    settled, stored = cycle.settle_cycle(spark, root), read_table(spark, root, "enrollments")
    periods = registration_followups.enrollment_periods(settled.requests, stored, settled.request_lines)
    draft = Draft(spark, store or scratch_root(spark, "store"))
    draft.table("enrollment_periods", periods)
    return draft.publish().table("enrollment_periods")


def waitlist_offers(spark: SparkSession, root: str) -> DataFrame:
    settled = cycle.settle_cycle(spark, root)
    return registration_followups.waitlist_offers(settled.requests, settled.graded, settled.request_lines)


def recheck_prereqs_after_grades(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return loads.save_withdrawals(cycle.settle_cycle(spark, root), store or scratch_root(spark, "store")).log("withdrawals")


def suggest_student_ids(spark: SparkSession, root: str) -> DataFrame:
    requests = feeds.parse_add_drop_feed(spark, root)
    return suggest_ids(requests, register_students(read_table(spark, root, "students"), requests).students)


# --- maintenance ------------------------------------------------------------

def delete_where(spark: SparkSession, root: str, course_id: str = "WRIT 100", store: str | None = None) -> DataFrame:
    enrollments = read_table(spark, root, "enrollments")
    return loads.save_deleted_enrollments(
        enrollments, F.col("course_id") == course_id, store or scratch_root(spark, "store")).table("enrollments")


def delete_restrict(spark: SparkSession, root: str, id_suffix: str = "7", store: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    chosen = t.students.filter(F.col("student_id").endswith(id_suffix)).select("student_id")
    return loads.save_deleted_students(t, chosen, store or scratch_root(spark, "store")).log("student_deletions")


def update_key_cascade(spark: SparkSession, root: str, old_id: str = "V00000003",
                       new_id: str = "V00999999", store: str | None = None) -> DataFrame:
    return loads.save_renamed_student(
        load_tables(spark, root), old_id, new_id, store or scratch_root(spark, "store")).table("enrollments")


def delete_catalog_restrict(spark: SparkSession, root: str, before_term: int = 202601, store: str | None = None) -> DataFrame:
    return loads.save_deleted_catalog(
        load_tables(spark, root), before_term, store or scratch_root(spark, "store")).log("catalog_deletions")


def update_offering_key_cascade(spark: SparkSession, root: str, old_term: int = 202605, new_term: int = 202606,
                                store: str | None = None) -> DataFrame:
    """All rows of the three tables afterwards, with the prerequisite or student as ``other_id``."""
    saved = loads.save_moved_term(load_tables(spark, root), old_term, new_term, store or scratch_root(spark, "store"))
    other = {"course_offerings": F.lit(None).cast("string"), "prerequisites": F.col("prereq"), "enrollments": F.col("student_id")}
    parts = [saved.table(name).select(
        F.lit(name).alias("table_name"), "course_id", "term_code", other_id.alias("other_id"),
        (F.col("grade") if name == "enrollments" else F.lit(None).cast("int")).alias("grade")) for name, other_id in other.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- graph, forecasts and composite jobs -------------------------------------

def prereq_closure(spark: SparkSession, root: str) -> DataFrame:
    return graph.prereq_closure(read_table(spark, root, "prerequisites"))


def prereq_cycles(spark: SparkSession, root: str) -> DataFrame:
    return graph.prereq_cycles(read_table(spark, root, "prerequisites"))


def pass_prediction(spark: SparkSession, root: str, term_code: int = 202605) -> DataFrame:
    return forecast.pass_prediction(load_tables(spark, root), term_code)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.demand_forecast(load_tables(spark, root))


def exam_timetable(spark: SparkSession, root: str, term_code: int = 202605, sittings: int = 10) -> DataFrame:
    return timetable.exam_timetable(read_table(spark, root, "enrollments"), term_code, sittings)


def earliest_course_terms(spark: SparkSession, root: str) -> DataFrame:
    return schedule.earliest_course_terms(read_table(spark, root, "course_offerings"), read_table(spark, root, "prerequisites"))


def course_difficulty(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.course_difficulty(read_table(spark, root, "enrollments"))


def registration_cycle(spark: SparkSession, root: str, out_root: str | None = None, version: str = "cycle") -> DataFrame:
    base = cycle.run_registration_cycle(spark, root, out_root or scratch_root(spark, "cycles"), version)
    return spark.read.parquet(cycle.published(spark, base)["report"]).orderBy("term_code", "course_id")


def initial_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Class lists of a registrar set up from its feeds alone."""
    return reports.class_list(loads.initial_load(spark, root, store or scratch_root(spark, "store")).all_tables())


def apply_add_drop_atomic(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    stored = load_tables(spark, root)
    saved = loads.save_add_drop_load(stored, feeds.read_feed(spark, root, "add_drop_feed"), store or scratch_root(spark, "store"), atomic=True)
    return saved.table("enrollments") if "enrollments" in saved.tables else stored.enrollments


def enrollment_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _saved_log(spark, store, "enrollment_changes", cycle.enrollment_changes(spark, root))


def reject_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _saved_log(spark, store, "reject_log", cycle.reject_log(spark, root), ["feed"])


def waitlist_demand(spark: SparkSession, root: str) -> DataFrame:
    return cycle.waitlist_demand(spark, root)


def request_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return cycle.request_outcome_summary(spark, root)


# --- streaming ----------------------------------------------------------------

def apply_add_drop_incremental(spark: SparkSession, root: str) -> DataFrame:
    return incremental.apply_add_drop_incremental(spark, root)


def apply_grade_feed_incremental(spark: SparkSession, root: str) -> DataFrame:
    return incremental.apply_grade_feed_incremental(spark, root)


def request_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    return incremental.request_counts_hourly(spark, root)


def request_counts_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    return incremental.request_counts_with_watermark(spark, root)


def live_seat_counts(spark: SparkSession, root: str) -> DataFrame:
    return incremental.live_seat_counts(spark, root)
