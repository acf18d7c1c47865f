"""What follows from a registration run: who held which seat when, who is
offered an open seat, and who loses a seat once grades are in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.running import with_running
from seatwise.operators.add_drop import AddDropRun
from seatwise.operators.checks import ENROLLMENT_KEY, OFFERING_KEY, missing_prerequisites, qualifying
from seatwise.session import materialize
from seatwise.sources.feeds import with_arrival


def _by_enrollment_key(requests: DataFrame) -> DataFrame:
    """Requests under the ids that an enrollment stores."""
    return requests.select(F.col("key_course").alias("course_id"), "term_code", F.col("key_student").alias("student_id"),
                           "file_name", "line_no", "received_at", "seq", "is_add", "status", "reason")


def enrollment_periods(run: AddDropRun, enrollments: DataFrame, lines: DataFrame) -> DataFrame:
    """Each unbroken period in which a student held a seat.

    ``enrollments`` are the rows before the run, whose periods have no known
    start; ``lines`` is the feed it read.  Periods still open have no end.
    """
    applied = with_arrival(_by_enrollment_key(run.requests.where(F.col("status") == "applied")), lines)
    changes = (enrollments.select(*ENROLLMENT_KEY, F.lit(0).cast("bigint").alias("seq"), F.lit(True).alias("is_add"),
                                  F.lit(None).cast("timestamp").alias("received_at"))
               .unionByName(applied.select(*ENROLLMENT_KEY, "seq", "is_add", "received_at")))
    # Applied adds and drops of one seat take turns, so the next change after an add ends its period.
    in_order = Window.partitionBy(*ENROLLMENT_KEY).orderBy("seq")
    begun = changes.withColumn("held_to", F.lead("received_at").over(in_order)).withColumn(
        "period", F.sum(F.col("is_add").cast("int")).over(in_order))
    return begun.where("is_add").select(*ENROLLMENT_KEY, "period", F.col("received_at").alias("held_from"), "held_to")


def waitlist_offers(run: AddDropRun, enrollments: DataFrame, lines: DataFrame) -> DataFrame:
    """Students still waiting for each offering in the order of their first refusal, and who is offered an open seat.

    ``enrollments`` are the rows that count now, grades included.  A student
    waits from the first add refused for lack of seats since they last got the
    seat or asked to drop it.  Those who lack a prerequisite are left out.
    """
    settles = ~F.col("is_add") | (F.col("status") == "applied")
    requests = materialize(_by_enrollment_key(run.requests).where((F.col("reason") == "OVER_CAPACITY") | settles)
                           .withColumn("settles", settles).drop("is_add", "status", "reason"))
    refused = requests.where(~F.col("settles"))
    settled = (requests.where("settles")
               .groupBy(*ENROLLMENT_KEY).agg(F.max("seq").alias("settled_seq")))
    waiting = (refused.join(settled, ENROLLMENT_KEY, "left")
               .where(F.col("settled_seq").isNull() | (F.col("seq") > F.col("settled_seq")))
               .groupBy(*ENROLLMENT_KEY).agg(F.min(F.struct("seq", "file_name", "line_no", "received_at")).alias("first"))
               .select(*ENROLLMENT_KEY, "first.*"))
    waiting = materialize(with_arrival(waiting, lines))
    lacking = missing_prerequisites(waiting, run.tables.prerequisites, enrollments)
    queue = materialize(waiting.join(lacking, ENROLLMENT_KEY, "left_anti"))
    queue = with_running(queue, OFFERING_KEY, "seq", {"position": F.lit(1)})
    seated = enrollments.groupBy(*OFFERING_KEY).agg(F.count(F.lit(1)).alias("seated"))
    seats = run.tables.course_offerings.select(*OFFERING_KEY, "capacity").join(seated, OFFERING_KEY, "left")
    return queue.join(seats, OFFERING_KEY, "left").select(
        *ENROLLMENT_KEY, F.col("received_at").alias("waiting_since"), "position",
        (F.col("position") <= F.col("capacity") - F.coalesce("seated", F.lit(0))).alias("offered"))


@dataclass(frozen=True)
class Withdrawals:
    enrollments: DataFrame
    withdrawn: DataFrame      # keys with the prerequisites that were lost


def withdraw_after_grades(before: DataFrame, after: DataFrame, prerequisites: DataFrame) -> Withdrawals:
    """Withdraw ungraded rows of which a prerequisite was met before the grades and no longer is.

    ``before`` and ``after`` are the same seats without and with the new
    grades.  A withdrawn row meets nobody's prerequisite, so withdrawals may
    cause others in later terms; they are followed until none is left.
    """
    edges = prerequisites.select("prereq", *OFFERING_KEY).distinct()
    needs = after.where(F.col("grade").isNull()).select(*ENROLLMENT_KEY).join(edges, OFFERING_KEY)

    def met_by(rows: DataFrame):
        history = qualifying(rows).select(F.col("student_id").alias("h_student"), F.col("course_id").alias("h_course"),
                                          F.col("term_code").alias("h_term"))
        return history, ((F.col("student_id") == F.col("h_student")) & (F.col("prereq") == F.col("h_course"))
                         & (F.col("h_term") < F.col("term_code")))

    # Graded rows are never withdrawn, so what they meet stays met.
    needs = needs.join(*met_by(before), "left_semi").join(*met_by(after.where(F.col("grade").isNotNull())), "left_anti")
    needs = materialize(needs)
    met = materialize(needs.join(*met_by(after.where(F.col("grade").isNull()))))
    lost, known = materialize(needs.join(met, [*ENROLLMENT_KEY, "prereq"], "left_anti")), 0
    while (found := lost.count()) > known:
        gone = lost.select(F.col("student_id").alias("h_student"), F.col("course_id").alias("h_course"),
                           F.col("term_code").alias("h_term")).distinct()
        still_met = met.join(gone, ["h_student", "h_course", "h_term"], "left_anti")
        lost, known = materialize(needs.join(still_met, [*ENROLLMENT_KEY, "prereq"], "left_anti")), found
    withdrawn = lost.groupBy(*ENROLLMENT_KEY).agg(F.sort_array(F.collect_set("prereq")).alias("lost_prereqs"))
    return Withdrawals(after.join(withdrawn, ENROLLMENT_KEY, "left_anti"), withdrawn)
