"""Freed seats of full offerings, and who took them.

An offering counts when it refused an add for lack of seats.  An applied drop
frees a seat when the offering then has fewer rows than its capacity, and each
applied add takes the earliest freed seat that is still open.  Freed seats thus
form a queue, and the n-th freed seat goes to the n-th add that found one.  Of
the adds so far, those that found none number as many as the lowest value that
"freed seats less adds" has had below zero, so both numbers come from running
totals and the seats meet their takers in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.running import with_running
from seatwise.operators.add_drop import AddDropRun
from seatwise.session import materialize
from seatwise.sources.feeds import with_arrival

OFFERING = ["key_course", "term_code"]


def seat_release_timeline(run: AddDropRun, enrollments: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per freed seat: the drop, and the add that took the seat if any.

    ``enrollments`` are the rows before the run, ``lines`` the feed it read.
    """
    refused = run.requests.where(F.col("reason") == "OVER_CAPACITY")
    first_refusal = materialize(refused.groupBy(*OFFERING, "key_student").agg(F.min("seq").alias("refused_seq")))
    full = first_refusal.select(*OFFERING).distinct()
    seated = (enrollments.withColumnRenamed("course_id", "key_course").join(full, OFFERING, "left_semi")
              .groupBy(*OFFERING).agg(F.count(F.lit(1)).alias("seated")))
    applied = (run.requests.where(F.col("status") == "applied")
               .select(*OFFERING, "key_student", "seq", "is_add", "capacity", "file_name", "line_no")
               .join(full, OFFERING, "left_semi").join(seated, OFFERING, "left"))
    applied = materialize(with_arrival(applied, lines).drop("file_name", "line_no"))

    step = F.when(F.col("is_add"), 1)
    counted = with_running(applied, OFFERING, "seq", {"change": step.otherwise(-1), "adds": step.otherwise(0)})
    frees = ~F.col("is_add") & (F.coalesce("seated", F.lit(0)) + F.col("change") < F.col("capacity"))
    counted = materialize(counted.withColumn("frees", frees))
    queued = with_running(counted, OFFERING, "seq", {"freed": F.col("frees").cast("int")})
    queued = materialize(with_running(queued, OFFERING, "seq", lowest={"lowest": F.col("freed") - F.col("adds")}))

    seats = queued.where("frees").select(*OFFERING, F.col("freed").alias("number"), "seq", F.col("received_at").alias("freed_at"),
                                         F.col("key_student").alias("freed_by"))
    # An add that finds no open seat repeats the number of the last one that did.
    takers = (queued.where("is_add").withColumn("number", F.col("adds") + F.least("lowest", F.lit(0)))
              .groupBy(*OFFERING, "number").agg(F.min(F.struct("seq", "received_at", "key_student")).alias("taker"))
              .select(*OFFERING, "number", F.col("taker.seq").alias("taken_seq"), F.col("taker.received_at").alias("taken_at"),
                      F.col("taker.key_student").alias("key_student")))
    earlier = F.coalesce(F.col("refused_seq") < F.col("taken_seq"), F.lit(False))
    return (seats.join(takers.join(first_refusal, [*OFFERING, "key_student"], "left"), [*OFFERING, "number"], "left")
            .select(F.col("key_course").alias("course_id"), "term_code", "seq", "freed_at", "freed_by", "taken_seq", "taken_at",
                    F.col("key_student").alias("taken_by"), F.when(F.col("taken_seq").isNotNull(), earlier).alias("taker_refused")))
