"""Ordered add/drop load.

Requests take effect one at a time in ``seq`` order and each sees the effect
of all earlier ones.  They interact in two ways only:

* requests for the same offering compete for its seats, and a request for a
  key (offering, student) sees whether an earlier one added or dropped it;
* an add checks its prerequisites against the student's rows in *strictly
  earlier* terms, as they stand at that moment.

So a term depends only on earlier terms, and offerings within a term are
independent.  The job settles terms in ascending order (the driver only
collects the short list of terms the feed touches).  Within a term:

1. Each add's prerequisite check is an interval join: every earlier-term
   row that can satisfy a prerequisite carries the ``seq`` interval during
   which it existed.
2. Offerings whose seat limit cannot bind (no limit, or stored head count
   plus every eligible add fits) are decided per key with a window: a key
   is present before a request exactly when its previous state-changing
   request was an add (or, with none, when it is stored).
3. Offerings whose limit can bind are decided by one ordered pass per
   offering (hash-partitioned, sorted by ``seq``, ``mapInPandas``), whose
   state is the set of students whose seat changed -- never more than the
   offering's students, however many requests it receives.
4. The accepted adds and drops become presence intervals for the term,
   which answer ALREADY_ENROLLED for the remaining adds, feed the next
   term's prerequisite checks, and give the final table (open intervals).

Each term's intervals are checkpointed, which keeps plans small and makes
the loop restartable from stored data after an executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schemas
from seatwise.functions import ordered_pass
from seatwise.functions.fields import cut_trailing_spaces, too_long
from seatwise.operators.students import Registration, register_students
from seatwise.session import materialize
from seatwise.sources.feeds import readable_lines, request_columns, stored_split
from seatwise.sources.tables import Tables

OPEN = 2 ** 62  # "to_seq" of a row that is never dropped
KEY = ["key_course", "term_code", "key_student"]
OUTCOME_COLUMNS = ["file_name", "line_no", "seq", "op", "status", "reason"]

_DECISION_SCHEMA = T.StructType([
    T.StructField("key_course", T.StringType()),
    T.StructField("term_code", T.IntegerType()),
    T.StructField("key_student", T.StringType()),
    T.StructField("is_add", T.BooleanType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
])


@dataclass(frozen=True)
class AddDropRun:
    tables: Tables            # students and enrollments after the run
    outcomes: DataFrame       # one row per non-empty request line
    registration: Registration
    requests: DataFrame       # parsed requests with their keys and outcome


def _decide_unbound(events: DataFrame) -> DataFrame:
    """Decide requests of offerings whose seat limit cannot bind."""
    w = Window.partitionBy(*KEY).orderBy("seq")
    present = (F.col("stored_graded")
               | F.coalesce(F.lag("is_add").over(w), F.col("stored_present")))
    decided = events.withColumn("present", present)
    status = (F.when(F.col("is_add") & F.col("present"), F.lit("rejected"))
              .when(F.col("is_add"), F.lit("applied"))
              .when(~F.col("present") | F.col("stored_graded"), F.lit("noop"))
              .otherwise(F.lit("applied")))
    reason = (F.when(F.col("is_add") & F.col("present"), F.lit("ALREADY_ENROLLED"))
              .when(F.col("is_add"), F.lit(None).cast("string"))
              .when(~F.col("present"), F.lit("NOT_FOUND"))
              .when(F.col("stored_graded"), F.lit("GRADED")))
    return decided.select(*KEY, "is_add", "seq", status.alias("status"), reason.alias("reason"))


def _decide_bound(events: DataFrame) -> DataFrame:
    ordered_pass.ship_with_tasks()
    n_parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return (events.select("key_course", "term_code", "key_student", "seq", "is_add", "stored_present",
                          "stored_graded", "capacity", "c0")
            .repartition(n_parts, "key_course", "term_code")
            .sortWithinPartitions("key_course", "term_code", "seq")
            .mapInPandas(ordered_pass.decide_in_order, _DECISION_SCHEMA))


def _presence_intervals(decided: DataFrame, stored_t: DataFrame) -> DataFrame:
    """Seq intervals during which each key of the term exists, with its grade."""
    applied = decided.filter(F.col("status") == "applied").select(*KEY, "seq", "is_add")
    w = Window.partitionBy(*KEY).orderBy("seq")
    added = (applied.withColumn("next_seq", F.lead("seq").over(w))
             .filter(F.col("is_add"))
             .select(*KEY, F.col("seq").alias("from_seq"),
                     F.coalesce(F.col("next_seq"), F.lit(OPEN)).alias("to_seq"),
                     F.lit(None).cast("int").alias("grade")))
    first_change = applied.groupBy(*KEY).agg(F.min("seq").alias("first_seq"))
    kept = (stored_t.join(first_change, KEY, "left")
            .select(*KEY, F.lit(0).cast("bigint").alias("from_seq"),
                    F.coalesce(F.col("first_seq"), F.lit(OPEN)).alias("to_seq"), "grade"))
    return kept.unionByName(added)


def _term_waves(requested: DataFrame, edges: DataFrame, offerings: DataFrame, stored: DataFrame,
                terms: list[int]) -> list[list[int]]:
    """Group the feed's terms into waves that can be settled together.

    Term t must wait for an earlier term t' when an offering of t requires a
    course whose rows requests of t' can change (the course has an offering
    or stored rows in t').  The dependency pairs are at most terms x terms,
    so they are collected; consecutive terms without a dependency on each
    other share a wave.
    """
    if len(terms) <= 1:
        return [terms] if terms else []
    keys = ["key_course", "term_code"]
    existing = (offerings.select(*keys).unionByName(stored.select(*keys))
                .filter(F.col("term_code").isin(terms)).distinct())
    changeable = requested.select(*keys).join(existing, keys, "left_semi")
    needs = (edges.filter(F.col("term_code").isin(terms))
             .select(F.col("prereq").alias("key_course"), F.col("term_code").alias("needing_term")).distinct())
    pairs = (needs.join(changeable.withColumnRenamed("term_code", "changed_term"), "key_course")
             .filter(F.col("changed_term") < F.col("needing_term"))
             .select("changed_term", "needing_term").distinct().collect())
    depends = {(r["changed_term"], r["needing_term"]) for r in pairs}
    waves: list[list[int]] = []
    current: list[int] = []
    for term in terms:
        if any((earlier, term) in depends for earlier in current):
            waves.append(current)
            current = []
        current.append(term)
    waves.append(current)
    return waves


def _typed_requests(split: DataFrame) -> DataFrame:
    """Requests with the reason why a line is refused whatever the tables hold."""
    typed = split.withColumns(request_columns(split))
    static_reason = (
        F.when(F.col("n_fields") == 4, F.lit("SHORT_LINE"))
        .when(F.col("term_code").isNull(), F.lit("BAD_VALUE"))
        .when(F.col("is_add") & (too_long(F.col("student_id"), schemas.STUDENT_ID_LEN)
                                 | too_long(F.col("course_id"), schemas.COURSE_ID_LEN)), F.lit("TOO_LONG")))
    return typed.withColumn("static_reason", static_reason).drop("fields", "raw_term")


def apply_add_drop(tables: Tables, lines: DataFrame, seq_offset: int = 0) -> AddDropRun:
    """Apply an add/drop feed (raw lines, copies removed) in order.

    ``seq_offset`` continues the numbering of an earlier run (incremental loads).
    """
    lines = stored_split(lines, _typed_requests)
    cut_rows = lines.filter("cut_off").select(
        "file_name", "line_no", F.lit(None).cast("bigint").alias("seq"), "op", F.lit("rejected").alias("status"),
        F.when(F.col("n_fields") < 4, F.lit("SHORT_LINE")).otherwise(F.lit("AFTER_SHORT_LINE")).alias("reason"))

    requests = readable_lines(lines).withColumn("seq", F.col("seq") + seq_offset)
    registration = register_students(tables.students, requests)
    new_students = materialize(registration.new_students)
    students = tables.students.unionByName(new_students)
    registration = replace(registration, students=students, new_students=new_students)

    sid, cid = F.col("student_id"), F.col("course_id")
    req = requests.select(
        "file_name", "line_no", "received_at", "seq", "op", "is_add", "term_code", "student_id",
        F.when(F.col("is_add"), cut_trailing_spaces(cid, schemas.COURSE_ID_LEN)).otherwise(cid).alias("key_course"),
        F.when(F.col("is_add"), cut_trailing_spaces(sid, schemas.STUDENT_ID_LEN)).otherwise(sid).alias("key_student"),
        "static_reason")

    offerings = tables.course_offerings.select(
        F.col("course_id").alias("key_course"), "term_code", "capacity", F.lit(True).alias("has_offering"))
    known = students.select(F.col("student_id").alias("key_student")).distinct() \
        .withColumn("has_student", F.lit(True))
    stored = tables.enrollments.select(
        F.col("course_id").alias("key_course"), "term_code", F.col("student_id").alias("key_student"), "grade")
    stored_flags = stored.select(*KEY, F.lit(True).alias("stored_present"),
                                 F.col("grade").isNotNull().alias("stored_graded"))
    # Large joins sort rows by their keys.  With the term first, requests of a term stand
    # together in the stored files, and each wave below reads little more than its own terms.
    req = (req.join(offerings, ["term_code", "key_course"], "left")
           .join(known, "key_student", "left")
           .join(stored_flags, ["term_code", "key_course", "key_student"], "left")
           .fillna(False, subset=["has_offering", "has_student", "stored_present", "stored_graded"]))
    req = materialize(req)

    live = req.filter(F.col("static_reason").isNull())
    requested = materialize(live.groupBy("key_course", "term_code").agg(
        F.max(F.col("has_offering") | F.col("stored_present")).alias("exists")))
    edges = tables.prerequisites.select(
        "prereq", F.col("course_id").alias("key_course"), "term_code").distinct()
    # Terms in which requests can change or need something.  Those of the
    # catalog at most; mistyped terms are settled with the first wave.
    with_edges = edges.select("term_code").distinct().withColumn("has_edges", F.lit(True))
    terms = [r["term_code"] for r in requested.join(with_edges, "term_code", "left")
             .filter(F.col("exists") | F.col("has_edges"))
             .select("term_code").distinct().orderBy("term_code").collect()]

    qualifying = F.col("grade").isNull() | (F.col("grade") >= schemas.PASS_GRADE)

    def as_history(df: DataFrame) -> DataFrame:
        return df.filter(qualifying).select(
            F.col("key_student").alias("h_student"), F.col("key_course").alias("h_course"),
            F.col("term_code").alias("h_term"), F.col("from_seq").alias("h_from"), F.col("to_seq").alias("h_to"))

    untouched = stored.filter(~F.col("term_code").isin(terms)) if terms else stored
    history = as_history(untouched.select(*KEY, F.lit(0).cast("bigint").alias("from_seq"),
                                          F.lit(OPEN).alias("to_seq"), "grade"))
    event_columns = ["seq", *KEY, "is_add", "capacity", "stored_present", "stored_graded"]
    decided_parts = []
    interval_parts = []
    for number, wave in enumerate(_term_waves(requested, edges, offerings, stored, terms) or [[]]):
        in_wave = F.col("term_code").isin(wave)
        reqs_t = live.filter(in_wave | ~F.col("term_code").isin(terms) if number == 0 else in_wave)
        adds = reqs_t.filter(F.col("is_add"))
        drops = reqs_t.filter(~F.col("is_add"))
        stored_t = stored.filter(in_wave)
        # Terms of one wave never require a course whose rows another term of
        # the wave can change, so for them the wave's stored rows stand as stored.
        history_w = history if len(wave) == 1 else history.unionByName(as_history(
            stored_t.select(*KEY, F.lit(0).cast("bigint").alias("from_seq"), F.lit(OPEN).alias("to_seq"), "grade")))
        pairs = (adds.select("seq", "key_student", "key_course", "term_code")
                 .join(edges.filter(in_wave), ["key_course", "term_code"]))
        met = ((F.col("h_student") == F.col("key_student")) & (F.col("h_course") == F.col("prereq"))
               & (F.col("h_term") < F.col("term_code"))
               & (F.col("h_from") < F.col("seq")) & (F.col("seq") < F.col("h_to")))
        unmet = pairs.join(history_w, met, "left_anti").select("seq").distinct().withColumn("unmet", F.lit(True))
        adds = materialize(adds.join(unmet, "seq", "left")
                           .withColumn("prereq_ok", F.col("unmet").isNull())
                           .withColumn("eligible", F.col("prereq_ok") & F.col("has_offering") & F.col("has_student"))
                           .select("seq", *KEY, "is_add", "capacity", "has_offering", "stored_present", "stored_graded",
                                   "prereq_ok", "eligible"))
        events = adds.filter(F.col("eligible")).select(*event_columns).unionByName(drops.select(*event_columns))
        c0 = stored_t.groupBy("key_course", "term_code").agg(F.count(F.lit(1)).alias("c0"))
        # The head count never exceeds the stored rows plus the distinct students
        # who add without holding a stored row, so that sum decides whether the
        # seat limit can bind at all.
        n_adds = (events.filter("is_add").groupBy("key_course", "term_code")
                  .agg(F.countDistinct(F.when(~F.col("stored_present"), F.col("key_student"))).alias("n_adds"),
                       F.count(F.lit(1)).alias("asked")))
        load = (c0.join(n_adds, ["key_course", "term_code"], "full_outer")
                .select("key_course", "term_code", F.coalesce(F.col("c0"), F.lit(0)).alias("c0"),
                        F.coalesce(F.col("n_adds"), F.lit(0)).alias("n_adds"), F.coalesce(F.col("asked"), F.lit(0)).alias("asked")))
        load = materialize(load)  # Requests that the limit binds and all others both need it.
        sized = events.join(load, ["key_course", "term_code"], "left").fillna(0, subset=["c0", "n_adds", "asked"])
        binds = (F.col("capacity").isNotNull() & (F.col("asked") > 0)
                 & (F.col("c0") + F.col("n_adds") > F.col("capacity")))
        sized = sized.withColumn("binds", binds)
        decided = materialize(_decide_unbound(sized.filter(~F.col("binds")))
                              .unionByName(_decide_bound(sized.filter(F.col("binds")))))
        intervals = materialize(_presence_intervals(decided, stored_t))
        decisions = decided.select("seq", "status", "reason")

        # Adds that cannot be accepted: ALREADY_ENROLLED if the key exists at
        # their turn, else the first failing rule.
        blocked = adds.filter(~F.col("eligible"))
        inside = ((F.col("b.key_course") == F.col("i.key_course")) & (F.col("b.term_code") == F.col("i.term_code"))
                  & (F.col("b.key_student") == F.col("i.key_student"))
                  & (F.col("i.from_seq") < F.col("b.seq")) & (F.col("b.seq") < F.col("i.to_seq")))
        present = (blocked.alias("b").join(intervals.alias("i"), inside, "left_semi")
                   .select("seq").withColumn("present", F.lit(True)))
        blocked = blocked.join(present, "seq", "left")
        blocked_reason = (F.when(F.col("present"), F.lit("ALREADY_ENROLLED"))
                          .when(~F.col("prereq_ok"), F.lit("PREREQ_MISSING"))
                          .when(~F.col("has_offering"), F.lit("NO_OFFERING"))
                          .otherwise(F.lit("NO_STUDENT")))
        decided_parts.append(decisions)
        decided_parts.append(blocked.select("seq", F.lit("rejected").alias("status"),
                                            blocked_reason.alias("reason")))
        interval_parts.append(intervals)
        history = history.unionByName(as_history(intervals))

    # Requests that break a rule by themselves have no decision.
    judged = (req.join(reduce(DataFrame.unionByName, decided_parts), "seq", "left")
              .withColumn("status", F.coalesce("status", F.lit("rejected")))
              .withColumn("reason", F.coalesce("static_reason", "reason")))
    outcomes = cut_rows.unionByName(judged.select(*OUTCOME_COLUMNS))

    final = untouched.select(F.col("key_course").alias("course_id"), "term_code",
                             F.col("key_student").alias("student_id"), "grade")
    for part in interval_parts:
        final = final.unionByName(part.filter(F.col("to_seq") == OPEN).select(
            F.col("key_course").alias("course_id"), "term_code",
            F.col("key_student").alias("student_id"), "grade"))
    return AddDropRun(tables=tables.with_(students=students, enrollments=final),
                      outcomes=outcomes, registration=registration, requests=judged)
