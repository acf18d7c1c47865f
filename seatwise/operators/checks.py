"""Integrity and registration rules as table-wide checks.

Each check screens incoming feed rows or audits a stored table and returns
the offending rows with a reason code.  Audits only report; they never
delete.  All checks are joins and aggregates (semi/anti joins for
existence tests), never per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions.fields import cut_trailing_spaces, too_long, valid_student_id
from seatwise.sources.tables import Tables

OFFERING_KEY = ["course_id", "term_code"]
ENROLLMENT_KEY = ["course_id", "term_code", "student_id"]


def _null(type_name: str) -> F.Column:
    return F.lit(None).cast(type_name)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- ids, lengths, nulls -------------------------------------------------

def student_id_violations(sources: dict[str, DataFrame]) -> DataFrame:
    """Invalid student ids per source, counted by distinct text as found.

    An id first loses trailing spaces beyond nine characters; it is valid
    when it is exactly ``V00`` and six ASCII digits.  ``TOO_LONG`` when it
    is still longer than nine characters, else ``BAD_STUDENT_ID``.
    """
    parts = []
    for source, df in sources.items():
        sid = F.col("student_id")
        cut = cut_trailing_spaces(sid, schemas.STUDENT_ID_LEN)
        bad = (df.select("student_id").filter(sid.isNotNull() & ~valid_student_id(cut))
               .groupBy("student_id").agg(F.count(F.lit(1)).alias("n_rows")))
        parts.append(bad.select(
            F.lit(source).alias("source"), "student_id",
            F.when(too_long(sid, schemas.STUDENT_ID_LEN), F.lit("TOO_LONG"))
            .otherwise(F.lit("BAD_STUDENT_ID")).alias("reason"), "n_rows"))
    return _union_all(parts)


NOT_NULL_COLUMNS = [
    ("students", "student_id"), ("students", "name"), ("courses", "course_id"),
    ("course_offerings", "course_id"), ("course_offerings", "term_code"),
    ("prerequisites", "prereq"), ("prerequisites", "course_id"), ("prerequisites", "term_code"),
    ("enrollments", "course_id"), ("enrollments", "term_code"), ("enrollments", "student_id"),
]


def null_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Null rows of every column the schema declares not null (one scan per table)."""
    parts = []
    for table in schemas.TABLES:
        cols = [c for t, c in NOT_NULL_COLUMNS if t == table]
        counts = raw_tables[table].agg(*[
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
            for c in cols])).alias("s"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows"))
    return _union_all(parts)


LENGTH_LIMITS = {
    ("students", "student_id"): schemas.STUDENT_ID_LEN,
    ("students", "name"): schemas.NAME_LEN,
    ("courses", "course_id"): schemas.COURSE_ID_LEN,
    ("course_offerings", "course_id"): schemas.COURSE_ID_LEN,
    ("course_offerings", "name"): schemas.TITLE_LEN,
    ("course_offerings", "instructor"): schemas.INSTRUCTOR_LEN,
    ("prerequisites", "prereq"): schemas.COURSE_ID_LEN,
    ("prerequisites", "course_id"): schemas.COURSE_ID_LEN,
    ("enrollments", "course_id"): schemas.COURSE_ID_LEN,
    ("enrollments", "student_id"): schemas.STUDENT_ID_LEN,
}


def _long_values(df: DataFrame, table: str, column: str, limit: int) -> DataFrame:
    value = F.col(column)
    return (df.select(value.alias("value")).filter(F.col("value").isNotNull() & too_long(F.col("value"), limit))
            .groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                    F.char_length("value").cast("int").alias("n_chars"), "n_rows"))


def length_violations(raw_tables: dict[str, DataFrame], course_feed: DataFrame) -> DataFrame:
    """Values longer than their column limit, per table, column and distinct value."""
    parts = [_long_values(raw_tables[t], t, c, n) for (t, c), n in LENGTH_LIMITS.items()]
    for column, limit in (("course_id", schemas.COURSE_ID_LEN), ("name", schemas.TITLE_LEN),
                          ("instructor", schemas.INSTRUCTOR_LEN)):
        parts.append(_long_values(course_feed, "course_feed", column, limit))
    prereqs = course_feed.select(F.explode("prereqs").alias("prereq"))
    parts.append(_long_values(prereqs, "course_feed", "prereq", schemas.COURSE_ID_LEN))
    return _union_all(parts)


# --- offerings and prerequisite edges ------------------------------------

def _bad_offering(name, instructor, capacity):
    return (F.coalesce(name == "", F.lit(False)) | F.coalesce(instructor == "", F.lit(False))
            | F.coalesce(capacity < 1, F.lit(False)))


def offering_violations(offerings: DataFrame, course_feed: DataFrame) -> DataFrame:
    """Offerings with an empty title or instructor, or capacity below one."""
    stored = offerings.filter(_bad_offering(F.col("name"), F.col("instructor"), F.col("capacity"))).select(
        F.lit("stored").alias("source"), _null("string").alias("file_name"), _null("bigint").alias("line_no"),
        "course_id", "term_code")
    feed = course_feed.filter(_bad_offering(F.col("name"), F.col("instructor"), F.col("capacity"))).select(
        F.lit("course_feed").alias("source"), "file_name", "line_no", "course_id", "term_code")
    return stored.unionByName(feed).withColumn("reason", F.lit("BAD_OFFERING"))


def self_prereq_violations(prerequisites: DataFrame, course_feed: DataFrame) -> DataFrame:
    """Courses listed as their own prerequisite, stored or in the feed."""
    stored = prerequisites.filter(F.col("prereq") == F.col("course_id")).select(
        F.lit("stored").alias("source"), _null("string").alias("file_name"), _null("bigint").alias("line_no"),
        "course_id", "term_code")
    feed = (course_feed.select("file_name", "line_no", "course_id", "term_code",
                               F.explode("prereqs").alias("prereq"))
            .filter(F.col("prereq") == F.col("course_id"))
            .select(F.lit("course_feed").alias("source"), "file_name", "line_no", "course_id", "term_code"))
    return stored.unionByName(feed).withColumn("reason", F.lit("SELF_PREREQ"))


def prereq_not_offered(prerequisites: DataFrame, offerings: DataFrame, course_feed: DataFrame) -> DataFrame:
    """Prerequisite edges whose required course has no offering in any term."""
    offered = offerings.select(F.col("course_id").alias("prereq")).distinct()
    stored = (prerequisites.join(offered, "prereq", "left_anti")
              .select(F.lit("stored").alias("source"), _null("string").alias("file_name"),
                      _null("bigint").alias("line_no"), "prereq", "course_id", "term_code"))
    elements = course_feed.select("file_name", "line_no", "course_id", "term_code",
                                  F.explode("prereqs").alias("prereq"))
    feed = (elements.join(offered, "prereq", "left_anti")
            .unionByName(elements.filter(F.col("prereq") == "").join(offered, "prereq", "left_semi"))
            .select(F.lit("course_feed").alias("source"), "file_name", "line_no", "prereq",
                    "course_id", "term_code"))
    return stored.unionByName(feed).withColumn("reason", F.lit("PREREQ_NOT_OFFERED"))


def duplicate_offering_keys(course_feed: DataFrame, offerings: DataFrame) -> DataFrame:
    """Feed lines whose offering key is stored or used by an earlier feed line."""
    lines = course_feed.filter(F.col("term_code").isNotNull())
    stored_keys = offerings.select(*OFFERING_KEY).distinct().withColumn("stored", F.lit(True))
    first = lines.groupBy(*OFFERING_KEY).agg(F.min("seq").alias("first_seq"))
    judged = (lines.join(first, OFFERING_KEY).join(stored_keys, OFFERING_KEY, "left")
              .withColumn("first_seen", F.when(F.col("stored"), F.lit("stored"))
                          .when(F.col("seq") > F.col("first_seq"), F.lit("feed"))))
    return (judged.filter(F.col("first_seen").isNotNull())
            .select("file_name", "line_no", "course_id", "term_code", "first_seen",
                    F.lit("DUPLICATE_KEY").alias("reason")))


def foreign_key_violations(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows referring to a missing course, offering or student (five references)."""
    courses = raw_tables["courses"].select("course_id").distinct()
    offerings = raw_tables["course_offerings"].select(*OFFERING_KEY).distinct()
    students = raw_tables["students"].select("student_id").distinct()
    prereqs = raw_tables["prerequisites"]
    enrolls = raw_tables["enrollments"]

    def shape(df, table, reason):
        cols = {c: (F.col(c) if c in df.columns else None) for c in
                ["course_id", "term_code", "student_id", "prereq"]}
        return df.select(
            F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
            (cols["course_id"] if cols["course_id"] is not None else _null("string")).alias("course_id"),
            (cols["term_code"] if cols["term_code"] is not None else _null("int")).alias("term_code"),
            (cols["student_id"] if cols["student_id"] is not None else _null("string")).alias("student_id"),
            (cols["prereq"] if cols["prereq"] is not None else _null("string")).alias("prereq"))

    parts = [
        shape(raw_tables["course_offerings"].filter(F.col("course_id").isNotNull())
              .join(courses, "course_id", "left_anti"), "course_offerings", "NO_COURSE"),
        shape(prereqs.filter(F.col("prereq").isNotNull())
              .join(courses.withColumnRenamed("course_id", "prereq"), "prereq", "left_anti"),
              "prerequisites", "NO_COURSE"),
        shape(prereqs.filter(F.col("course_id").isNotNull() & F.col("term_code").isNotNull())
              .join(offerings, OFFERING_KEY, "left_anti"), "prerequisites", "NO_OFFERING"),
        shape(enrolls.filter(F.col("course_id").isNotNull() & F.col("term_code").isNotNull())
              .join(offerings, OFFERING_KEY, "left_anti"), "enrollments", "NO_OFFERING"),
        shape(enrolls.filter(F.col("student_id").isNotNull())
              .join(students, "student_id", "left_anti"), "enrollments", "NO_STUDENT"),
    ]
    return _union_all(parts)


# --- grades ---------------------------------------------------------------

def grade_range_violations(enrollments: DataFrame, grade_lines: DataFrame) -> DataFrame:
    """Grades outside 0..100, stored or among numeric grade-feed texts."""
    stored = (enrollments.filter(F.col("grade").isNotNull() & ~F.col("grade").between(0, 100))
              .select(F.lit("stored").alias("source"), _null("string").alias("file_name"),
                      _null("bigint").alias("line_no"), "course_id", "term_code", "student_id", "grade"))
    feed = (grade_lines.filter(F.col("is_number") & ~F.coalesce(F.col("grade").between(0, 100), F.lit(False)))
            .select(F.lit("grade_feed").alias("source"), "file_name", "line_no", "course_id",
                    "term_code", "student_id", "grade"))
    return stored.unionByName(feed).withColumn("reason", F.lit("GRADE_RANGE"))


# --- requests against the stored enrollments ------------------------------

def already_enrolled(requests: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Adds for a seat the student holds in the stored table."""
    adds = requests.filter(F.col("is_add") & F.col("term_code").isNotNull())
    stored = enrollments.select(*ENROLLMENT_KEY, F.col("grade").alias("stored_grade"))
    return (adds.join(stored, ENROLLMENT_KEY)
            .select("file_name", "line_no", "seq", "course_id", "term_code", "student_id",
                    "stored_grade", F.lit("ALREADY_ENROLLED").alias("reason")))


def graded_drops(requests: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Drops that hit a graded stored enrollment; they are skipped, not refused."""
    drops = requests.filter(~F.col("is_add") & F.col("term_code").isNotNull())
    graded = enrollments.filter(F.col("grade").isNotNull()).select(*ENROLLMENT_KEY, "grade")
    return (drops.join(graded, ENROLLMENT_KEY)
            .select("file_name", "line_no", "seq", "course_id", "term_code", "student_id", "grade",
                    F.lit("noop").alias("status"), F.lit("GRADED").alias("reason")))


# --- prerequisites ----------------------------------------------------------

def qualifying(enrollments: DataFrame) -> DataFrame:
    """Attempts that can satisfy a prerequisite: grade null or at least 50."""
    grade = F.col("grade")
    return enrollments.filter(grade.isNull() | (grade >= schemas.PASS_GRADE))


def prereq_listing(prerequisites: DataFrame) -> DataFrame:
    """Each offering's prerequisites numbered in ascending course order.

    The window is partitioned by offering; edges per offering are few and
    the catalog does not grow with the student data.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("course_id", "term_code")
    return prerequisites.select(
        "course_id", "term_code", "prereq",
        F.row_number().over(w.orderBy("prereq")).cast("int").alias("prereq_no"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("n_prereqs"))


def missing_prerequisites(seats: DataFrame, prerequisites: DataFrame, enrollments: DataFrame) -> DataFrame:
    """(seat, edge) pairs of ``seats`` (rows with an enrollment's key) not met by earlier terms of ``enrollments``."""
    edges = prerequisites.select("prereq", "course_id", "term_code").distinct()
    needs = seats.select(*ENROLLMENT_KEY).join(edges, OFFERING_KEY)
    history = qualifying(enrollments).select(
        F.col("student_id").alias("h_student"), F.col("course_id").alias("h_course"),
        F.col("term_code").alias("h_term"))
    cond = ((F.col("student_id") == F.col("h_student")) & (F.col("prereq") == F.col("h_course"))
            & (F.col("h_term") < F.col("term_code")))
    return needs.join(history, cond, "left_anti").select(*ENROLLMENT_KEY, "prereq")


def unmet_prerequisites(enrollments: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """Audit: (enrollment, edge) pairs whose prerequisite was not met before the term."""
    return missing_prerequisites(enrollments, prerequisites, enrollments).withColumn("reason", F.lit("PREREQ_MISSING"))


def prereq_diagnostics(requests: DataFrame, prerequisites: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per add request and prerequisite: SATISFIED, FAILED, CONCURRENT or NOT_TAKEN."""
    adds = requests.filter(F.col("is_add") & F.col("term_code").isNotNull()).select(
        "file_name", "line_no", "seq", "student_id", "course_id", "term_code")
    listing = prereq_listing(prerequisites.distinct()).select("course_id", "term_code", "prereq", "prereq_no")
    pairs = adds.join(listing, OFFERING_KEY)
    grade = F.col("grade")
    history = enrollments.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(grade.isNull() | (grade >= schemas.PASS_GRADE), F.col("term_code"))).alias("first_ok_term"),
        F.count(F.when(grade < schemas.PASS_GRADE, F.lit(1))).alias("n_failed"),
        F.max("term_code").alias("last_term"))
    history = history.select(F.col("student_id").alias("h_student"), F.col("course_id").alias("h_course"),
                             "attempts", "first_ok_term", "n_failed", "last_term")
    joined = pairs.join(history, (F.col("student_id") == F.col("h_student"))
                        & (F.col("prereq") == F.col("h_course")), "left")
    status = (F.when(F.col("first_ok_term") < F.col("term_code"), F.lit("SATISFIED"))
              .when(F.col("n_failed") > 0, F.lit("FAILED"))
              .when(F.col("last_term") >= F.col("term_code"), F.lit("CONCURRENT"))
              .otherwise(F.lit("NOT_TAKEN")))
    return joined.select("file_name", "line_no", "seq", "student_id", "course_id", "term_code",
                         "prereq_no", "prereq",
                         F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                         status.alias("status"))


# --- capacity -------------------------------------------------------------

def over_capacity(offerings: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Audit: offerings whose head count exceeds a non-null capacity."""
    counts = enrollments.groupBy(*OFFERING_KEY).agg(F.count(F.lit(1)).alias("enrolled"))
    return (offerings.filter(F.col("capacity").isNotNull()).join(counts, OFFERING_KEY)
            .filter(F.col("enrolled") > F.col("capacity"))
            .select("term_code", "course_id", "capacity", F.col("enrolled").cast("bigint"),
                    (F.col("enrolled") - F.col("capacity")).cast("bigint").alias("excess"),
                    F.lit("OVER_CAPACITY").alias("reason")))


def eligible_student_counts(tables: Tables, term_code: int) -> DataFrame:
    """Per offering of ``term_code``: registered students meeting every
    prerequisite and not yet holding a seat.

    No student x offering product is formed: students meeting all edges of
    an offering are found by joining their qualifying history to the edges
    and counting met edges per (offering, student); offerings without edges
    take every registered student minus those already enrolled.
    """
    offerings = tables.course_offerings.filter(F.col("term_code") == term_code).select(*OFFERING_KEY)
    edges = (tables.prerequisites.filter(F.col("term_code") == term_code)
             .select("prereq", "course_id", "term_code").distinct())
    n_edges = edges.groupBy(*OFFERING_KEY).agg(F.count(F.lit(1)).alias("n_prereqs"))
    students = tables.students.select("student_id").distinct()
    passed = (qualifying(tables.enrollments).filter(F.col("term_code") < term_code)
              .select("student_id", F.col("course_id").alias("prereq")).distinct()
              .join(students, "student_id", "left_semi"))
    met = (passed.join(edges, "prereq")
           .groupBy("course_id", "term_code", "student_id").agg(F.count(F.lit(1)).alias("met"))
           .join(n_edges, OFFERING_KEY).filter(F.col("met") == F.col("n_prereqs")))
    seated = (tables.enrollments.filter(F.col("term_code") == term_code)
              .select(*ENROLLMENT_KEY).distinct().join(students, "student_id", "left_semi"))
    with_edges = (met.join(seated, ENROLLMENT_KEY, "left_anti")
                  .groupBy(*OFFERING_KEY).agg(F.count(F.lit(1)).alias("eligible")))
    n_students = students.agg(F.count(F.lit(1))).scalar()
    seated_counts = seated.groupBy(*OFFERING_KEY).agg(F.count(F.lit(1)).alias("seated"))
    base = (offerings.join(n_edges, OFFERING_KEY, "left")
            .join(seated_counts, OFFERING_KEY, "left")
            .join(with_edges, OFFERING_KEY, "left"))
    eligible = F.when(F.col("n_prereqs").isNull(),
                      n_students - F.coalesce(F.col("seated"), F.lit(0))) \
        .otherwise(F.coalesce(F.col("eligible"), F.lit(0)))
    return base.select("course_id", "term_code",
                       F.coalesce(F.col("n_prereqs"), F.lit(0)).cast("bigint").alias("n_prereqs"),
                       eligible.cast("bigint").alias("eligible"))


# --- names ------------------------------------------------------------------

def name_conflicts(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Student ids seen under two or more names (stored name and feed names).

    Feed rows are first reduced to one row per (id, name) with its line count
    and first ``seq``, so an id with very many requests costs no more than
    its number of distinct spellings.
    """
    spellings = (requests.groupBy("student_id", F.col("student_name").alias("name"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")))
    per_id = spellings.groupBy("student_id").agg(
        F.collect_list(F.struct("name", "n", "first_seq")).alias("spellings"),
        F.min(F.struct("first_seq", "name")).alias("earliest"))
    stored = students.select("student_id", F.col("name").alias("stored_name"))
    joined = per_id.join(stored, "student_id", "left")
    reference = F.coalesce(F.col("stored_name"), F.col("earliest.name"))
    names = F.array_sort(F.array_distinct(F.filter(
        F.concat(F.transform("spellings", lambda s: s["name"]), F.array(F.col("stored_name"))),
        lambda x: x.isNotNull())))
    differing = F.aggregate(
        F.filter("spellings", lambda s: s["name"] != reference),
        F.lit(0).cast("bigint"), lambda acc, s: acc + s["n"])
    return (joined.withColumn("names", names)
            .filter(F.size("names") >= 2)
            .select("student_id", "stored_name", "names", differing.alias("n_lines")))


# Expected-result SQL (DuckDB) for the audits over the stored tables.

PREREQ_LISTING_SQL = """
SELECT course_id, term_code, prereq,
       CAST(row_number() OVER (PARTITION BY course_id, term_code ORDER BY prereq) AS INT) AS prereq_no,
       CAST(count(*) OVER (PARTITION BY course_id, term_code) AS BIGINT) AS n_prereqs
FROM (SELECT DISTINCT * FROM prerequisites)
"""

AUDIT_CAPACITY_SQL = """
SELECT o.term_code, o.course_id, o.capacity, count(*) AS enrolled, count(*) - o.capacity AS excess,
       'OVER_CAPACITY' AS reason
FROM (SELECT DISTINCT * FROM course_offerings) o
JOIN enrollments e ON e.course_id = o.course_id AND e.term_code = o.term_code
WHERE o.capacity IS NOT NULL
GROUP BY o.term_code, o.course_id, o.capacity
HAVING count(*) > o.capacity
"""

AUDIT_PREREQS_MET_SQL = """
SELECT e.course_id, e.term_code, e.student_id, p.prereq, 'PREREQ_MISSING' AS reason
FROM enrollments e
JOIN (SELECT DISTINCT * FROM prerequisites) p ON p.course_id = e.course_id AND p.term_code = e.term_code
WHERE NOT EXISTS (SELECT 1 FROM enrollments h
                  WHERE h.student_id = e.student_id AND h.course_id = p.prereq
                    AND h.term_code < e.term_code AND (h.grade IS NULL OR h.grade >= 50))
"""

CHECK_NOT_NULL_SQL = """
SELECT 'students' AS table_name, 'student_id' AS column_name, count(*) FILTER (WHERE student_id IS NULL) AS null_rows FROM students
UNION ALL SELECT 'students', 'name', count(*) FILTER (WHERE name IS NULL) FROM students
UNION ALL SELECT 'courses', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM courses
UNION ALL SELECT 'course_offerings', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM course_offerings
UNION ALL SELECT 'course_offerings', 'term_code', count(*) FILTER (WHERE term_code IS NULL) FROM course_offerings
UNION ALL SELECT 'prerequisites', 'prereq', count(*) FILTER (WHERE prereq IS NULL) FROM prerequisites
UNION ALL SELECT 'prerequisites', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM prerequisites
UNION ALL SELECT 'prerequisites', 'term_code', count(*) FILTER (WHERE term_code IS NULL) FROM prerequisites
UNION ALL SELECT 'enrollments', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM enrollments
UNION ALL SELECT 'enrollments', 'term_code', count(*) FILTER (WHERE term_code IS NULL) FROM enrollments
UNION ALL SELECT 'enrollments', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM enrollments
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'course_offerings' AS table_name, 'NO_COURSE' AS reason, course_id, term_code,
       CAST(NULL AS VARCHAR) AS student_id, CAST(NULL AS VARCHAR) AS prereq
FROM course_offerings o WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
UNION ALL
SELECT 'prerequisites', 'NO_COURSE', course_id, term_code, NULL, prereq
FROM prerequisites WHERE prereq IS NOT NULL AND prereq NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
UNION ALL
SELECT 'prerequisites', 'NO_OFFERING', course_id, term_code, NULL, prereq
FROM prerequisites p WHERE course_id IS NOT NULL AND term_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course_offerings o WHERE o.course_id = p.course_id AND o.term_code = p.term_code)
UNION ALL
SELECT 'enrollments', 'NO_OFFERING', course_id, term_code, student_id, NULL
FROM enrollments e WHERE course_id IS NOT NULL AND term_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course_offerings o WHERE o.course_id = e.course_id AND o.term_code = e.term_code)
UNION ALL
SELECT 'enrollments', 'NO_STUDENT', course_id, term_code, student_id, NULL
FROM enrollments e WHERE student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id)
"""

ELIGIBLE_STUDENT_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT student_id FROM students),
     o AS (SELECT DISTINCT course_id, term_code FROM course_offerings WHERE term_code = 202605),
     p AS (SELECT DISTINCT prereq, course_id, term_code FROM prerequisites WHERE term_code = 202605),
     np AS (SELECT course_id, term_code, count(*) AS n FROM p GROUP BY course_id, term_code)
SELECT o.course_id, o.term_code, CAST(coalesce(np.n, 0) AS BIGINT) AS n_prereqs,
       (SELECT count(*) FROM s
        WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id
                            AND e.course_id = o.course_id AND e.term_code = o.term_code)
          AND NOT EXISTS (SELECT 1 FROM p WHERE p.course_id = o.course_id AND p.term_code = o.term_code
                            AND NOT EXISTS (SELECT 1 FROM enrollments h WHERE h.student_id = s.student_id
                                              AND h.course_id = p.prereq AND h.term_code < o.term_code
                                              AND (h.grade IS NULL OR h.grade >= 50)))) AS eligible
FROM o LEFT JOIN np ON o.course_id = np.course_id AND o.term_code = np.term_code
"""
