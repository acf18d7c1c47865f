"""Explicit schemas of the stored registrar tables and the landed feeds.

Nothing is ever inferred: every read passes one of these schemas.
"""

from pyspark.sql import types as T

STUDENTS = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

COURSES = T.StructType([
    T.StructField("course_id", T.StringType()),
])

COURSE_OFFERINGS = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("term_code", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("instructor", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

PREREQUISITES = T.StructType([
    T.StructField("prereq", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("term_code", T.IntegerType()),
])

ENROLLMENTS = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("term_code", T.IntegerType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("grade", T.IntegerType()),
])

# All three feeds land with the same shape: one row per raw CSV line.
FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TABLES = {
    "students": STUDENTS,
    "courses": COURSES,
    "course_offerings": COURSE_OFFERINGS,
    "prerequisites": PREREQUISITES,
    "enrollments": ENROLLMENTS,
}

FEEDS = ("course_feed", "add_drop_feed", "grade_feed")

# Column limits of the registrar schema, in characters.
STUDENT_ID_LEN = 9
COURSE_ID_LEN = 10
TITLE_LEN = 128
NAME_LEN = 255
INSTRUCTOR_LEN = 255

# A student id is "V00" followed by six ASCII digits.
STUDENT_ID_PATTERN = r"^V00[0-9]{6}\z"

# A grade of at least this value passes a course and satisfies a prerequisite.
PASS_GRADE = 50
