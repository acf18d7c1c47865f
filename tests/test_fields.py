"""CSV splitting of single lines against Python's csv module."""

import csv
import random

from pyspark.sql import functions as F

from seatwise.functions.fields import csv_fields
from seatwise.sources import feeds


def test_fields_equal_those_of_the_csv_module(spark):
    rng = random.Random(3)
    # Made-up lines, many with doubled, misplaced and unclosed quotes.
    lines = ["".join(rng.choice('"",,ab \'') for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", csv_fields(F.col("line")).alias("fields"))
    wrong = [(r.line, r.fields) for r in got.collect() if r.fields != next(csv.reader([r.line]))]
    assert not wrong, wrong[:5]


def test_quoted_field_of_a_million_characters(spark):
    long = "x, " * 333_333 + "y"
    quoted = '"' + long.replace("x", '""') + '"'
    lines = spark.createDataFrame([("f", i, f"ADD,{quoted},{quoted},b,5", None) for i in (1, 2)],
                                  "file_name string, line_no long, line string, received_at timestamp")
    wanted = long.replace("x", '"')
    assert [r.student_name for r in feeds.parse_add_drop_lines(lines).collect()] == [wanted] * 2
    assert [r.name for r in feeds.parse_course_lines(lines).collect()] == [wanted] * 2
    assert [r.student_id for r in feeds.parse_grade_lines(lines).collect()] == [wanted] * 2
