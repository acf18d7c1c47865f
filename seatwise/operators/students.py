"""Student registration from the add/drop feed.

Every read request line names a student, whatever its action, term or
course.  An id first loses trailing spaces beyond nine characters; it
registers when it is exactly ``V00`` and six digits, is not stored yet and
its name fits in 255 characters.  The name of the id's earliest such line
wins, kept exactly as written.  Stored students keep their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions.fields import cut_trailing_spaces, too_long, valid_student_id


@dataclass(frozen=True)
class Registration:
    students: DataFrame
    new_students: DataFrame
    log: DataFrame


def register_students(students: DataFrame, requests: DataFrame) -> Registration:
    """Register new students named in parsed add/drop requests."""
    sid = cut_trailing_spaces(F.col("student_id"), schemas.STUDENT_ID_LEN)
    name_ok = F.char_length("student_name") <= schemas.NAME_LEN
    candidates = (requests.filter(valid_student_id(sid) & name_ok)
                  .select(sid.alias("student_id"), "student_name", "seq"))
    new_students = (candidates.join(students.select("student_id"), "student_id", "left_anti")
                    .groupBy("student_id")
                    .agg(F.min(F.struct("seq", "student_name")).alias("first"))
                    .select("student_id", F.col("first.student_name").alias("name")))
    reason = (F.when(too_long(F.col("student_id"), schemas.STUDENT_ID_LEN), F.lit("TOO_LONG"))
              .when(~valid_student_id(sid), F.lit("BAD_STUDENT_ID"))
              .when(~name_ok, F.lit("TOO_LONG")))
    log = (requests.withColumn("reason", reason).filter(F.col("reason").isNotNull())
           .select("file_name", "line_no", "seq", "student_id", F.lit("rejected").alias("status"), "reason"))
    return Registration(students=students.unionByName(new_students), new_students=new_students, log=log)
