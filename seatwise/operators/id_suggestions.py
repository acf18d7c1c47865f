"""Which registered student a malformed student id most likely meant.

Two ids are one edit apart when a character was replaced, inserted or left out.
Then they are equal after leaving out at most one character of each, so every
id is indexed under itself and all its shorter forms.  Ids meet in an
equi-join on such a form and the name; nothing compares all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions.fields import cut_trailing_spaces, valid_student_id


def plain_name(name: Column) -> Column:
    """A name without white space and in one case, accents kept."""
    return F.upper(F.regexp_replace(name, r"(?U)\s+", ""))


def shorter_forms(text: Column) -> Column:
    """The text and every text that leaves out one of its characters, each once."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
                          lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.array_append(shorter, text))


def suggest_student_ids(requests: DataFrame, students: DataFrame) -> DataFrame:
    """One row per request with a malformed id, with the only registered student it can mean.

    A candidate has the request's name, but for case and white space, and an
    id one edit away.  ``suggested_id`` is null unless there is exactly one.
    """
    sent = cut_trailing_spaces(F.col("student_id"), schemas.STUDENT_ID_LEN)
    malformed = requests.where(~valid_student_id(sent)).select("file_name", "line_no", "student_id", "student_name")
    # Requests are sent again and again; each pair of id and name is looked up once.
    asked = malformed.select("student_id", "student_name").distinct().select(
        "student_id", "student_name", sent.alias("sent"), plain_name(F.col("student_name")).alias("plain"))
    # No stored id is long enough to be one edit from a longer one.
    near = asked.where(F.char_length("sent") <= schemas.STUDENT_ID_LEN + 1).withColumn("form", F.explode(shorter_forms(F.col("sent"))))
    known = (students.select(F.col("student_id").alias("candidate"), plain_name(F.col("name")).alias("plain"))
             .withColumn("form", F.explode(shorter_forms(F.col("candidate")))))
    found = (near.join(known, ["plain", "form"]).where(F.levenshtein("sent", "candidate") == 1)
             .groupBy("student_id", "student_name").agg(F.countDistinct("candidate").alias("n"), F.min("candidate").alias("candidate")))
    return malformed.join(found, ["student_id", "student_name"], "left").select(
        "file_name", "line_no", "student_id", "student_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("n") == 1, F.col("candidate")).alias("suggested_id"))
