"""Catalog load: new courses, offerings and prerequisite edges from the catalog feed.

Every non-empty feed line gets an outcome for its offering (item 0) and one
per prerequisite field (item k).  Reasons for item 0, first that holds:
SHORT_LINE (fewer than five fields), AFTER_SHORT_LINE (after the file's
short line), BAD_VALUE (term or capacity not an integer), TOO_LONG,
BAD_OFFERING (empty title or instructor, capacity below one) and
DUPLICATE_KEY (stored, or taken by an earlier accepted line).  Item k:
NOT_LOADED (its line was refused), TOO_LONG, SELF_PREREQ, PREREQ_NOT_OFFERED
(empty, or a course with no offering in any term after the load) and
DUPLICATE_KEY.  Stored rows never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions.fields import cut_trailing_spaces, too_long
from seatwise.session import materialize
from seatwise.sources.feeds import parse_course_lines, stored_split
from seatwise.sources.tables import Tables

OFFERING_KEY = ["course_id", "term_code"]
OUTCOME_COLUMNS = ["file_name", "line_no", "item", "status", "reason"]


@dataclass(frozen=True)
class CatalogLoad:
    tables: Tables
    outcomes: DataFrame


def _status(reason: F.Column) -> F.Column:
    return F.when(reason.isNull(), F.lit("applied")).otherwise(F.lit("rejected"))


def judge_catalog_lines(parsed: DataFrame) -> DataFrame:
    """Parsed catalog lines as they would be stored (``key_*``), with the reason ``row_reason`` if a rule refuses them.

    Whether an offering's key is still free is not looked at.
    """
    row_reason = (
        F.when(F.col("n_fields") < 5, F.lit("SHORT_LINE"))
        .when(F.col("term_code").isNull() | F.col("capacity").isNull(), F.lit("BAD_VALUE"))
        .when(too_long(F.col("course_id"), schemas.COURSE_ID_LEN)
              | too_long(F.col("name"), schemas.TITLE_LEN)
              | too_long(F.col("instructor"), schemas.INSTRUCTOR_LEN), F.lit("TOO_LONG"))
        .when((F.col("name") == "") | (F.col("instructor") == "") | (F.col("capacity") < 1),
              F.lit("BAD_OFFERING")))
    return parsed.select(
        "file_name", "line_no", "seq", "prereqs",
        cut_trailing_spaces(F.col("course_id"), schemas.COURSE_ID_LEN).alias("key_course"), "term_code",
        cut_trailing_spaces(F.col("name"), schemas.TITLE_LEN).alias("key_name"),
        cut_trailing_spaces(F.col("instructor"), schemas.INSTRUCTOR_LEN).alias("key_instructor"),
        "raw_capacity", "capacity", row_reason.alias("row_reason"))


def load_catalog(tables: Tables, lines: DataFrame) -> CatalogLoad:
    """Apply a catalog feed (raw lines, copies removed) to the stored catalog."""
    lines = stored_split(lines)
    cut_rows = lines.filter("cut_off").select(
        "file_name", "line_no", F.lit(0).alias("item"),
        F.when(F.col("n_fields") < 5, F.lit("SHORT_LINE")).otherwise(F.lit("AFTER_SHORT_LINE")).alias("reason"))

    lines_judged = judge_catalog_lines(parse_course_lines(lines))

    stored_keys = tables.course_offerings.select(
        F.col("course_id").alias("key_course"), "term_code").distinct().withColumn("is_stored", F.lit(True))
    candidates = lines_judged.filter(F.col("row_reason").isNull())
    first = (candidates.join(stored_keys, ["key_course", "term_code"], "left_anti")
             .groupBy("key_course", "term_code").agg(F.min("seq").alias("first_seq")))
    judged = (lines_judged.join(first, ["key_course", "term_code"], "left")
              .withColumn("reason", F.coalesce(
                  F.col("row_reason"),
                  F.when(F.col("first_seq").isNull() | (F.col("seq") != F.col("first_seq")),
                         F.lit("DUPLICATE_KEY")))))
    judged = materialize(judged)

    accepted = judged.filter(F.col("reason").isNull())
    new_offerings = accepted.select(
        F.col("key_course").alias("course_id"), "term_code", F.col("key_name").alias("name"),
        F.col("key_instructor").alias("instructor"), "capacity")
    offerings_after = tables.course_offerings.unionByName(new_offerings)

    new_courses = (judged.select(F.col("key_course").alias("course_id"))
                   .filter(F.char_length("course_id") <= schemas.COURSE_ID_LEN)
                   .distinct()
                   .join(tables.courses, "course_id", "left_anti"))
    courses_after = tables.courses.unionByName(new_courses)

    # Prerequisite items: one per field after the fifth, numbered from 1.
    items = judged.select(
        "file_name", "line_no", "seq", "key_course", "term_code",
        F.col("reason").alias("line_reason"),
        F.posexplode("prereqs").alias("pos", "prereq"))
    items = items.withColumn("item", (F.col("pos") + 1).cast("int"))
    key_prereq = cut_trailing_spaces(F.col("prereq"), schemas.COURSE_ID_LEN)
    offered = offerings_after.select(F.col("course_id").alias("key_prereq")).distinct() \
        .withColumn("is_offered", F.lit(True))
    items = (items.withColumn("key_prereq", key_prereq)
             .join(offered, "key_prereq", "left"))
    item_reason = (
        F.when(F.col("line_reason").isNotNull(), F.lit("NOT_LOADED"))
        .when(too_long(F.col("prereq"), schemas.COURSE_ID_LEN), F.lit("TOO_LONG"))
        .when(F.col("key_prereq") == F.col("key_course"), F.lit("SELF_PREREQ"))
        .when((F.col("prereq") == "") | F.col("is_offered").isNull(), F.lit("PREREQ_NOT_OFFERED")))
    items = items.withColumn("item_reason", item_reason)
    edge_key = ["key_prereq", "key_course", "term_code"]
    stored_edges = tables.prerequisites.select(
        F.col("prereq").alias("key_prereq"), F.col("course_id").alias("key_course"), "term_code").distinct()
    edge_candidates = items.filter(F.col("item_reason").isNull())
    first_edge = (edge_candidates.join(stored_edges, edge_key, "left_anti")
                  .groupBy(*edge_key).agg(F.min(F.struct("seq", "item")).alias("first")))
    items = (items.join(first_edge, edge_key, "left")
             .withColumn("reason", F.coalesce(
                 F.col("item_reason"),
                 F.when(F.col("first").isNull()
                        | (F.col("first.seq") != F.col("seq")) | (F.col("first.item") != F.col("item")),
                        F.lit("DUPLICATE_KEY")))))
    items = materialize(items.select("file_name", "line_no", "item", *edge_key, "reason"))
    new_edges = items.filter(F.col("reason").isNull()).select(
        F.col("key_prereq").alias("prereq"), F.col("key_course").alias("course_id"), "term_code")
    prerequisites_after = tables.prerequisites.unionByName(new_edges)

    outcomes = (cut_rows
                .unionByName(judged.select("file_name", "line_no", F.lit(0).alias("item"), "reason"))
                .unionByName(items.select("file_name", "line_no", "item", "reason")))
    outcomes = outcomes.select("file_name", "line_no", F.col("item").cast("int"),
                               _status(F.col("reason")).alias("status"), "reason")
    return CatalogLoad(
        tables=tables.with_(courses=courses_after, course_offerings=offerings_after,
                            prerequisites=prerequisites_after),
        outcomes=outcomes)
