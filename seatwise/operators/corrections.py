"""Catalog lines sent again for offerings that are already stored.

The catalog load refuses such lines as duplicates.  Here they are compared
with the stored offerings, or taken as corrections of them: of all lines that
keep the catalog's rules, the last to arrive decides title, instructor and
capacity together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.catalog import OFFERING_KEY, judge_catalog_lines
from seatwise.sources.feeds import parse_course_lines, with_arrival


@dataclass(frozen=True)
class Corrections:
    course_offerings: DataFrame
    refused: DataFrame        # lines of stored offerings that break a rule, with the reason


def _lines_of_stored(course_offerings: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Judged lines of all feeds whose offering is stored, beside its stored values (``stored``)."""
    parts = [with_arrival(judge_catalog_lines(parse_course_lines(lines, numbered=False)), lines)
             .withColumn("feed", F.lit(feed)).withColumn("feed_no", F.lit(number)) for number, (feed, lines) in enumerate(feeds.items())]
    judged = parts[0]
    for part in parts[1:]:
        judged = judged.unionByName(part)
    stored = course_offerings.select(*OFFERING_KEY, F.struct("name", "instructor", "capacity").alias("stored"))
    return judged.withColumnRenamed("key_course", "course_id").join(stored, OFFERING_KEY)


def catalog_differences(course_offerings: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """For each line of a stored offering, which of its values are not the stored ones.

    ``feeds`` holds raw catalog lines by feed name.  An empty or missing field
    stands for no value; a capacity that is no integer differs from any.
    """
    def text_differs(sent: str, stored: str) -> Column:
        return F.coalesce(sent, F.lit("")) != F.coalesce(stored, F.lit(""))

    no_capacity = F.coalesce("raw_capacity", F.lit("")) == ""
    capacity_differs = (F.when(no_capacity, F.col("stored.capacity").isNotNull())
                        .otherwise(F.coalesce(F.col("capacity") != F.col("stored.capacity"), F.lit(True))))
    return _lines_of_stored(course_offerings, feeds).select(
        "feed", "file_name", "line_no", *OFFERING_KEY,
        text_differs("key_name", "stored.name").alias("title_differs"),
        text_differs("key_instructor", "stored.instructor").alias("instructor_differs"),
        capacity_differs.alias("capacity_differs"))


def correct_offerings(course_offerings: DataFrame, feeds: dict[str, DataFrame]) -> Corrections:
    """Offerings with the values of the last valid line sent for each; none is added or removed.

    Lines that arrived together count in the order of ``feeds``, then by file and line.
    """
    lines = _lines_of_stored(course_offerings, feeds)
    values = F.struct(F.col("key_name").alias("name"), F.col("key_instructor").alias("instructor"), "capacity")
    last = (lines.where(F.col("row_reason").isNull()).groupBy(*OFFERING_KEY)
            .agg(F.max_by(values, F.struct("received_at", "feed_no", "file_name", "line_no")).alias("sent")))
    corrected = course_offerings.join(last, OFFERING_KEY, "left").select(
        *OFFERING_KEY, *(F.when(F.col("sent").isNotNull(), F.col(f"sent.{c}")).otherwise(F.col(c)).alias(c)
                         for c in ("name", "instructor", "capacity")))
    refused = lines.where(F.col("row_reason").isNotNull()).select(
        "feed", "file_name", "line_no", *OFFERING_KEY, F.col("row_reason").alias("reason"))
    return Corrections(corrected, refused)
