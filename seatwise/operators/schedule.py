"""In which term students can first take each course, given schedule and prerequisites.

Who starts later has fewer terms to choose from.  So each offering has a latest
entry term: everybody who enters by then can take it, nobody after.  For an
offering without prerequisites that is its own term; otherwise each
prerequisite allows the latest entry term of its earlier offerings, and the
strictest prerequisite decides.  These values are worked out for all
offerings at once, in as many rounds as the longest chain of prerequisites
has links, instead of once for every entry term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import materialize

NEVER = -(2 ** 31)


def latest_entries(course_offerings: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """(course_id, term_code, entry): the latest term to start in and still take the offering, or ``NEVER``."""
    key = ["course_id", "term_code"]
    offerings = course_offerings.select(*key).distinct()
    edges = prerequisites.select(*key, "prereq").distinct().join(offerings, key, "left_semi")
    free = offerings.join(edges, key, "left_anti").withColumn("entry", F.col("term_code"))
    # Every prerequisite with each earlier offering of its course, or with none.
    earlier = offerings.select(F.col("course_id").alias("prereq"), F.col("term_code").alias("taken"))
    choices = materialize(edges.join(earlier, (edges["prereq"] == earlier["prereq"]) & (earlier["taken"] < edges["term_code"]), "left")
                          .select(*key, edges["prereq"], "taken"))
    found = materialize(free.unionByName(edges.select(*key).distinct().withColumn("entry", F.lit(NEVER))))
    while True:
        known = found.select(F.col("course_id").alias("prereq"), F.col("term_code").alias("taken"), "entry")
        bound = (choices.join(known, ["prereq", "taken"], "left").groupBy(*key, "prereq").agg(F.max("entry").alias("entry"))
                 .groupBy(*key).agg(F.min(F.coalesce("entry", F.lit(NEVER))).alias("bound")))
        after = materialize(found.join(bound, key, "left").select(
            *key, F.coalesce("bound", "entry").alias("entry"), (F.col("bound") > F.col("entry")).alias("rose")))
        found = after.drop("rose")
        if after.where("rose").isEmpty():
            return found


def earliest_course_terms(course_offerings: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """Per entry term and course still offered: its first offering, and the first that a new student can take.

    Students pass everything and meet no limit on seats or courses a term.
    ``earliest_term`` is null where prerequisites never let them take the course.
    """
    entries = materialize(latest_entries(course_offerings, prerequisites))
    terms = [row[0] for row in entries.select("term_code").distinct().orderBy("term_code").collect()]
    before = Window.partitionBy("course_id").orderBy("term_code").rowsBetween(Window.unboundedPreceding, -1)

    def between(low: Column, high: Column) -> Column:
        """The entry terms after ``low`` up to ``high``, one row each."""
        return F.explode(F.filter(F.lit(terms).cast("array<int>"), lambda t: (t > F.coalesce(low, F.lit(NEVER))) & (t <= high)))

    # Each entry term belongs to one offering: the first at or after it, and the first that is open to it.
    offered = entries.select("course_id", F.col("term_code").alias("first_offered"), F.max("term_code").over(before).alias("low"))
    opened = entries.select("course_id", F.col("term_code").alias("earliest_term"), F.max("entry").over(before).alias("low"), "entry")
    first = offered.select(between(F.col("low"), F.col("first_offered")).alias("entry_term"), "course_id", "first_offered")
    able = opened.select(between(F.col("low"), F.col("entry")).alias("entry_term"), "course_id", "earliest_term")
    return first.join(able, ["entry_term", "course_id"], "left").select("entry_term", "course_id", "first_offered", "earliest_term")
