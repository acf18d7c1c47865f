"""Prerequisite graph: transitive requirements and cycles.

The course graph has an edge course_id -> prereq for every prerequisite row,
whatever its term.  The closure is computed breadth-first with joins
(semi-naive: each round extends only the pairs first reached in the previous
round), so the depth stored with a pair is the length of the shortest chain.
Rounds run until no new pair appears; each round's frontier is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize


def course_edges(prerequisites: DataFrame) -> DataFrame:
    return (prerequisites.filter(F.col("course_id").isNotNull() & F.col("prereq").isNotNull())
            .select("course_id", F.col("prereq").alias("required")).distinct())


def prereq_closure(prerequisites: DataFrame) -> DataFrame:
    """(course_id, required, depth): every course reachable, with its shortest chain length."""
    edges = materialize(course_edges(prerequisites))
    step = edges.select(F.col("course_id").alias("via"), F.col("required").alias("next"))
    reached = materialize(edges.withColumn("depth", F.lit(1)))
    frontier = reached
    depth = 1
    while True:
        extended = (frontier.join(step, frontier["required"] == step["via"])
                    .select("course_id", F.col("next").alias("required"))
                    .distinct()
                    .join(reached.select("course_id", "required"), ["course_id", "required"], "left_anti"))
        depth += 1
        extended = materialize(extended.withColumn("depth", F.lit(depth)))
        if extended.isEmpty():
            break
        reached = materialize(reached.unionByName(extended))
        frontier = extended
    return reached.select("course_id", "required", F.col("depth").cast("int"))


def prereq_cycles(prerequisites: DataFrame) -> DataFrame:
    """Courses that require themselves through a chain, with the shortest cycle
    length and the smallest course id of their strongly connected group."""
    closure = prereq_closure(prerequisites)
    on_cycle = closure.filter(F.col("course_id") == F.col("required")).select(
        "course_id", F.col("depth").alias("cycle_length"))
    back = closure.select(F.col("required").alias("course_id"), F.col("course_id").alias("member"))
    mutual = (closure.select("course_id", F.col("required").alias("member"))
              .join(back, ["course_id", "member"])
              .groupBy("course_id").agg(F.min("member").alias("component")))
    return (on_cycle.join(mutual, "course_id")
            .select("course_id", F.col("cycle_length").cast("int"), "component"))


# Expected-result SQL (DuckDB): breadth-first closure with a recursive CTE, bounded by
# the number of courses (no shortest chain is longer).
PREREQ_CLOSURE_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT course_id, prereq AS required FROM prerequisites
    WHERE course_id IS NOT NULL AND prereq IS NOT NULL),
  bound AS (SELECT count(*) AS n FROM (SELECT course_id FROM edges UNION SELECT required FROM edges)),
  walk(course_id, required, depth) AS (
    SELECT course_id, required, 1 FROM edges
    UNION
    SELECT w.course_id, e.required, w.depth + 1
    FROM walk w JOIN edges e ON e.course_id = w.required
    WHERE w.depth < (SELECT n FROM bound))
SELECT course_id, required, CAST(min(depth) AS INT) AS depth FROM walk GROUP BY course_id, required
"""
