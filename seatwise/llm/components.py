"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize


def _hang_on_least(links: DataFrame, near: DataFrame) -> DataFrame:
    """Link each ``far`` of a ``near`` node to that node's least neighbour."""
    least = near.groupBy("near").agg(F.least(F.min("far"), F.first("near")).alias("least"))
    return links.join(least, "near")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the least node reachable.  Each round hangs larger
    neighbours, then smaller ones, on the least neighbour until nothing
    changes; the number of rounds grows with the logarithm of a component's
    size.  Groups are only ever reduced to a minimum, so a hub with very many
    links needs no large group in one task.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("near"), F.least("a", "b").alias("far")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("far").alias("near"), F.col("near").alias("far")))
        larger = (_hang_on_least(both, both).where("far > near")
                  .select(F.col("far").alias("near"), F.col("least").alias("far")).where("near <> far").distinct())
        larger = materialize(larger)
        smaller = _hang_on_least(larger, larger)
        edges = materialize(
            smaller.select(F.col("far").alias("near"), F.col("least").alias("far"))
            .unionByName(smaller.select("near", F.col("least").alias("far")))
            .where("near <> far").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("near", "far").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("far").alias("node")).distinct()
    return (edges.select(F.col("near").alias("node"), F.col("far").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
