"""Stable global order numbers without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead rows are range-partitioned on the full ordering key (so even one
huge file is split across tasks), numbered inside each sorted partition,
and materialized once; each partition's offset is then the running total
of the partitions before it -- a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import materialize, shuffle_partitions


def with_sequence(df: DataFrame, order_cols: list[str], name: str = "seq", offset: int = 0) -> DataFrame:
    """Add ``name``: ``offset`` plus the 1-based rank of each row by ``order_cols``.

    The ordering key must be unique.  The numbering is computed once and
    checkpointed, so retries and later reads always see the same numbers.
    """
    n_parts = shuffle_partitions(df.sparkSession)
    ranged = (df.repartitionByRange(n_parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_pos", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    # One row per partition: its size and where its positions start.
    parts = ranged.groupBy("_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_pos").alias("_seq_first"))
    parts = parts.withColumn(
        "_seq_offset",
        F.sum("_seq_n").over(Window.orderBy("_seq_part")) - F.col("_seq_n"))
    return (ranged.join(F.broadcast(parts), "_seq_part")
            .withColumn(name, F.col("_seq_offset") + F.col("_seq_pos") - F.col("_seq_first") + 1 + F.lit(offset))
            .drop("_seq_part", "_seq_pos", "_seq_n", "_seq_first", "_seq_offset"))
