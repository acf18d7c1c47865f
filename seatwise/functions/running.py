"""Running totals per group that stay parallel when one group holds most rows.

A window over a group puts all its rows into one task.  Here each group is cut
into blocks of its ordering number: totals run inside each block, and what
stood before a block comes from a second, small window over block totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 17


def _before(totals: DataFrame, keys: list[str], names: dict[str, str]) -> DataFrame:
    """What the blocks before each block of a group add up to."""
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    how = {"sum": F.sum, "min": F.min}
    return totals.select(*keys, "_block", *(how[kind](name).over(earlier).alias(f"_before_{name}") for name, kind in names.items()))


def with_running(rows: DataFrame, keys: list[str], order: str, sums: dict[str, Column] | None = None,
                 lowest: dict[str, Column] | None = None, block: int = BLOCK) -> DataFrame:
    """Add each row's running sums and lowest values so far, itself included.

    ``order`` is a whole number that no two rows of a group share.  Rows whose
    keys are null belong to no group and are dropped.
    """
    sums, lowest = sums or {}, lowest or {}
    kinds = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(lowest, "min")}
    cut = rows.select("*", F.floor(F.col(order) / block).alias("_block"),
                      *(value.alias(f"_{name}") for name, value in {**sums, **lowest}.items()))
    totals = cut.groupBy(*keys, "_block").agg(
        *((F.sum if kind == "sum" else F.min)(f"_{name}").alias(name) for name, kind in kinds.items()))
    inside = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = cut.join(_before(totals, keys, kinds), [*keys, "_block"])
    return joined.select(
        *rows.columns,
        *((F.sum(f"_{name}").over(inside) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in sums),
        *(F.least(F.min(f"_{name}").over(inside), f"_before_{name}").alias(name) for name in lowest))
