"""Numbering rows in a total order without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() holds the partition above these bits, the row's place below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "seq") -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order`` (which must be a total order).

    Rows are range-partitioned and sorted, checkpointed so that their places
    are fixed, and shifted by the row counts of the partitions before theirs.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", PLACE_BITS).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    within = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    # One offset row per partition.
    return (ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, within + F.col("_off") + 1).drop("_part", "_off", "_place"))
