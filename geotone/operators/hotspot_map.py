"""Significant clusters of events on a grid of one-degree cells, month by month.

Every cell sends its count to its eight neighbours and itself, so a neighbourhood's total is an
ordinary sum per cell: one shuffle of at most nine rows per month and cell, without a spatial join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Standard score from which a cell counts as hot (5 %, two-sided).
HOT_SCORE = 1.96


def monthly_hotspots(log: DataFrame, points: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score per month and cell with events: ``month, cell_x, cell_y, events, z, hot, is_new``.

    ``points`` holds ``event_id, lon, lat``; events without a point on the globe don't count. ``z`` is NULL
    where it is undefined: all cells are neighbours, or all have the same count. ``is_new`` marks hot cells that
    weren't hot in the calendar month before.
    """
    placed = points.where("lon between -180 and 180 and lat between -90 and 90").join(log.select("event_id", "added_at"), "event_id")
    cells = placed.groupBy(F.trunc("added_at", "month").alias("month"), F.floor("lon").cast("int").alias("cell_x"),
                           F.floor("lat").cast("int").alias("cell_y")).agg(F.count(F.lit(1)).alias("events"))
    offsets = F.array(*[F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    own = F.when((F.col("o.dx") == 0) & (F.col("o.dy") == 0), F.col("events"))
    around = (cells.withColumn("o", F.explode(offsets))
              .groupBy("month", (F.col("cell_x") + F.col("o.dx")).alias("cell_x"), (F.col("cell_y") + F.col("o.dy")).alias("cell_y"))
              .agg(F.max(own).alias("events"), F.count(F.lit(1)).alias("k"), F.sum("events").alias("t"))
              .where(F.col("events").isNotNull()))
    months = cells.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.avg("events").alias("m"), F.stddev_pop("events").alias("s"),
                                        (F.min("events") == F.max("events")).alias("flat"))
    n, k = F.col("n"), F.col("k")
    z = (F.col("t") - k * F.col("m")) / (F.col("s") * F.sqrt((n * k - k * k) / (n - 1)))
    # One row per month of the calendar.
    scored = (around.join(F.broadcast(months), "month")
              .withColumn("z", F.when((k < n) & ~F.col("flat"), z))
              .withColumn("hot", F.coalesce(F.col("z") >= HOT_SCORE, F.lit(False))))
    earlier = Window.partitionBy("cell_x", "cell_y").orderBy("month")
    was_hot = F.lag("hot").over(earlier) & (F.lag("month").over(earlier) == F.add_months("month", -1))
    return scored.select("month", "cell_x", "cell_y", "events", "z", "hot",
                         (F.col("hot") & ~F.coalesce(was_hot, F.lit(False))).alias("is_new"))
