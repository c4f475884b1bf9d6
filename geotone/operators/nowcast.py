"""Expected final event counts of recent days, from how late reports usually come in.

How many events of a day are known after k days grows by a factor that past days tell (the
chain-ladder method). A recent day's count is multiplied by the factors that it still has to go through.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expected_events(events: DataFrame, first: date, last: date) -> DataFrame:
    """``country_code, day, reported, expected`` for events with ``country_code, day, seen``.

    Only events with ``first <= day <= seen <= last`` count, where ``seen`` is the day of their first report.
    """
    span = F.datediff(F.lit(last), "day")
    counts = (events.where(F.col("day").between(F.lit(first), F.col("seen")) & (F.col("seen") <= F.lit(last)))
              .groupBy("country_code", "day", F.datediff("seen", "day").alias("lag")).agg(F.count(F.lit(1)).alias("n")))
    days = counts.groupBy("day", "lag").agg(F.sum("n").alias("n"))
    # From here on: a row per pair of days at most.
    steps = F.when(span >= 1, F.sequence(F.greatest("lag", F.lit(1)), F.greatest(span, "lag", F.lit(1))))
    factors = (days.select("lag", "n", span.alias("span"), F.explode(steps).alias("k")).where("k <= span")
               .groupBy("k").agg(F.sum("n").alias("after"), F.sum(F.when(F.col("k") > F.col("lag"), F.col("n"))).alias("before"))
               .withColumn("f", F.coalesce(F.try_divide("after", "before"), F.lit(1.0))))
    every = events.sparkSession.range(1, 1 + (last - first).days).withColumnRenamed("id", "k").join(factors, "k", "left")
    growth = every.select(F.col("k").alias("next"), F.product(F.coalesce("f", F.lit(1.0))).over(Window.orderBy(F.desc("k"))).alias("growth"))
    reported = counts.groupBy("country_code", "day").agg(F.sum("n").alias("reported"))
    return (reported.withColumn("next", span + 1).join(F.broadcast(growth), "next", "left")
            .select("country_code", "day", "reported", (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("expected")))
