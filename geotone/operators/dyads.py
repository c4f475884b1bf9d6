"""Conflict between pairs of countries over time: episodes and answers.

A pair of countries may hold a large part of all events, so events are first brought down to one
row per pair, direction and day. What runs in order of time then has as many rows as the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast

#: Days 7 apart belong together, days 8 apart don't.
EPISODE_GAP = "180 hours"
MOST_SHIPPED = 500_000


def conflict_episodes(events: DataFrame) -> DataFrame:
    """Episodes of a pair's conflict, in either direction, with at most a week between days with events.

    ``events`` has ``source, target, day, goldstein``; ``actor_a`` is the lesser code of the two.
    """
    daily = (events.withColumn("actor_a", F.least("source", "target")).withColumn("actor_b", F.greatest("source", "target"))
             .groupBy("actor_a", "actor_b", "day")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("source") == F.col("actor_a")).alias("by_a"),
                  F.count("goldstein").alias("scored"), F.sum("goldstein").alias("score")))
    return (daily.groupBy("actor_a", "actor_b", F.session_window(F.col("day").cast("timestamp_ntz"), EPISODE_GAP))
            .agg(F.min("day").alias("started"), F.max("day").alias("ended"), F.sum("n").alias("events"),
                 F.sum("by_a").alias("events_by_a"), F.try_divide(F.sum("score"), F.sum("scored")).alias("avg_goldstein"))
            .drop("session_window"))


def conflict_responses(events: DataFrame) -> DataFrame:
    """Every event with the latest event of an earlier day from its target to its source.

    ``events`` has ``event_id, source, target, day, goldstein``. Of several on that day, the one with the greatest id counts. An
    event without one keeps its row; events within a country are left out.
    """
    events = events.where("source <> target").select("event_id", "source", "target", "day", "goldstein")
    daily = events.groupBy("source", "target", "day").agg(F.max(F.struct("event_id", "goldstein")).alias("latest")).checkpoint()
    prior = F.struct(F.col("latest.event_id"), F.col("day"), F.col("latest.goldstein"))
    # Each direction's days beside the other's: the last of the other's before a day is its answer's prior.
    both = (daily.select("source", "target", "day", F.lit(None).cast("struct<event_id:long,day:date,goldstein:double>").alias("prior"))
            .unionByName(daily.select(F.col("target").alias("source"), F.col("source").alias("target"), "day", prior.alias("prior"))))
    before = Window.partitionBy("source", "target").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    found = (both.withColumn("found", F.last("prior", ignorenulls=True).over(before))
             .where("prior is null and found is not null").select("source", "target", "day", "found"))
    return (events.join(bounded_broadcast(found, MOST_SHIPPED), ["source", "target", "day"], "left")
            .select("event_id", "source", "target", "day", F.col("found.event_id").alias("prior_event_id"),
                    F.col("found.day").alias("prior_day"), F.datediff("day", "found.day").alias("lag_days"),
                    (F.col("goldstein") - F.col("found.goldstein")).alias("goldstein_change")))
