"""Assigning the stored events to countries anew, after boundaries have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.operators import spatial
from geotone.operators.merge import LOG_COLUMNS, with_stored_arrival
from geotone.plans.feed import shape_index
from geotone.session import new_run_dir
from geotone.sinks.store import Store
from geotone.sources.tables import read_table

#: No shape reaches as far, and greater values have no cell number.
FAR = 1e6


def relocated_events(log: DataFrame, points: DataFrame, index: DataFrame, broadcast: bool) -> DataFrame:
    """``log`` with ``new_code``, the lowest code among the shapes that contain the event's point.

    It is NULL where none does. An event without a point, or with half a point, keeps its code.
    """
    known = lambda c: F.when(F.col(c).isNotNull() & ~F.isnan(c), F.greatest(F.least(F.col(c), F.lit(FAR)), F.lit(-FAR)))
    placed = log.join(points.select("event_id", known("lon").alias("lon"), known("lat").alias("lat")), "event_id", "left")
    placed = spatial.classify_points(placed, index, broadcast)
    found = F.array_min(F.transform("hits", lambda h: h["country_code"]))
    code = F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.col("country_code")).otherwise(found)
    return placed.select(*log.columns, code.alias("new_code"))


def relocate_event_log(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """The whole log with every event in the country that today's boundaries put it in.

    Events that lie in no country leave the log. The new log is a new version in the store, which goes on from its own
    log if that has events. How many events moved or left, per old and new country, goes to the store's reports. The
    run stops when no boundary has a valid code.
    """
    index, broadcast = shape_index(spark, tables)
    store = store or Store(spark, new_run_dir(spark, "relocate"))
    log = store.read_log() if store.log.partitions() else with_stored_arrival(read_table(spark, tables, "event_log"))
    points = read_table(spark, tables, "event_points", ["event_id", "lon", "lat"])
    placed = store.stage(relocated_events(log, points, index, broadcast), "relocated")
    moved = (placed.where(~F.col("country_code").eqNullSafe(F.col("new_code")))
             .groupBy("country_code", "new_code").agg(F.count(F.lit(1)).alias("events")))
    store.write_rows(moved, "reports", "relocated")
    kept = placed.where(F.col("new_code").isNotNull()).withColumn("country_code", F.col("new_code"))
    return store.log.write(kept.select(*LOG_COLUMNS, "arrival")).select(*LOG_COLUMNS)
