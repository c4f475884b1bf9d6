"""Merging located records into the keyed event log.

Rule for one event id: the first arrival fixes time, country, root code,
scores and URL (NULLs included); the two counts keep their maximum over all
arrivals, NULL ignored. Arrival order is stored rows first, then feed records
by ``file_name``, ``line_no`` and ``country_code`` (a point in two countries
arrives once per country, lowest code first).

Because every row carries its arrival key, merging is associative and
idempotent: batch splits, processing order and replays cannot change the log.
The aggregation combines map-side, so a hot id collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast

LOG_COLUMNS = ["event_id", "added_at", "country_code", "root_code", "tone", "goldstein",
               "num_sources", "num_articles", "source_url"]
FIXED_COLUMNS = ["added_at", "country_code", "root_code", "tone", "goldstein", "source_url"]
ARRIVAL_TYPE = "struct<origin:int,file_name:string,line_no:int,country_code:string>"
# Broadcast the touched ids of an upsert only up to this many.
MAX_BROADCAST_IDS = 2_000_000

ORIGIN_STORED = 0
ORIGIN_FEED = 1


def stored_arrival() -> Column:
    """Arrival key of a stored log row: before every feed record."""
    return F.struct(F.lit(ORIGIN_STORED).alias("origin"), F.lit(None).cast("string").alias("file_name"),
                    F.lit(None).cast("int").alias("line_no"),
                    F.lit(None).cast("string").alias("country_code"))


def feed_arrival() -> Column:
    return F.struct(F.lit(ORIGIN_FEED).alias("origin"), F.col("file_name"), F.col("line_no"),
                    F.col("country_code"))


def with_stored_arrival(log: DataFrame) -> DataFrame:
    """Stored rows, keeping an arrival key when the snapshot already has one."""
    if "arrival" in log.columns:
        return log.select(*LOG_COLUMNS, "arrival")
    return log.select(*LOG_COLUMNS, stored_arrival().alias("arrival"))


def located_arrivals(located: DataFrame) -> DataFrame:
    """Located feed records as log rows with their arrival key."""
    return located.select(*LOG_COLUMNS, feed_arrival().alias("arrival"))


def _max_count(c: str, strict_nulls: bool) -> Column:
    if strict_nulls:
        # A NULL on any arrival makes the merged count NULL.
        return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))
    return F.max(c)


def merge_events(rows: DataFrame, keep_arrival: bool = False, strict_nulls: bool = False) -> DataFrame:
    """One row per ``event_id`` by the first-arrival / maximum-count rule.

    Counts skip NULLs; ``strict_nulls=True`` instead makes a count NULL as
    soon as one arrival lacks it.
    """
    first = F.min_by(F.struct(*FIXED_COLUMNS, F.col("arrival")), F.col("arrival"))
    merged = rows.groupBy("event_id").agg(
        first.alias("first"),
        _max_count("num_sources", strict_nulls).alias("num_sources"),
        _max_count("num_articles", strict_nulls).alias("num_articles"))
    cols = [F.col("event_id")] + [F.col("first." + c).alias(c) for c in FIXED_COLUMNS[:5]] + [
        "num_sources", "num_articles", F.col("first.source_url").alias("source_url")]
    if keep_arrival:
        cols.append(F.col("first.arrival").alias("arrival"))
    return merged.select(*cols)


def merge_duplicate_events(located: DataFrame) -> DataFrame:
    """Collapse located feed records to one log row per event id."""
    return merge_events(located_arrivals(located))


def upsert_events(stored: DataFrame, incoming: DataFrame, keep_arrival: bool = False,
                  max_broadcast_ids: int = MAX_BROADCAST_IDS, strict_nulls: bool = False) -> DataFrame:
    """Insert new ids and merge known ones; stored ids not touched pass through.

    ``stored`` is a log (with or without arrival keys); ``incoming`` has log
    columns plus ``arrival``. Only the touched ids are regrouped: when their
    number is small, they are broadcast, so the stored log is filtered
    map-side instead of being shuffled.
    """
    stored = with_stored_arrival(stored)
    ids = bounded_broadcast(incoming.select("event_id").distinct(), max_broadcast_ids)
    untouched = stored.join(ids, "event_id", "left_anti")
    regrouped = merge_events(stored.join(ids, "event_id", "left_semi").unionByName(incoming),
                             keep_arrival=True, strict_nulls=strict_nulls)
    out = untouched.unionByName(regrouped)
    return out if keep_arrival else out.select(*LOG_COLUMNS)
