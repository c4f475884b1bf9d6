"""Physical plans: map-side combining, broadcast lookups, skew-safe results."""

import collections
import datetime as dt
import math

from pyspark.sql import functions as F
from geotone.operators.merge import located_arrivals, merge_events, upsert_events

LOCATED = ("event_id bigint, added_at timestamp_ntz, country_code string, root_code int, tone double, "
           "goldstein double, num_sources bigint, num_articles bigint, source_url string, "
           "file_name string, line_no int")
T = dt.datetime(2026, 3, 1)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_combines_before_the_shuffle(spark):
    rows = [(i % 3, T, "AA", 14, 1.0, 1.0, i, i, "u", f"f{i}", i) for i in range(30)]
    p = plan(merge_events(located_arrivals(spark.createDataFrame(rows, LOCATED))))
    assert "partial_min_by" in p and "partial_max" in p


def test_small_upsert_filters_the_stored_log_map_side(spark):
    stored = spark.range(1000).select(
        F.col("id").alias("event_id"), F.lit(T).cast("timestamp_ntz").alias("added_at"),
        F.lit("AA").alias("country_code"), F.lit(14).alias("root_code"), F.lit(1.0).alias("tone"),
        F.lit(1.0).alias("goldstein"), F.lit(1).cast("long").alias("num_sources"),
        F.lit(1).cast("long").alias("num_articles"), F.lit("u").alias("source_url"))
    incoming = located_arrivals(spark.createDataFrame([(5, T, "AA", 14, 1.0, 1.0, 9, 9, "u", "f", 1)], LOCATED))
    p = plan(upsert_events(stored, incoming))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
