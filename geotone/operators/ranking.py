"""Recent events and the top-articles ranking ("news waterfall").

Deduplication keeps the lowest event id per (country, URL) with a map-side
``min`` over a struct led by the id, so a URL shared by many events collapses
before the shuffle. Ranking is ``row_number() <= k`` per group, which Spark
plans with a partial window-group limit before the shuffle, so a busy
country sends only its local top k rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.text import REPUTABLE_DOMAINS, flag_reputable
from geotone.functions.times import calendar_day, days_before, ntz_literal

TOP_K = 5


def recent_events(log: DataFrame, now: datetime, days: int = 1) -> DataFrame:
    """Rows with ``added_at >= now - days``; the edge is included, no upper bound."""
    cutoff = days_before(ntz_literal(now), days)
    return log.where(F.col("added_at") >= cutoff)


def with_reputable(df: DataFrame, domains=REPUTABLE_DOMAINS, match: str = "anywhere") -> DataFrame:
    return df.withColumn("is_reputable", flag_reputable(F.col("source_url"), domains, match))


def dedupe_articles(recent: DataFrame, keys=("country_code",), domains=REPUTABLE_DOMAINS,
                    match: str = "anywhere") -> DataFrame:
    """One row per key and URL (NULL URLs form one group): the lowest event id."""
    payload = F.struct("event_id", "root_code", "num_sources", "num_articles")
    first = (recent.groupBy(*keys, "source_url").agg(F.min(payload).alias("p"))
             .select(*keys, "source_url", "p.*"))
    return with_reputable(first, domains, match)


def rank_articles(deduped: DataFrame, keys=("country_code",), k: int = TOP_K,
                  reputable_first: bool = True) -> DataFrame:
    """The first ``k`` rows per key: reputable first, then most sources
    (NULL last), then lowest id; numbered ``rank`` 1..k."""
    order = ([F.col("is_reputable").desc()] if reputable_first else []) + [
        F.col("num_sources").desc_nulls_last(), F.col("event_id").asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (deduped.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def order_articles(deduped: DataFrame) -> DataFrame:
    """Articles sorted by country, reputable first, most sources (NULL last), lowest id."""
    return deduped.orderBy(F.col("country_code").asc(), F.col("is_reputable").desc(),
                           F.col("num_sources").desc_nulls_last(), F.col("event_id").asc())


def top_articles(log: DataFrame, now: datetime, k: int = TOP_K, domains=REPUTABLE_DOMAINS,
                 match: str = "anywhere", reputable_only: bool = False) -> DataFrame:
    """Top ``k`` article links per country among the last 24 hours' events."""
    deduped = dedupe_articles(recent_events(log, now), domains=domains, match=match)
    if reputable_only:
        deduped = deduped.where(F.col("is_reputable") == 1)
    return rank_articles(deduped, k=k, reputable_first=not reputable_only)


def published_articles(ranked: DataFrame) -> DataFrame:
    """Top articles under their published column names."""
    return ranked.select("country_code", "rank", F.col("source_url").alias("sourceurl"),
                         F.col("num_articles").alias("numarticles"),
                         F.col("num_sources").alias("numsources"),
                         F.col("root_code").alias("eventrootcode"), "is_reputable")


def top_articles_daily(log: DataFrame, k: int = TOP_K, domains=REPUTABLE_DOMAINS) -> DataFrame:
    """The top ``k`` links per country for every calendar date in the log."""
    dated = log.withColumn("day", calendar_day(F.col("added_at")))
    deduped = dedupe_articles(dated, keys=("day", "country_code"), domains=domains)
    ranked = rank_articles(deduped, keys=("day", "country_code"), k=k)
    return ranked.select("day", "country_code", "rank", "event_id", "source_url", "num_sources",
                         "is_reputable")
