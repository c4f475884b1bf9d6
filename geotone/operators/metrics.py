"""Country metrics over the event log: summaries, trailing and rolling tone.

Every report is a partial (map-side) aggregate followed by one small shuffle
on its grouping key; windows run on pre-aggregated daily rows, whose number
per country is bounded by the calendar, not by event volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.times import calendar_day, days_before, ntz_literal

SUMMARY_COLUMNS = ["country_code", "summary_type", "summary_date", "avg_tone", "event_count",
                   "avg_goldstein"]
TRAILING_WINDOWS = (1, 7, 30)


def latest_event_time(log: DataFrame) -> DataFrame:
    """One row: the newest ``added_at`` over all countries, and the row count."""
    return log.agg(F.max("added_at").alias("anchor"), F.count(F.lit(1)).alias("events"))


def anchor_value(log: DataFrame) -> datetime | None:
    """The newest ``added_at`` as a value, so later filters are literals that
    reach the Parquet scan."""
    return log.agg(F.max("added_at").alias("anchor")).first()["anchor"]


def daily_summary(log: DataFrame) -> DataFrame:
    """Per calendar date and country: mean tone, row count, mean Goldstein."""
    return (log.groupBy(calendar_day(F.col("added_at")).alias("summary_date"), "country_code")
            .agg(F.avg("tone").alias("avg_tone"), F.count(F.lit(1)).alias("event_count"),
                 F.avg("goldstein").alias("avg_goldstein"))
            .select("country_code", F.lit("daily").alias("summary_type"), "summary_date",
                    "avg_tone", "event_count", "avg_goldstein"))


def _window_aggs(anchor: Column, days: int, suffix: str) -> list[Column]:
    inside = F.col("added_at") > days_before(anchor, days)
    return [F.count(F.when(inside, F.lit(1))).alias(f"n_{suffix}"),
            F.avg(F.when(inside, F.col("tone"))).alias(f"avg_{suffix}")]


def trailing_tone(log: DataFrame, anchor: datetime | None = None,
                  windows: tuple[int, ...] = TRAILING_WINDOWS) -> DataFrame:
    """Mean tone per country over the last N days before the anchor (lower
    edge excluded) and over all history, in one conditional aggregate."""
    if anchor is None:
        anchor = anchor_value(log)
    a = ntz_literal(anchor)
    aggs = []
    for d in windows:
        aggs += _window_aggs(a, d, f"{d}d")
    aggs += [F.count(F.lit(1)).alias("n_all"), F.avg("tone").alias("avg_all")]
    return log.groupBy("country_code").agg(*aggs)


def trailing_tone_bounded(log: DataFrame, anchor: datetime | None = None,
                          days: int = 365) -> DataFrame:
    """Mean tone per country over the last ``days`` days; old-only countries get 0 rows."""
    if anchor is None:
        anchor = anchor_value(log)
    return log.groupBy("country_code").agg(
        *_window_aggs(ntz_literal(anchor), days, f"{days}d"))


def daily_tone(log: DataFrame) -> DataFrame:
    """Per country and date: rows, non-NULL tone count and tone sum, and mean."""
    return (log.groupBy("country_code", calendar_day(F.col("added_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("tone").alias("n_tone"),
                 F.sum("tone").alias("sum_tone"), F.avg("tone").alias("day_tone")))


def daily_tone_rolling(log: DataFrame, days: int = 7) -> DataFrame:
    """Moving mean tone over the ``days`` dates ending on each event date."""
    per_day = daily_tone(log).withColumn("d", F.unix_date("day"))
    w = Window.partitionBy("country_code").orderBy("d").rangeBetween(-(days - 1), 0)
    return per_day.select(
        "country_code", "day",
        F.sum("n").over(w).alias(f"n_{days}d"),
        F.try_divide(F.sum("sum_tone").over(w), F.sum("n_tone").over(w)).alias(f"avg_tone_{days}d"))


def summary_rollup(log: DataFrame) -> DataFrame:
    """Totals per country and month, per country, and overall (a ROLLUP)."""
    month = F.trunc(calendar_day(F.col("added_at")), "month").alias("month")
    r = log.rollup("country_code", month).agg(
        F.count(F.lit(1)).alias("events"), F.avg("tone").alias("avg_tone"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "country_month").when(F.col("gid") == 1, "country")
             .otherwise("all"))
    return r.select(level.alias("level"), "country_code", "month", "events", "avg_tone")


def root_code_mix_daily(log: DataFrame) -> DataFrame:
    """Events per day, country and root code, with the share of that day's events."""
    counts = (log.groupBy(calendar_day(F.col("added_at")).alias("day"), "country_code", "root_code")
              .agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("day", "country_code")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(w))


def event_breakdown(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Events per country and root code, with the stored code label."""
    counts = log.groupBy("country_code", "root_code").agg(F.count(F.lit(1)).alias("events"))
    labels = codes.select(F.col("code").alias("root_code"), "description")
    # The code table is a fixed lookup of a few dozen rows.
    return (counts.join(F.broadcast(labels), "root_code", "left")
            .select("country_code", "root_code", "description", "events"))


def country_day_heatmap(log: DataFrame, anchor: datetime | None = None, days: int = 30) -> DataFrame:
    """Events per country and UTC hour of day over the last ``days`` days (lower edge
    excluded): 24 rows for every country with an event in the window."""
    anchor = anchor if anchor is not None else anchor_value(log)
    hour = F.hour("added_at")
    counts = (log.where(F.col("added_at") > days_before(ntz_literal(anchor), days)).groupBy("country_code")
              .agg(F.array(*[F.count(F.when(hour == h, 1)) for h in range(24)]).alias("hours")))
    return counts.select("country_code", F.posexplode("hours").alias("hour", "events"))


def tone_trend_forecast(log: DataFrame, anchor: datetime | None = None,
                        days: int = 30) -> DataFrame:
    """Least-squares line through the last ``days`` daily mean tones per country,
    and its value one day after the anchor date."""
    if anchor is None:
        anchor = anchor_value(log)
    anchor_day = F.to_date(ntz_literal(anchor))
    per_day = daily_tone(log).withColumn("x", F.datediff("day", anchor_day).cast("double"))
    recent = F.col("day_tone").isNotNull() & (F.col("x") >= -(days - 1)) & (F.col("x") <= 0)
    y = F.when(recent, F.col("day_tone"))
    x = F.when(recent, F.col("x"))
    fit = per_day.groupBy("country_code").agg(
        F.count(y).cast("int").alias("days_used"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"))
    ok = F.col("days_used") >= 2
    return fit.select(
        "country_code", "days_used", F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("intercept") + F.col("slope")).alias("forecast"))


def ewma_tone_baseline(log: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted daily tone per country, updated day by day.

    The recurrence runs in pandas per country over that country's daily means
    (one row per calendar date, so a group is bounded by the calendar).
    """
    per_day = daily_tone(log).where(F.col("day_tone").isNotNull()) \
        .select("country_code", "day", "day_tone")

    def run(pdf):
        pdf = pdf.sort_values("day")
        out, prev = [], None
        for v in pdf["day_tone"].to_numpy():
            prev = v if prev is None else alpha * v + (1.0 - alpha) * prev
            out.append(prev)
        pdf["ewma"] = out
        return pdf

    return per_day.groupBy("country_code").applyInPandas(
        run, "country_code string, day date, day_tone double, ewma double")


def reputable_share_daily(log: DataFrame) -> DataFrame:
    """Per country and date: events, events whose URL is whitelisted, and their share."""
    from geotone.functions.text import flag_reputable
    flagged = log.select("country_code", calendar_day(F.col("added_at")).alias("day"),
                         flag_reputable(F.col("source_url")).alias("rep"))
    return (flagged.groupBy("country_code", "day")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("rep").cast("long").alias("reputable_events"))
            .withColumn("share", F.col("reputable_events") / F.col("events")))


def tone_goldstein_correlation(log: DataFrame) -> DataFrame:
    """Per country: rows with both scores and the Pearson correlation of tone and
    Goldstein score (NULL below two rows or without spread)."""
    both = log.where(F.col("tone").isNotNull() & F.col("goldstein").isNotNull())
    return (both.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("n"), F.corr("tone", "goldstein").alias("correlation")))
