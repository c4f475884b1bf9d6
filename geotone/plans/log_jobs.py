"""Report jobs over the stored event log (and the published map layer).

Trailing windows count back from the log's newest event, found first with one
aggregate; the filters built from it are literals, so they reach the Parquet
scan. The top-articles jobs take ``now`` as an argument (the scheduled run
uses the wall clock); here it defaults to the same anchor.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.functions.text import flag_reputable as _flag
from geotone.operators import (
    anomaly,
    early_warning,
    graph,
    hotspot_map,
    level_shifts,
    metrics,
    ranking,
    sketches,
)
from geotone.operators.merge import LOG_COLUMNS
from geotone.operators.publish_shapes import map_layer_changes as _layer_changes
from geotone.operators.publish_shapes import refreshed_layer
from geotone.sinks import publish
from geotone.sources.tables import read_table


def _log(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "event_log", columns or LOG_COLUMNS)


def _now(log: DataFrame, now: datetime | None) -> datetime:
    return now if now is not None else metrics.anchor_value(log)


def latest_event_time(spark: SparkSession, root: str) -> DataFrame:
    return metrics.latest_event_time(_log(spark, root, ["added_at"]))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_summary(_log(spark, root))


def trailing_tone(spark: SparkSession, root: str) -> DataFrame:
    return metrics.trailing_tone(_log(spark, root, ["country_code", "added_at", "tone"]))


def trailing_tone_bounded(spark: SparkSession, root: str) -> DataFrame:
    return metrics.trailing_tone_bounded(_log(spark, root, ["country_code", "added_at", "tone"]))


def daily_tone_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_tone_rolling(_log(spark, root, ["country_code", "added_at", "tone"]), 7)


def summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    return metrics.summary_rollup(_log(spark, root, ["country_code", "added_at", "tone"]))


def root_code_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.root_code_mix_daily(_log(spark, root, ["country_code", "added_at", "root_code"]))


def event_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return metrics.event_breakdown(_log(spark, root, ["country_code", "root_code"]),
                                   read_table(spark, root, "event_codes"))


def country_day_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """When each country's events of the last 30 days happened, by hour of day."""
    return metrics.country_day_heatmap(_log(spark, root, ["country_code", "added_at"]))


def tone_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return metrics.tone_trend_forecast(_log(spark, root, ["country_code", "added_at", "tone"]))


def ewma_tone_baseline(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    return metrics.ewma_tone_baseline(_log(spark, root, ["country_code", "added_at", "tone"]), alpha)


def recent_events(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    log = _log(spark, root)
    return ranking.recent_events(log, _now(log, now))


def flag_reputable(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root, ["event_id", "source_url"]).select(
        "event_id", _flag(F.col("source_url")).alias("is_reputable"))


def dedupe_articles(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    log = _log(spark, root)
    d = ranking.dedupe_articles(ranking.recent_events(log, _now(log, now)))
    return d.select("event_id", "country_code", "source_url", "root_code", "num_sources",
                    "num_articles", "is_reputable")


def top_articles(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Top five links per country from the last 24 hours, published names."""
    log = _log(spark, root)
    return ranking.published_articles(ranking.top_articles(log, _now(log, now)))


def reputable_only_articles(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    log = _log(spark, root)
    ranked = ranking.top_articles(log, _now(log, now), reputable_only=True)
    return ranking.published_articles(ranked).drop("is_reputable")


def top_articles_daily(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_articles_daily(_log(spark, root))


def export_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return publish.export_daily_summary(daily_summary(spark, root))


def export_top_articles(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return publish.export_top_articles(top_articles(spark, root, now))


def source_host_share(spark: SparkSession, root: str) -> DataFrame:
    return sketches.source_host_share(_log(spark, root, ["country_code", "source_url"]))


def tone_zscore(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.tone_zscore(_log(spark, root, ["country_code", "added_at", "tone"]))


def escalations(spark: SparkSession, root: str, threshold: float = anomaly.DEFAULT_THRESHOLD) -> DataFrame:
    return anomaly.escalations(tone_zscore(spark, root), threshold)


def event_volume_zscore(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.event_volume_zscore(_log(spark, root, ["country_code", "added_at"]))


def daily_zscore_series(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.daily_zscore_series(_log(spark, root, ["country_code", "added_at", "tone"]))


def escalation_backtest(spark: SparkSession, root: str,
                        threshold: float = anomaly.DEFAULT_THRESHOLD) -> DataFrame:
    return anomaly.escalation_backtest(daily_zscore_series(spark, root), threshold)


def tone_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.tone_percentiles(_log(spark, root, ["country_code", "tone"]))


def approx_tone_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_tone_quantiles(_log(spark, root, ["country_code", "tone"]))


def approx_distinct_urls_daily(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_urls_daily(_log(spark, root, ["country_code", "added_at", "source_url"]))


def approx_distinct_hosts_30d(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_hosts(_log(spark, root, ["country_code", "added_at", "source_url"]))


def heavy_hitter_urls(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_urls(_log(spark, root, ["source_url"]))


def linked_country_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.linked_country_groups(_log(spark, root, ["country_code", "source_url"]))


def countries_with_events(spark: SparkSession, root: str) -> DataFrame:
    """Map layer rows whose code occurs in the log."""
    codes = _log(spark, root, ["country_code"]).distinct()
    layer = read_table(spark, root, "map_layer", ["objectid", "iso"])
    # The distinct codes are bounded by the boundary table.
    return layer.join(F.broadcast(codes), layer["iso"] == codes["country_code"], "left_semi")


def refresh_map_layer_values(spark: SparkSession, root: str) -> DataFrame:
    """The map layer with trailing tones written onto rows of logged countries."""
    return refreshed_layer(read_table(spark, root, "map_layer"), trailing_tone(spark, root))


def map_layer_changes(spark: SparkSession, root: str) -> DataFrame:
    layer = read_table(spark, root, "map_layer")
    return _layer_changes(layer, refreshed_layer(layer, trailing_tone(spark, root)))


def reputable_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.reputable_share_daily(_log(spark, root, ["country_code", "added_at", "source_url"]))


def tone_goldstein_correlation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.tone_goldstein_correlation(_log(spark, root, ["country_code", "tone", "goldstein"]))


def monthly_hotspot_map(spark: SparkSession, root: str) -> DataFrame:
    """Where events cluster significantly, month by month, and which clusters are new."""
    return hotspot_map.monthly_hotspots(_log(spark, root, ["event_id", "added_at"]),
                                        read_table(spark, root, "event_points", ["event_id", "lon", "lat"]))


def escalation_early_warning(spark: SparkSession, root: str) -> DataFrame:
    """How likely each country was, or is, to escalate within a week, on the latest 37 days."""
    log = _log(spark, root, ["country_code", "added_at", "tone"])
    # A row per country and day, read by the model's every pass.
    series = anomaly.daily_zscore_series(log).checkpoint()
    newest = metrics.anchor_value(log)
    return early_warning.escalation_risks(series, newest.date() if newest else date.min)


def lasting_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When a country's usual tone or number of events changed for good."""
    return level_shifts.lasting_level_shifts(_log(spark, root, ["country_code", "added_at", "tone"]))
