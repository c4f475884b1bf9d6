"""Escalation signals: tone and volume z-scores against a yearly baseline.

Time is cut into 24-hour buckets counted back from the log's newest event:
bucket 0 holds ``added_at > anchor - 1 day`` and bucket k >= 1 holds
``anchor - (k+1) days < added_at <= anchor - k days``. Buckets are aggregated
map-side first; the per-country statistics then run on at most 366 rows per
country.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.times import micros_between, ntz_literal
from geotone.operators.metrics import anchor_value, daily_tone

DAY_MICROS = 86_400 * 1_000_000
BASELINE_DAYS = 365
DEFAULT_THRESHOLD = 2.0


def day_buckets(log: DataFrame, anchor: datetime, days: int = BASELINE_DAYS) -> DataFrame:
    """Every row with its ``bucket`` number, NULL outside buckets 0..days.

    Rows outside the window are kept (as one NULL bucket per country) so the
    same aggregate also yields every country of the log.
    """
    gap = micros_between(ntz_literal(anchor), F.col("added_at"))
    bucket = F.floor(gap / F.lit(DAY_MICROS)).cast("int")
    return log.withColumn("bucket", F.when(bucket.between(0, days), bucket))


def _zscore(current, mean, sd, n):
    return F.when(current.isNotNull() & (n >= 2) & (sd != 0), (current - mean) / sd)


def tone_zscore(log: DataFrame, anchor: datetime | None = None,
                days: int = BASELINE_DAYS) -> DataFrame:
    """Last 24 hours' mean tone per country against its daily-bucket baseline."""
    if anchor is None:
        anchor = anchor_value(log)
    buckets = (day_buckets(log, anchor, days).groupBy("country_code", "bucket")
               .agg(F.avg("tone").alias("bucket_tone")))
    return zscore_from_buckets(buckets)


def zscore_from_buckets(buckets: DataFrame) -> DataFrame:
    """Z-scores from per-country bucket means ``country_code, bucket, bucket_tone``
    (bucket 0 current, 1.. baseline; a NULL bucket only marks the country)."""
    base = F.when((F.col("bucket") >= 1) & F.col("bucket_tone").isNotNull(), F.col("bucket_tone"))
    stats = buckets.groupBy("country_code").agg(
        F.max(F.when(F.col("bucket") == 0, F.col("bucket_tone"))).alias("current_tone"),
        F.count(base).cast("int").alias("baseline_days"),
        F.avg(base).alias("baseline_mean"),
        F.stddev_samp(base).alias("baseline_sd"))
    out = stats.withColumn("baseline_sd", F.when(F.col("baseline_days") >= 2, F.col("baseline_sd")))
    return out.select(
        "country_code", "current_tone", "baseline_days", "baseline_mean", "baseline_sd",
        _zscore(F.col("current_tone"), F.col("baseline_mean"), F.col("baseline_sd"),
                F.col("baseline_days")).alias("z"))


def escalations(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows whose z-score is at or below ``-threshold`` (unusually negative)."""
    return scores.where(F.col("z").isNotNull() & (F.col("z") <= -threshold))


def event_volume_zscore(log: DataFrame, anchor: datetime | None = None,
                        days: int = BASELINE_DAYS) -> DataFrame:
    """Last 24 hours' event count per country against the previous ``days``
    daily counts (empty buckets count as zero)."""
    if anchor is None:
        anchor = anchor_value(log)
    counts = (day_buckets(log, anchor, days).groupBy("country_code", "bucket")
              .agg(F.count(F.lit(1)).alias("c")))
    in_base = F.col("bucket") >= 1
    c = F.col("c").cast("decimal(38,0)")
    stats = counts.groupBy("country_code").agg(
        F.sum(F.when(F.col("bucket") == 0, F.col("c"))).alias("cur"),
        F.sum(F.when(in_base, c)).alias("s1"),
        F.sum(F.when(in_base, c * c)).alias("s2"))
    s = stats.fillna(0, ["cur", "s1", "s2"])
    n = days
    # Sample variance over n values from integer sums, exact until the final division.
    var = (F.col("s2") * F.lit(n) - F.col("s1") * F.col("s1")).cast("double") / F.lit(float(n * (n - 1)))
    sd = F.sqrt(var)
    mean = F.col("s1") / F.lit(float(n))
    return s.select(
        "country_code", F.col("cur").cast("long").alias("current_count"),
        mean.alias("baseline_mean"), sd.alias("baseline_sd"),
        F.when(sd != 0, (F.col("cur") - mean) / sd).alias("z"))


def daily_zscore_series(log: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Per country and event date: that day's mean tone against the country's
    daily means on the previous ``days`` dates."""
    per_day = daily_tone(log).withColumn("d", F.unix_date("day"))
    w = Window.partitionBy("country_code").orderBy("d").rangeBetween(-days, -1)
    base = F.col("day_tone")
    out = per_day.select(
        "country_code", "day", "day_tone",
        F.count(base).over(w).cast("int").alias("baseline_days"),
        F.avg(base).over(w).alias("baseline_mean"),
        F.stddev_samp(base).over(w).alias("baseline_sd"))
    out = out.withColumn("baseline_sd", F.when(F.col("baseline_days") >= 2, F.col("baseline_sd")))
    return out.withColumn("z", _zscore(F.col("day_tone"), F.col("baseline_mean"),
                                       F.col("baseline_sd"), F.col("baseline_days")))


def escalation_backtest(series: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every flagged country-day; ``new_run`` when the previous date was not flagged."""
    flagged = escalations(series, threshold)
    w = Window.partitionBy("country_code").orderBy("day")
    prev = F.lag("day").over(w)
    return flagged.select(
        "country_code", "day", "day_tone", "baseline_mean", "z",
        (prev.isNull() | (F.datediff("day", prev) != 1)).alias("new_run"))
