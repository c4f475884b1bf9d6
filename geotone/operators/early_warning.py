"""How likely a country is to escalate within a week, learned from the log's own history.

The model is a logistic regression over what is known at the end of a day: the day's tone z-score
and how often the country was flagged lately and before. It learns from days whose outcome was
known before the first day that it scores.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotone.operators.anomaly import DEFAULT_THRESHOLD

AHEAD_DAYS = 7
SCORED_DAYS = 37
FEATURES = ["depth", "scored", "flags_7d", "flags_30d", "flag_share"]


def warning_features(series: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every country-day of a z-score series with its features, known that day, and its outcome.

    ``escalated``: whether the country is flagged on one of the next seven days. Windows run over a country's
    days, which the calendar bounds.
    """
    days = series.select("country_code", "day", F.unix_date("day").alias("d"), "z",
                         F.coalesce(F.col("z") <= -threshold, F.lit(False)).cast("double").alias("flag"))
    w = Window.partitionBy("country_code").orderBy("d")
    past = w.rangeBetween(Window.unboundedPreceding, 0)
    return days.select(
        "country_code", "day",
        F.greatest(F.lit(-4.0), F.least(F.lit(4.0), -F.coalesce("z", F.lit(0.0)))).alias("depth"),
        F.col("z").isNotNull().cast("double").alias("scored"),
        F.sum("flag").over(w.rangeBetween(-6, 0)).alias("flags_7d"), F.sum("flag").over(w.rangeBetween(-29, 0)).alias("flags_30d"),
        # A few days' worth of doubt keeps young series near zero.
        (F.sum("flag").over(past) / (F.count("flag").over(past) + 30)).alias("flag_share"),
        (F.coalesce(F.max("flag").over(w.rangeBetween(1, AHEAD_DAYS)), F.lit(0.0)) > 0).alias("escalated"))


def escalation_risks(series: DataFrame, last_day: date, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``country_code, day, escalated, risk`` for the 37 days up to ``last_day``.

    ``escalated`` is NULL for the last week, whose outcome isn't known. Without a country-day to learn from, or when
    all of them ended alike, every risk is their share of escalations (0 without any).
    """
    age = F.datediff(F.lit(last_day), "day")
    rows = warning_features(series, threshold).withColumn("age", age).withColumn("label", F.col("escalated").cast("double"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    history = rows.where(F.col("age") >= SCORED_DAYS + AHEAD_DAYS).select("features", "label").cache()
    share = history.agg(F.avg("label")).first()[0] or 0.0
    latest = rows.where(F.col("age").between(0, SCORED_DAYS - 1))
    if 0 < share < 1:
        # The penalty keeps the risks near the overall share where history is short.
        model = LogisticRegression(regParam=0.02, maxIter=50).fit(history)
        # From the weights, as the fitted model holds its session, which can't be sent to tasks once a write has been observed.
        odds = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        latest = latest.withColumn("risk", 1 / (1 + F.exp(-odds)))
    else:
        latest = latest.withColumn("risk", F.lit(share))
    history.unpersist()
    return latest.select("country_code", "day", F.when(F.col("age") >= AHEAD_DAYS, F.col("escalated")).alias("escalated"), "risk")
