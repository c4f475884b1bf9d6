"""Lasting shifts in a daily series: the cheapest division into stretches with a level of their own."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotone.operators.metrics import daily_tone

LEAST_DAYS = 7
SHIFT_SCHEMA = "country_code string, measure string, from_day date, to_day date, days int, level double, change double"


def segment_starts(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the segments of the cheapest division start.

    A segment costs its squared deviations from its mean plus ``3 v ln n``, v being half the mean squared step. Of
    divisions that cost the same (to 12 digits), the one with fewer segments wins, then the one that changes earlier.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    total, squares = np.concatenate([[0], values.cumsum()]), np.concatenate([[0], (values ** 2).cumsum()])
    slack = 1e-12 * max(squares[-1], penalty)
    # cost, count and following start of the best division of values[i:].
    cost, count, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        costs = np.maximum(spread, 0) + penalty + cost[ends]
        ends = ends[costs <= costs.min() + slack]
        best = ends[np.argmin(count[ends])]
        cost[i], count[i], after[i] = costs.min(), count[best] + 1, best
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def lasting_level_shifts(log: DataFrame) -> DataFrame:
    """Segments of every country's daily mean tone and daily event count, each with its level and change.

    Days without a value are skipped. A group is one country's days, which the calendar bounds.
    """
    daily = daily_tone(log).select("country_code", "day", F.explode(F.array(
        F.struct(F.lit("tone").alias("measure"), F.col("day_tone").alias("value")),
        F.struct(F.lit("events").alias("measure"), F.col("n").cast("double").alias("value")))).alias("m"))
    series = daily.select("country_code", "m.measure", "day", "m.value").where("value is not null")

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day").reset_index(drop=True)
        starts = segment_starts(group["value"].to_numpy())
        parts = [group[a:b] for a, b in zip(starts, [*starts[1:], len(group)])]
        levels = pd.Series([p["value"].mean() for p in parts])
        return pd.DataFrame({
            "country_code": group["country_code"][0], "measure": group["measure"][0],
            "from_day": [p["day"].iloc[0] for p in parts], "to_day": [p["day"].iloc[-1] for p in parts],
            "days": [len(p) for p in parts], "level": levels, "change": levels.diff()})

    return series.groupBy("country_code", "measure").applyInPandas(divide, SHIFT_SCHEMA).withColumn("change", F.nanvl("change", F.lit(None)))
