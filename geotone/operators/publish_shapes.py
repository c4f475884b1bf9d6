"""Map layer refresh: trailing tones onto the published per-country rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYER_FIELDS = {"avg_tone_yesterday": "1d", "avg_tone_7d": "7d", "avg_tone_30d": "30d",
                "avg_tone_365d": "all"}
LAYER_COLUMNS = ["objectid", "iso", "country", *LAYER_FIELDS]


def refreshed_layer(layer: DataFrame, trailing: DataFrame, empty_window: float | None = 0.0) -> DataFrame:
    """Every layer row; rows whose ``iso`` is a logged country code get the four
    trailing means. A window with no events gives ``empty_window`` (0.0); one
    whose tones are all NULL gives NULL. Nothing is added or removed."""
    # One row per logged country: bounded by the boundary table.
    t = F.broadcast(trailing.withColumn("_matched", F.lit(True)))
    j = layer.join(t, layer["iso"] == t["country_code"], "left")
    cols = []
    for field, suffix in LAYER_FIELDS.items():
        new = F.col(f"avg_{suffix}")
        if empty_window is not None:
            new = F.when(F.col(f"n_{suffix}") == 0, F.lit(empty_window)).otherwise(new)
        cols.append(F.when(F.col("_matched"), new).otherwise(layer[field]).alias(field))
    return j.select(layer["objectid"], layer["iso"], layer["country"], *cols)


def map_layer_changes(layer: DataFrame, refreshed: DataFrame) -> DataFrame:
    """One row per (objectid, field) whose value the refresh changes."""
    def long_form(df, value):
        stack = F.expr("stack(4, " + ", ".join(f"'{f}', {f}" for f in LAYER_FIELDS) + f") as (field, {value})")
        return df.select("objectid", "iso", stack)
    old = long_form(layer, "old_value")
    new = long_form(refreshed, "new_value").drop("iso")
    return (old.join(new, ["objectid", "field"])
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("objectid", "iso", "field", "old_value", "new_value"))
