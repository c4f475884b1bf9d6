"""Reading the stored Parquet tables the jobs start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TABLES = ("event_lines", "feed_archives", "manifest_lines", "event_log",
          "country_shapes", "map_layer", "event_codes")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table; ``columns`` narrows the scan to what is used."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Stop the run when a required input is empty."""
    if df.isEmpty():
        raise RuntimeError(f"no {what}: the run cannot go on")
    return df
