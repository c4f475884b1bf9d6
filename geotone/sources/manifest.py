"""The feed's master file listing and the choice of files for a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.text import TRANSLATION_EXPORT_MARKER, last_path_segment, last_token

# Presets of the run modes: files per run (one file per 15 minutes).
RUN_MODES = {
    "hourly": 4,
    "daily_repair": 96,
    "weekly_catchup": 669,
    "default": 1164,
    "baseline": 35040,
}


def filter_manifest(lines: DataFrame, marker: str = TRANSLATION_EXPORT_MARKER) -> DataFrame:
    """Listing lines that contain ``marker`` (case-sensitive)."""
    return lines.where(F.col("line").contains(marker))


def scan_manifest(lines: DataFrame, marker: str = TRANSLATION_EXPORT_MARKER) -> DataFrame:
    """One row per listing line naming a translation-export file: ``url, file_name``.

    The marker test is case-sensitive; the URL is the line's last token and the
    file name its last path segment. Repeated lines stay repeated.
    """
    url = last_token(F.col("line"))
    return (filter_manifest(lines, marker)
            .select(url.alias("url"))
            .select("url", last_path_segment(F.col("url")).alias("file_name")))


def latest_files(manifest: DataFrame, n: int = RUN_MODES["default"]) -> DataFrame:
    """The newest ``n`` listed files by file name, numbered oldest first.

    Only ``n`` rows survive the top-k step, so the final numbering works on a
    bounded set. Repeated entries count as separate rows.
    """
    if n < 1:
        raise ValueError("the number of files must be at least 1")
    newest = manifest.orderBy(F.col("file_name").desc(), F.col("url").desc()).limit(n)
    order = Window.orderBy("file_name", "url")
    return newest.select(F.row_number().over(order).cast("int").alias("position"),
                         "url", "file_name")


def select_backfill(manifest: DataFrame, mode: str) -> DataFrame:
    """``latest_files`` with the file count of a named run mode."""
    return latest_files(manifest, RUN_MODES[mode])


def missing_feed_files(manifest: DataFrame, arrived_names: DataFrame) -> DataFrame:
    """Listed files that never arrived: ``file_name`` and its least URL."""
    listed = manifest.groupBy("file_name").agg(F.min("url").alias("url"))
    return listed.join(arrived_names, "file_name", "left_anti").select("file_name", "url")
