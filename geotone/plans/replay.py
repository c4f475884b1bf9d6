"""Catching up after an outage: the daily runs that were missed, one after the other.

Every run goes on from the log that the run before it left in a lasting store, and its
log is committed together with its report. After a stop, the runs whose reports are there are
finished, and the replay goes on with the first one that is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.operators.merge import LOG_COLUMNS, with_stored_arrival
from geotone.plans.ingest import merge_into_log, read_feed
from geotone.plans.refresh import published_layer, refresh_all
from geotone.session import new_run_dir
from geotone.sinks.store import Store
from geotone.sources.manifest import scan_manifest
from geotone.sources.tables import read_table

KEEP_DAYS = 365
RUN_SCHEMA = "run_day string, files long, new_events long, updated_events long, pruned_events long, log_events long"


def finished_runs(store: Store) -> dict[str, int]:
    """The replayed days and the log version that each one's run left."""
    return {note["run_day"]: version for version, note in store.log.notes().items() if "run_day" in note}


def pending_runs(spark: SparkSession, tables: str, store: Store) -> tuple[dict[str, int], DataFrame | None]:
    """The listed days without a finished run, with their number of files, and those files' located records.

    The feed is read once for all of these days. A store without a log starts from the stored one.
    """
    if not store.log.partitions():
        store.log.write(with_stored_arrival(read_table(spark, tables, "event_log")))
    listed = (scan_manifest(read_table(spark, tables, "manifest_lines"))
              .withColumn("run_day", F.substring("file_name", 1, 8)))
    # One row per calendar day.
    files = {day: n for day, n in listed.groupBy("run_day").agg(F.countDistinct("file_name")).orderBy("run_day").collect()}
    done = finished_runs(store)
    todo = {day: n for day, n in files.items() if day not in done}
    if not todo:
        return {}, None
    incoming, _ = read_feed(spark, tables, store, listed.where(F.col("run_day").isin(*todo)))
    return todo, incoming


def replay_day(store: Store, day: str, files: int, incoming: DataFrame, keep_days: int = KEEP_DAYS) -> None:
    """One day's run: merge its records into the log, prune the log, and commit both with the run's report."""
    merge_into_log(store, incoming.where(F.col("run_day") == day), keep_days, {"run_day": day, "files": files})


def run_reports(store: Store) -> DataFrame:
    """One row per finished run, from the reports committed with the log's versions."""
    rows = []
    for version, note in store.log.notes().items():
        if "run_day" in note:
            left = sum(p["rows"] for p in store.log.partitions(version).values())
            pruned = note["events_before"] + note["new_events"] - left
            rows.append((note["run_day"], note["files"], note["new_events"], note["updated_events"], pruned, left))
    return store.spark.createDataFrame(rows, RUN_SCHEMA)


def replay_daily_runs(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Every listed day's run, oldest first: what it added, updated and pruned, and the events it left.

    Pass the store of a replay that was stopped to go on with it.
    """
    store = store or Store(spark, new_run_dir(spark, "replay"))
    todo, incoming = pending_runs(spark, tables, store)
    for day, files in todo.items():
        replay_day(store, day, files, incoming)
    return run_reports(store)


LAYER_SCHEMA = ("run_day string, objectid long, iso string, avg_tone_yesterday double, avg_tone_7d double, "
                "avg_tone_30d double, avg_tone_365d double")


def replay_service_days(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """The scheduled service, day after day: each run's log is merged and pruned, then the daily summary,
    the map layer and the top articles are refreshed from it. Returns the layer as every run left it.

    A run is finished once all three are published. After a stop, the last run's outputs are refreshed again from
    its own log, which gives the same rows.
    """
    store = store or Store(spark, new_run_dir(spark, "service"))
    layers, runs = store.table("map_layer"), store.table("service_runs", "run_day string, layer_version int")
    published = lambda: {day: version for day, version in runs.read_all().collect()}
    todo, incoming = pending_runs(spark, tables, store)
    merged = finished_runs(store)
    for day in sorted({*merged, *todo} - {*published()}):
        if day in todo:
            replay_day(store, day, todo[day], incoming)
            merged = finished_runs(store)
        log = store.log.read_version(merged[day]).select(*LOG_COLUMNS)
        refresh_all(store, log, published_layer(store, tables))
        runs.write(spark.createDataFrame([(day, layers.versions()[-1])], runs.schema))
    out = spark.createDataFrame([], LAYER_SCHEMA)
    for day, version in published().items():
        out = out.unionByName(layers.read_version(version).withColumn("run_day", F.lit(day)).drop("country"))
    return out
