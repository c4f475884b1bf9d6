"""Ingest runs: choose feed files, clean and locate their records, upsert the log.

A run writes everything into its store: the new log version, the rejected
archives and lines (with file name and reason), the listed files that never
arrived, and a report of rows offered and committed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast
from geotone.operators.merge import LOG_COLUMNS, merge_events, upsert_events, with_stored_arrival
from geotone.operators.metrics import anchor_value
from geotone.operators.records import quarantine_bad_lines
from geotone.plans.feed import classified_records, incoming_rows, scan_feed, shape_index
from geotone.functions.times import ntz_literal
from geotone.session import new_run_dir
from geotone.sinks.publish import observed
from geotone.sinks.store import LOG_SCHEMA, Store, month_of
from geotone.sources import manifest
from geotone.sources.tables import read_table, require_rows

# Standard CAMEO root-code labels, codes 1 to 20, seeded into the code table.
CAMEO_ROOT_LABELS = [
    (1, "MAKE PUBLIC STATEMENT"), (2, "APPEAL"), (3, "EXPRESS INTENT TO COOPERATE"), (4, "CONSULT"),
    (5, "ENGAGE IN DIPLOMATIC COOPERATION"), (6, "ENGAGE IN MATERIAL COOPERATION"), (7, "PROVIDE AID"),
    (8, "YIELD"), (9, "INVESTIGATE"), (10, "DEMAND"), (11, "DISAPPROVE"), (12, "REJECT"),
    (13, "THREATEN"), (14, "PROTEST"), (15, "EXHIBIT FORCE POSTURE"), (16, "REDUCE RELATIONS"),
    (17, "COERCE"), (18, "ASSAULT"), (19, "FIGHT"), (20, "MASS VIOLENCE"),
]


def seed_event_codes(existing: DataFrame) -> DataFrame:
    """Stored codes unchanged, plus each standard code 1-20 that is absent."""
    spark = existing.sparkSession
    seed = spark.createDataFrame(CAMEO_ROOT_LABELS, "code int, description string")
    return existing.select("code", "description").unionByName(seed.join(existing, "code", "left_anti"))


def init_tables(store: Store, existing_codes: DataFrame | None = None, rebuild: bool = False) -> DataFrame:
    """Create the log, summary and code tables when absent (a rebuild drops
    them first, by writing empty versions), then seed the code labels."""
    for table in (store.log, store.summary, store.codes):
        if rebuild or not table.exists():
            table.write_empty()
    if existing_codes is not None and not rebuild:
        current = existing_codes
    else:
        current = store.codes.read()
    return store.codes.write(seed_event_codes(current))


@dataclass
class IngestResult:
    log: DataFrame
    store: Store
    report: dict = field(default_factory=dict)


def read_feed(spark: SparkSession, tables: str, store: Store, chosen: DataFrame | None, lines: bool = True,
              archives: bool = True) -> tuple[DataFrame, dict]:
    """The located records of the ``chosen`` manifest files (``None``: of every landed file), staged by
    ``run_day``, the date in their file's name.

    Listed files that never arrived and records that can't be read go to the store's
    reports and quarantine; the second value says where, and how many records were staged.
    """
    index, broadcast = shape_index(spark, tables)
    report: dict = {}
    names = oldest = None
    if chosen is not None:
        # One name per file of the run: broadcast, so the feed tables are filtered map-side.
        names = F.broadcast(chosen.select("file_name").distinct())
        oldest = chosen.agg(F.min("file_name")).first()[0]
        arrived = (read_table(spark, tables, "event_lines", ["file_name"]).join(names, "file_name", "left_semi")
                   .unionByName(read_table(spark, tables, "feed_archives", ["file_name"])
                                .join(names, "file_name", "left_semi")).distinct())
        missing = manifest.missing_feed_files(chosen, arrived)
        report["missing_files_at"] = store.write_rows(missing, "reports", "missing_files")
    scan = scan_feed(spark, tables, names, lines=lines, archives=archives, oldest=oldest)
    report["bad_archives_at"] = store.write_rows(scan.bad_archives, "quarantine", "archives")
    report["bad_lines_at"] = store.write_rows(quarantine_bad_lines(scan.records, keep_text=True)
                                              .withColumn("reason", F.lit("wrong field count")),
                                              "quarantine", "lines")
    located, offered = observed(incoming_rows(classified_records(scan.records, index, broadcast)), "offered")
    incoming = store.stage(located.withColumn("run_day", F.substring("arrival.file_name", 1, 8)), "incoming", "run_day")
    scan.release()
    report["rows_offered"] = int(offered.get["rows"])
    return incoming, report


def merge_into_log(store: Store, incoming: DataFrame, keep_days: int | None = None, note: dict | None = None) -> dict:
    """Merge one run's located records into the store's log as a new version, then drop rows with
    ``added_at`` earlier than the log's newest less ``keep_days``.

    Only months in whose id range an incoming id lies are read, and only months that change are
    written. Returns ``note`` with the run's ``new_events, updated_events`` (known ids whose counts changed) and
    ``events_before``; it is committed with the version.
    """
    version, before = store.log.versions()[-1], store.log.partitions()
    incoming = incoming.select(*LOG_COLUMNS, "arrival")
    ids = incoming.select("event_id").distinct()
    near = store.log.partitions_of(ids, version)
    # Staged, as the merge needs it twice: the log is searched once.
    known = store.stage(store.log.read_version(version, near).select(*LOG_COLUMNS, "arrival")
                        .join(bounded_broadcast(ids), "event_id", "left_semi"), "known")
    counts = F.struct("num_sources", "num_articles")
    merged = store.stage(merge_events(known.unionByName(incoming), keep_arrival=True)
                         .join(known.select("event_id", counts.alias("old")), "event_id", "left"), "merged")
    changed = F.col("old").isNotNull() & ~counts.eqNullSafe(F.col("old"))
    facts = merged.agg(F.count(F.lit(1)).alias("ids"), F.count("old").alias("known"), F.count_if(changed).alias("updated"),
                       F.max("added_at").alias("newest"), F.collect_set(month_of(F.col("added_at"))).alias("months")).first()
    # A known id keeps its time, so the merged rows' months are all that the merge changes.
    months, dropped, cut = set(facts["months"]), set(), None
    if keep_days is not None and (months or before):
        last = store.log.read_version(version, [max(before)]) if before else store.log.read_version(version)
        newest = max(t for t in (anchor_value(last), facts["newest"]) if t is not None)
        cut = newest - timedelta(days=keep_days)
        dropped = {m for m in before if m < f"{cut:%Y-%m}"}
        months |= {m for m in before if m == f"{cut:%Y-%m}"}
    rest = store.log.read_version(version, months - dropped).select(*LOG_COLUMNS, "arrival")
    new = (rest.join(bounded_broadcast(merged.select("event_id")), "event_id", "left_anti")
           .unionByName(merged.select(*LOG_COLUMNS, "arrival")))
    if cut is not None:
        new = new.where(F.col("added_at") >= ntz_literal(cut))
    note = (note or {}) | {"new_events": facts["ids"] - facts["known"], "updated_events": facts["updated"],
                           "events_before": sum(p["rows"] for p in before.values())}
    store.log.write(new, only=months | dropped, note=note)
    return note


def ingest_files(spark: SparkSession, tables: str, store: Store, n: int | None,
                 stored: DataFrame | None, lines: bool = True, archives: bool = True) -> IngestResult:
    """One batch ingest into ``store``.

    ``n`` chooses the newest ``n`` manifest files (``None``: every landed file,
    manifest not read). The run goes on from the store's own log if that has rows, and
    then reads and rewrites only the months it touches; else it starts from ``stored``
    (``None``: an empty log). The new log is written as a new version,
    replacing the old one only once complete, and returned read back.
    """
    chosen = None
    if n is not None:
        chosen = manifest.latest_files(manifest.scan_manifest(read_table(spark, tables, "manifest_lines")), n)
        require_rows(chosen, "translation-export file in the manifest")
    incoming, report = read_feed(spark, tables, store, chosen, lines, archives)
    report["files_requested"] = n
    if store.log.partitions():
        report |= merge_into_log(store, incoming)
    else:
        if stored is None:
            stored = spark.createDataFrame([], LOG_SCHEMA)
        store.log.write(upsert_events(stored, incoming.drop("run_day"), keep_arrival=True))
    report["rows_committed"] = sum(p["rows"] for p in store.log.partitions().values())
    report["log_version"] = store.log.versions()[-1]
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1) \
        .write.mode("errorifexists").text(f"{store.root}/reports/run-{report['log_version']:06d}")
    return IngestResult(store.log.read().select(*LOG_COLUMNS), store, report)


def _run(spark: SparkSession, tables: str, n: int | None, job: str, rebuild: bool = False,
         lines: bool = True, archives: bool = True, store: Store | None = None) -> DataFrame:
    """One run into ``store``, where the next run goes on, or into a fresh one."""
    store = store or Store(spark, new_run_dir(spark, job))
    codes = read_table(spark, tables, "event_codes")
    init_tables(store, None if rebuild or store.codes.exists() else codes, rebuild=rebuild)
    stored = None if rebuild else read_table(spark, tables, "event_log")
    return ingest_files(spark, tables, store, n, stored, lines, archives).log


def ingest_latest_files(spark: SparkSession, tables: str, n: int = manifest.RUN_MODES["default"],
                        store: Store | None = None) -> DataFrame:
    """Default run: the newest 1,164 manifest files into the stored log."""
    return _run(spark, tables, n, "ingest", store=store)


def ingest_hourly(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Hourly heartbeat: the newest 4 files."""
    return _run(spark, tables, manifest.RUN_MODES["hourly"], "ingest-hourly", store=store)


def ingest_daily_repair(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Daily repair: the newest 96 files."""
    return _run(spark, tables, manifest.RUN_MODES["daily_repair"], "ingest-daily", store=store)


def ingest_weekly_catchup(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Weekly catch-up: the newest 669 files."""
    return _run(spark, tables, manifest.RUN_MODES["weekly_catchup"], "ingest-weekly", store=store)


def rebuild_log_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Full rebuild: empty tables, re-seeded codes, the newest 35,040 files."""
    return _run(spark, tables, manifest.RUN_MODES["baseline"], "rebuild", rebuild=True)


def upsert_event_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every unpacked feed line (no archives) upserted into the stored log."""
    return _run(spark, tables, None, "upsert", archives=False)


def init_store(spark: SparkSession, tables: str) -> DataFrame:
    """Create the stored tables and seed the root-code labels."""
    store = Store(spark, new_run_dir(spark, "init"))
    return init_tables(store, read_table(spark, tables, "event_codes"))


def prune_log(log: DataFrame, as_of: datetime, days: int = 365) -> DataFrame:
    """Rows with ``added_at >= as_of - days``; a row on the cut is kept."""
    return log.where(F.col("added_at") >= ntz_literal(as_of - timedelta(days=days)))


def prune_store(store: Store, as_of: datetime, days: int = 365) -> None:
    """Prune the store's log: whole months before the cut are let go, only the cut's own month is rewritten."""
    cut = f"{as_of - timedelta(days=days):%Y-%m}"
    kept = prune_log(store.log.read_version(store.log.versions()[-1], [cut]), as_of, days)
    store.log.write(kept.select(*LOG_COLUMNS, "arrival"), only={m for m in store.log.partitions() if m <= cut})


def prune_event_log(spark: SparkSession, tables: str, as_of: datetime | None = None,
                    days: int = 365) -> DataFrame:
    """Retention: the log without rows older than ``days`` before ``as_of``,
    written as a new version."""
    log = read_table(spark, tables, "event_log")
    as_of = as_of if as_of is not None else anchor_value(log) or datetime.min + timedelta(days=days)
    store = Store(spark, new_run_dir(spark, "prune"))
    kept = prune_log(log, as_of, days)
    return store.log.write(with_stored_arrival(kept)).select(*LOG_COLUMNS)
