"""Jobs over the landed feed: listing, unpacking, parsing, locating, reports.

Each job takes a session and the folder holding the stored tables, and
returns its result as a DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast
from geotone.functions.times import feed_date, parse_feed_time, seconds_between
from geotone.operators import dyads, hotspots, nowcast, records
from geotone.operators.merge import LOG_COLUMNS, merge_events
from geotone.plans.feed import classified_records, incoming_rows, located_records, scan_feed, shape_index
from geotone.sources import archives, manifest
from geotone.sources.boundaries import scan_boundaries as _scan_boundaries
from geotone.session import new_run_dir
from geotone.sinks.store import Store
from geotone.sources.tables import read_table, require_rows


def scan_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Translation-export files named by the master listing."""
    return manifest.scan_manifest(read_table(spark, root, "manifest_lines"))


def latest_files(spark: SparkSession, root: str, n: int = manifest.RUN_MODES["default"]) -> DataFrame:
    """The newest ``n`` listed files, oldest first."""
    return manifest.latest_files(scan_manifest(spark, root), n)


def arrived_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names of files that arrived, unpacked or still zipped."""
    lines = read_table(spark, root, "event_lines", ["file_name"])
    zips = read_table(spark, root, "feed_archives", ["file_name"])
    return lines.unionByName(zips).distinct()


def missing_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files that never arrived."""
    return manifest.missing_feed_files(scan_manifest(spark, root), arrived_names(spark, root))


def scan_event_archives(spark: SparkSession, root: str) -> DataFrame:
    """First-member lines of the landed archives."""
    arch = read_table(spark, root, "feed_archives", ["file_name", "content"])
    return archives.scan_event_archives(archives.unpack_archives(arch))


def quarantine_bad_archives(spark: SparkSession, root: str) -> DataFrame:
    """Landed archives that cannot be read, written to a quarantine folder."""
    arch = read_table(spark, root, "feed_archives", ["file_name", "content"])
    store = Store(spark, new_run_dir(spark, "quarantine"))
    path = store.write_rows(archives.quarantine_bad_archives(archives.unpack_archives(arch)),
                            "quarantine", "archives")
    return spark.read.parquet(path)


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """All feed records, split and typed."""
    return records.parse_event_lines(scan_feed(spark, root).records)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed records of the wrong width, written with their text to a quarantine table."""
    store = Store(spark, new_run_dir(spark, "quarantine"))
    path = store.write_rows(records.quarantine_bad_lines(scan_feed(spark, root).records, keep_text=True),
                            "quarantine", "lines")
    return spark.read.parquet(path).select("file_name", "line_no", "field_count")


def clean_conflict_events(spark: SparkSession, root: str) -> DataFrame:
    """Conflict events with an id, a time and coordinates."""
    return records.clean_conflict_events(parse_event_lines(spark, root))


def scan_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Country shapes with a valid code, as parts and rings; stops when none remains."""
    return require_rows(_scan_boundaries(read_table(spark, root, "country_shapes")),
                        "country shape with a valid two-letter code")


def _classified(spark: SparkSession, root: str, lines: bool = True) -> DataFrame:
    index, broadcast = shape_index(spark, root)
    return classified_records(scan_feed(spark, root, lines=lines).records, index, broadcast)


def locate_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean conflict events with every valid-coded shape strictly containing them."""
    return located_records(_classified(spark, root)).select(
        "file_name", "line_no", "event_id", "shape_id", "country_code")


def merge_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Located feed records collapsed to one row per event id."""
    return merge_events(incoming_rows(_classified(spark, root))).select(*LOG_COLUMNS)


def country_code_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Polygon country against the feed's own ActionGeo country, per pair."""
    located = located_records(_classified(spark, root))
    return (located.groupBy("feed_country", "country_code").agg(F.count(F.lit(1)).alias("events"))
            .withColumn("same", F.coalesce(F.col("feed_country") == F.col("country_code"), F.lit(False))))


def unlocated_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Why clean events found no country: on an edge, in a badly coded shape, or outside."""
    # One CASE expression (not a conjunction), so the optimizer cannot push the
    # ``kept`` half into the scan and parse every record twice.
    unlocated = F.coalesce(F.when(F.col("kept"), F.size("hits") == 0), F.lit(False))
    c = _classified(spark, root).where(unlocated)
    reason = (F.when(F.col("on_valid_edge"), "edge").when(F.col("in_invalid_shape"), "invalid_code")
              .otherwise("outside"))
    return c.groupBy("feed_country", reason.alias("reason")).agg(F.count(F.lit(1)).alias("events"))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: records read, rejected, unusable, filtered out, kept and located."""
    scan = scan_feed(spark, root)
    index, broadcast = shape_index(spark, root)
    widths = records.with_fields(scan.records).select(
        "file_name", (F.col("field_count") != records.FIELD_COUNT).alias("bad"))
    per_width = widths.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("bad"), 1)).alias("bad_width"))
    c = classified_records(scan.records, index, broadcast)

    def n(cond):
        return F.count(F.when(cond, 1))

    per_parse = c.groupBy("file_name").agg(
        n(F.col("event_id").isNull()).alias("no_id"), n(F.col("added_at").isNull()).alias("no_time"),
        n(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_coords"),
        n(~records.conflict_filter()).alias("other_root"), n(F.col("kept")).alias("kept"),
        n(F.col("kept") & (F.size("hits") > 0)).alias("located"))
    bad = scan.bad_archives.select("file_name", F.lit(False).alias("readable"))
    names = read_table(spark, root, "event_lines", ["file_name"]).unionByName(scan.archive_names).distinct()
    counts = ["records", "bad_width", "no_id", "no_time", "no_coords", "other_root", "kept", "located"]
    out = (names.join(per_width, "file_name", "left").join(per_parse, "file_name", "left")
           .join(bad, "file_name", "left")
           .withColumn("readable", F.coalesce("readable", F.lit(True))))
    return out.fillna(0, counts).select("file_name", "readable", *counts)


def feed_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: how far its records' added times lag the file's own time."""
    parsed = parse_event_lines(spark, root).where(F.col("added_at").isNotNull())
    file_time = parse_feed_time(F.substring("file_name", 1, 14))
    lag = seconds_between(F.col("file_time"), F.col("added_at"))
    return (parsed.withColumn("file_time", file_time).withColumn("lag", lag)
            .groupBy("file_name", "file_time")
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("lag") > 0, 1)).alias("late"),
                 F.max("lag").alias("max_lag_s"), F.avg("lag").alias("mean_lag_s")))


def resend_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids sent more than once, or re-sent after storage, and whether
    their source counts changed."""
    typed = records.typed_records(scan_feed(spark, root).records).where(F.col("event_id").isNotNull())
    per_id = typed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct("line").alias("texts"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
        F.max("num_sources").alias("rec_max"), F.min("num_sources").alias("rec_min")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # Only stored rows of ids the feed sent matter: filter the log map-side with
    # the feed's ids when they are few enough to broadcast.
    feed_ids = bounded_broadcast(per_id.select("event_id"))
    stored = (read_table(spark, root, "event_log", ["event_id", "num_sources"])
              .join(feed_ids, "event_id", "left_semi")
              .select("event_id", F.lit(True).alias("stored"), F.col("num_sources").alias("stored_sources")))
    j = per_id.join(stored, "event_id", "left").withColumn("stored", F.coalesce("stored", F.lit(False)))
    lo = F.least("rec_min", "stored_sources")
    hi = F.greatest("rec_max", "stored_sources")
    return (j.where((F.col("arrivals") >= 2) | F.col("stored"))
            .select("event_id", "stored", "arrivals", (F.col("arrivals") - F.col("texts")).alias("exact_repeats"),
                    "first_file", "last_file", hi.alias("max_sources"),
                    F.coalesce(lo != hi, F.lit(False)).alias("sources_changed")))


def event_hotspots(spark: SparkSession, root: str, k: int = hotspots.DEFAULT_K) -> DataFrame:
    """k-means hotspots of the located feed events per country."""
    located = located_records(_classified(spark, root))
    return hotspots.event_hotspots(located.select("country_code", "lon", "lat"), k=k)


def _dyad_events(spark: SparkSession, root: str) -> DataFrame:
    return records.dyad_events(records.typed_records(scan_feed(spark, root).records))


def conflict_dyads(spark: SparkSession, root: str) -> DataFrame:
    """Who acts against whom: monthly conflict events between the actors' countries."""
    return records.conflict_dyads(_dyad_events(spark, root))


def conflict_episodes(spark: SparkSession, root: str) -> DataFrame:
    """The conflict between two countries, divided where more than a week has no event."""
    return dyads.conflict_episodes(_dyad_events(spark, root))


def conflict_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every conflict event between countries with the latest earlier one in the other direction."""
    return dyads.conflict_responses(_dyad_events(spark, root))


def nowcast_event_days(spark: SparkSession, root: str) -> DataFrame:
    """Events per country and day so far, and as many as late reports will probably make them.

    The feed's latest day may be incomplete and is left out.
    """
    named = (read_table(spark, root, "event_lines", ["file_name"])
             .unionByName(read_table(spark, root, "feed_archives", ["file_name"])))
    span = named.agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).select(
        feed_date(F.substring("first", 1, 8)).alias("first"), F.date_sub(feed_date(F.substring("last", 1, 8)), 1).alias("last")).first()
    day = F.trim(F.get(F.split("line", "\t", -1), F.lit(records.FIELD_EVENT_DATE)))
    first = F.min(F.struct("file_name", "line_no", "country_code", day.alias("day")))
    events = (located_records(_classified(spark, root)).groupBy("event_id").agg(first.alias("r"))
              .select("r.country_code", feed_date(F.col("r.day")).alias("day"), feed_date(F.substring("r.file_name", 1, 8)).alias("seen")))
    # Without any file there is no event either.
    return nowcast.expected_events(events, span["first"] or date.min, span["last"] or date.min)
