"""Shared steps of the feed jobs: scanning the landed feed and locating records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.operators import spatial
from geotone.operators.merge import located_arrivals
from geotone.operators.records import complete_filter, conflict_filter, feed_records, typed_records
from geotone.sources.archives import quarantine_bad_archives, scan_event_archives, unpack_archives
from geotone.sources.boundaries import parse_shapes
from geotone.sources.tables import read_table, require_rows


@dataclass
class FeedScan:
    """The records of a set of feed files and the archives that failed."""
    records: DataFrame
    bad_archives: DataFrame
    archive_names: DataFrame
    unpacked: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached unzip once every output that reads it is written."""
        if self.unpacked is not None:
            self.unpacked.unpersist()


def scan_feed(spark: SparkSession, root: str, names: DataFrame | None = None,
              lines: bool = True, archives: bool = True, oldest: str | None = None) -> FeedScan:
    """Records of the unpacked feed lines and of the landed archives.

    ``names`` (a ``file_name`` column, bounded by the run's file count) limits
    the scan to chosen files; ``oldest``, the least chosen name, lets the Parquet scan
    skip older files' rows without reading them. Unpacked archive lines are persisted so the
    records and the quarantine read one unzip.
    """
    sources = []
    if lines:
        ev = read_table(spark, root, "event_lines", ["file_name", "line_no", "line"])
        if oldest is not None:
            ev = ev.where(F.col("file_name") >= oldest)
        if names is not None:
            ev = ev.join(F.broadcast(names), "file_name", "left_semi")
        sources.append(ev)
    arch = read_table(spark, root, "feed_archives", ["file_name", "content"])
    if oldest is not None:
        arch = arch.where(F.col("file_name") >= oldest)
    if names is not None:
        arch = arch.join(F.broadcast(names), "file_name", "left_semi")
    if not archives:
        arch = arch.limit(0)
    unpacked = unpack_archives(arch).persist(StorageLevel.MEMORY_AND_DISK)
    sources.append(scan_event_archives(unpacked))
    return FeedScan(feed_records(*sources), quarantine_bad_archives(unpacked),
                    arch.select("file_name"), unpacked)


_INDEXES: dict[tuple, tuple[DataFrame, bool]] = {}


def shape_index(spark: SparkSession, root: str, cell_deg: float = spatial.DEFAULT_CELL_DEG):
    """Cell index of every parsed shape; stops the run if no code is valid.

    One persisted index per version of the boundaries and cell size is shared by the jobs of
    a session. The version is a digest of the table's rows, so changed boundaries get a new index.
    """
    table = read_table(spark, root, "country_shapes", ["shape_id", "country", "iso", "geometry"])
    version = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    key = (spark.sparkContext.applicationId, tuple(version), float(cell_deg))
    if key not in _INDEXES:
        shapes = parse_shapes(table)
        require_rows(shapes.where("valid"), "country shape with a valid two-letter code")
        _INDEXES[key] = spatial.prepare_index(shapes, cell_deg)
    return _INDEXES[key]


def classified_records(records: DataFrame, index: DataFrame, broadcast: bool,
                       cell_deg: float = spatial.DEFAULT_CELL_DEG) -> DataFrame:
    """Typed 61-field records with ``kept`` (clean conflict event) and the
    spatial flags; only kept records are tested against shapes."""
    typed = typed_records(records).withColumn("kept", conflict_filter() & complete_filter())
    typed = (typed.withColumn("_px", F.when(F.col("kept"), F.col("lon")))
             .withColumn("_py", F.when(F.col("kept"), F.col("lat"))))
    out = spatial.classify_points(typed, index, broadcast, cell_deg, x="_px", y="_py")
    return out.drop("_px", "_py")


def located_records(classified: DataFrame) -> DataFrame:
    """One row per (kept record, containing valid shape).

    Records that are not kept carry no coordinates into the spatial test, so
    their ``hits`` are empty; filtering on ``kept`` here would only make the
    optimizer push that predicate into the scan and parse every record twice.
    """
    return spatial.locate_events(classified)


def incoming_rows(classified: DataFrame) -> DataFrame:
    """Located records as log rows with arrival keys, ready to merge."""
    return located_arrivals(located_records(classified))
