"""Versioned Parquet tables: the stored event log, summaries and outputs.

Parquet has no ``MERGE``, and overwriting a path while reading it fails, so a
table is a folder of numbered versions. A write always goes to a new version
folder; once the write job has committed, a ``_COMMITTED`` marker is added,
and readers take the newest version that has it (or Spark's ``_SUCCESS``).
A version is therefore either complete or ignored, and the version being read
is never touched. On a catalog with ``MERGE INTO`` (Delta, Iceberg) the same
operators would write there instead.

Nothing here deletes: dropping a table writes a new, empty version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.operators.merge import ARRIVAL_TYPE, LOG_COLUMNS

LOG_SCHEMA = ("event_id bigint, added_at timestamp_ntz, country_code string, root_code int, "
              "tone double, goldstein double, num_sources bigint, num_articles bigint, "
              f"source_url string, arrival {ARRIVAL_TYPE}")
SUMMARY_SCHEMA = ("country_code string, summary_type string, summary_date date, avg_tone double, "
                  "event_count bigint, avg_goldstein double")
CODES_SCHEMA = "code int, description string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@contextmanager
def listed_without_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list many small paths itself: with a task for each, their reports to the driver outweigh the listing."""
    key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


COMMIT_MARKER = "_COMMITTED"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a completed write: our own marker, or Spark's
    ``_SUCCESS`` (which a cluster may switch off)."""
    fs, p = _fs(spark, path)
    return fs.exists(p.suffix("/" + COMMIT_MARKER)) or fs.exists(p.suffix("/_SUCCESS"))


def mark_committed(spark: SparkSession, path: str, content: str = "") -> None:
    """Write the commit marker, which may hold a text, once the data files of ``path`` are complete."""
    fs, p = _fs(spark, path)
    out = fs.create(p.suffix("/" + COMMIT_MARKER), True)
    out.write(content.encode())
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p.suffix("/" + COMMIT_MARKER))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def month_of(ts: Column) -> Column:
    """Partition value of a log row's time."""
    return F.date_format(ts, "yyyy-MM")


class SnapshotTable:
    """A table stored as numbered, immutable versions ``v000001-<attempt>``...

    A partitioned table's version lists its partitions, each with its folder, its number of rows and
    the range of its keys. So a new version can write a few partitions and point to the others where
    they are, and a merge can tell which ones its keys may lie in without opening any.

    Each write attempt has its own folder; only attempts whose write completed
    count, so a failed attempt is ignored and never needs cleaning up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None,
                 partition_by: str | None = None, key: str = "event_id"):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.partition_by, self.key = partition_by, key

    def _committed_folders(self) -> dict[int, str]:
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return {}
        out: dict[int, str] = {}
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            number = name[1:].split("-", 1)[0]
            if name.startswith("v") and number.isdigit() and committed(self.spark, f"{self.path}/{name}"):
                v = int(number)
                out[v] = min(out.get(v, name), name)
        return out

    def versions(self) -> list[int]:
        return sorted(self._committed_folders())

    def exists(self) -> bool:
        return bool(self.versions())

    def version_path(self, v: int) -> str:
        return f"{self.path}/{self._committed_folders()[v]}"

    def read(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.read_version(vs[-1])

    def read_version(self, v: int, only: Iterable[str] | None = None) -> DataFrame:
        """One version's rows; of a partitioned table, perhaps ``only`` those of some partitions."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        if not self.partition_by:
            return reader.parquet(self.version_path(v))
        found = self.partitions(v)
        folders = [p["folder"] for name, p in found.items() if only is None or name in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _marker(self, v: int | None) -> dict:
        v = v if v is not None else max(self.versions(), default=None)
        return json.loads(read_marker(self.spark, self.version_path(v))) if v is not None else {}

    def partitions(self, v: int | None = None) -> dict[str, dict]:
        """Partition value to its ``folder, rows, first_key, last_key``, of one version or the newest."""
        return self._marker(v).get("partitions", {})

    def notes(self) -> dict[int, dict]:
        """What the writers of the versions noted in them, by version."""
        found = {v: self._marker(v).get("note") for v in self.versions()}
        return {v: note for v, note in found.items() if note}

    def partitions_of(self, keys: DataFrame, v: int | None = None) -> set[str]:
        """Partitions in whose range a key of ``keys`` lies: the only ones that can hold it.

        Compares every key with one row per partition, which a calendar bounds.
        """
        ranges = [(name, p["first_key"], p["last_key"]) for name, p in self.partitions(v).items()]
        if not ranges:
            return set()
        ranges = self.spark.createDataFrame(ranges, "part string, first_key long, last_key long")
        inside = keys.join(F.broadcast(ranges), F.col(self.key).between(F.col("first_key"), F.col("last_key")))
        return {row[0] for row in inside.select("part").distinct().collect()}

    def read_all(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Every committed version together, or only ``versions``, for append-style tables."""
        folders = {v: name for v, name in self._committed_folders().items() if versions is None or v in versions}
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        with listed_without_tasks(self.spark):
            return reader.parquet(*[f"{self.path}/{name}" for _, name in sorted(folders.items())])

    def write(self, df: DataFrame, version: int | None = None, only: set[str] | None = None,
              note: dict | None = None) -> DataFrame:
        """Write ``df`` as a new version and return it read back.

        ``only`` names the partitions that ``df`` replaces; the newest version's others stay.
        ``note`` is committed together with the rows: either both count or neither.

        ``version`` pins the number (a streaming batch writes the version of
        its batch id); when that version is already committed, nothing is
        written, which makes a replayed batch harmless.
        """
        if version is None:
            vs = self.versions()
            version = (vs[-1] if vs else 0) + 1
        elif version in self.versions():
            return self.read_version(version)
        kept = {k: p for k, p in self.partitions().items() if k not in only} if only is not None else {}
        name = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{name}"
        if self.partition_by == "added_month":
            # One task or a few write each month, so a version has few files.
            df = df.withColumn("added_month", month_of(F.col("added_at"))).hint("rebalance", "added_month")
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(path)
        if self.partition_by:
            kept |= self._written_partitions(name)
        mark_committed(self.spark, path, json.dumps({"partitions": kept, "note": note}))
        return self.read_version(version)

    def _written_partitions(self, name: str) -> dict[str, dict]:
        fs, p = _fs(self.spark, f"{self.path}/{name}")
        folders = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        folders = {f.partition("=")[2]: f"{name}/{f}" for f in folders if f.startswith(f"{self.partition_by}=")}
        if not folders:
            return {}
        rows = (self.spark.read.schema(f"{self.key} long, {self.partition_by} string").parquet(f"{self.path}/{name}")
                .groupBy(self.partition_by).agg(F.count(F.lit(1)), F.min(self.key), F.max(self.key)).collect())
        return {part: {"folder": folders[part], "rows": n, "first_key": first, "last_key": last}
                for part, n, first, last in rows}

    def write_empty(self, version: int | None = None) -> DataFrame:
        """A new empty version: how a table is created or dropped."""
        return self.write(self.spark.createDataFrame([], self.schema), version)


class Store:
    """The stored tables of one deployment, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = SnapshotTable(spark, f"{self.root}/event_log", LOG_SCHEMA, "added_month")
        self.summary = SnapshotTable(spark, f"{self.root}/daily_summary", SUMMARY_SCHEMA)
        self.codes = SnapshotTable(spark, f"{self.root}/event_codes", CODES_SCHEMA)

    def table(self, name: str, schema: str | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}", schema)

    def read_log(self) -> DataFrame:
        return self.log.read().select(*LOG_COLUMNS, "arrival")

    def stage(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write an intermediate result once and read it back.

        Later steps read the written rows instead of recomputing them, and the
        lineage is cut: a lost executor re-reads files rather than redoing the
        unzip and the spatial test.
        """
        path = f"{self.root}/staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_rows(self, df: DataFrame, *parts: str) -> str:
        """Write rows to a new folder ``<root>/<parts...>/<unique id>``; returns it."""
        path = "/".join([self.root, *parts, uuid.uuid4().hex[:12]])
        df.write.mode("errorifexists").parquet(path)
        return path



def replace_table(df: DataFrame, table: SnapshotTable) -> DataFrame | None:
    """Replace a table by a computed result; an empty result keeps the old rows.

    Returns the table's current rows (None when it has none yet).
    """
    if df.isEmpty():
        return table.read() if table.exists() else None
    return table.write(df)
