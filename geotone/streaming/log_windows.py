"""Windowed tone over the event log read as a stream.

Stored log files are read with the Parquet stream source. Windows are
aggregated in update mode with no watermark, so late rows are always counted
and their window's row is revised; each micro-batch writes only the revised rows, as a
version of the result table (version = batch id + 1, skipped if already
committed, so a replayed batch changes nothing). A window's last row is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.sinks.store import SnapshotTable

LOG_FILE_SCHEMA = ("event_id bigint, added_at timestamp_ntz, country_code string, root_code int, "
                   "tone double, goldstein double, num_sources bigint, num_articles bigint, "
                   "source_url string")
WINDOW_SCHEMA = "country_code string, window_start timestamp_ntz, events bigint, avg_tone double, batch_id bigint"
FILES_PER_BATCH = 200
# The file source skips files much older than the newest; late files count too.
MAX_FILE_AGE = "36500d"


class WindowedToneStream:
    """Per-country event counts and mean tone over tumbling or sliding windows."""

    def __init__(self, spark: SparkSession, source: str, out_root: str, length: str = "1 hour",
                 slide: str | None = None, files_per_batch: int = FILES_PER_BATCH):
        self.spark, self.source, self.length, self.slide = spark, source, length, slide
        self.files_per_batch = files_per_batch
        self.result = SnapshotTable(spark, f"{out_root}/windows", WINDOW_SCHEMA)
        self.checkpoint = f"{out_root}/_checkpoints/windows"
        if not self.result.exists():
            self.result.write_empty(version=0)

    def aggregated(self) -> DataFrame:
        events = (self.spark.readStream.schema(LOG_FILE_SCHEMA)
                  .option("maxFilesPerTrigger", self.files_per_batch).option("maxFileAge", MAX_FILE_AGE).parquet(self.source))
        w = F.window("added_at", self.length, self.slide) if self.slide else F.window("added_at", self.length)
        return (events.groupBy("country_code", w.alias("w"))
                .agg(F.count(F.lit(1)).alias("events"), F.avg("tone").alias("avg_tone"))
                .select("country_code", F.col("w.start").alias("window_start"), "events", "avg_tone"))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.result.write(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id + 1)

    def windows(self) -> DataFrame:
        """Every window as the last batch that touched it left it."""
        last = F.max_by(F.struct("events", "avg_tone"), "batch_id").alias("last")
        return self.result.read_all().groupBy("country_code", "window_start").agg(last).select("country_code", "window_start", "last.*")

    def run_available(self) -> DataFrame:
        query = (self.aggregated().writeStream.outputMode("update")
                 .foreachBatch(self._apply).option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return self.windows()


def hourly_counts(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Tumbling one-hour windows."""
    return WindowedToneStream(spark, source, out_root, "1 hour").run_available()


def sliding_day_tone(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """24-hour windows advancing hourly (each event lies in 24 windows)."""
    return WindowedToneStream(spark, source, out_root, "24 hours", "1 hour").run_available()
