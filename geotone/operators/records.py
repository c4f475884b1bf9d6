"""Feed records: width check, typing and the conflict-event filter.

A record is one tab-separated line of 61 positional fields (numbered from 0).
There is no quote handling: a tab always separates fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotone.functions.numbers import parse_double, parse_integer
from geotone.functions.times import feed_date, parse_feed_time

FIELD_COUNT = 61

# Positions (from 0) of the fields the jobs use.
FIELD_EVENT_ID = 0
FIELD_EVENT_DATE = 1
FIELD_SOURCE_COUNTRY = 7
FIELD_TARGET_COUNTRY = 17
FIELD_ROOT_CODE = 28
FIELD_GOLDSTEIN = 30
FIELD_NUM_SOURCES = 32
FIELD_NUM_ARTICLES = 33
FIELD_TONE = 34
FIELD_ACTION_COUNTRY = 53
FIELD_LAT = 56
FIELD_LON = 57
FIELD_DATE_ADDED = 59
FIELD_SOURCE_URL = 60

# Conflict events: CAMEO root codes from 10 (demand) to 20 (mass violence).
CONFLICT_ROOT_CODES = (10, 20)

PARSED_COLUMNS = ["file_name", "line_no", "event_id", "added_at", "root_code", "tone",
                  "goldstein", "num_sources", "num_articles", "source_url", "lat", "lon"]


def feed_records(*sources: DataFrame) -> DataFrame:
    """UNION ALL of record sources, each with ``file_name, line_no, line``."""
    frames = [s.select("file_name", "line_no", "line") for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_fields(records: DataFrame) -> DataFrame:
    """Adds ``fields`` (the split record) and ``field_count``."""
    return (records.withColumn("fields", F.split(F.col("line"), "\t", -1))
            .withColumn("field_count", F.size("fields")))


def quarantine_bad_lines(records: DataFrame, keep_text: bool = False) -> DataFrame:
    """Records whose field count is not 61: ``file_name, line_no, field_count``."""
    cols = ["file_name", "line_no", "field_count"] + (["line"] if keep_text else [])
    return with_fields(records).where(F.col("field_count") != FIELD_COUNT).select(*cols)


def _field(i: int):
    # ``get`` gives NULL past the end instead of failing: filters that the
    # optimizer pushes next to the width check may be evaluated in any order.
    return F.get(F.col("fields"), i)


def typed_records(records: DataFrame) -> DataFrame:
    """61-field records with the used fields typed; bad values become NULL.

    Besides the parsed columns it keeps ``feed_country`` (the feed's own
    ActionGeo country code) and the record text ``line``.
    """
    url = _field(FIELD_SOURCE_URL)
    country = F.trim(_field(FIELD_ACTION_COUNTRY))
    return (with_fields(records).where(F.col("field_count") == FIELD_COUNT).select(
        "file_name", "line_no",
        parse_integer(_field(FIELD_EVENT_ID)).alias("event_id"),
        parse_feed_time(_field(FIELD_DATE_ADDED)).alias("added_at"),
        parse_integer(_field(FIELD_ROOT_CODE), "int").alias("root_code"),
        parse_double(_field(FIELD_TONE)).alias("tone"),
        parse_double(_field(FIELD_GOLDSTEIN)).alias("goldstein"),
        parse_integer(_field(FIELD_NUM_SOURCES)).alias("num_sources"),
        parse_integer(_field(FIELD_NUM_ARTICLES)).alias("num_articles"),
        F.when(url != "", url).alias("source_url"),
        parse_double(_field(FIELD_LAT)).alias("lat"),
        parse_double(_field(FIELD_LON)).alias("lon"),
        F.when(country != "", country).alias("feed_country"),
        "line"))


def parse_event_lines(records: DataFrame) -> DataFrame:
    """Typed 61-field records with the twelve parsed columns."""
    return typed_records(records).select(*PARSED_COLUMNS)


def conflict_filter(lo: int = CONFLICT_ROOT_CODES[0], hi: int = CONFLICT_ROOT_CODES[1]):
    """Root code in ``[lo, hi]`` (both ends honoured); NULL never passes."""
    return F.coalesce(F.col("root_code").between(lo, hi), F.lit(False))


def complete_filter():
    """An id, a time and both coordinates; other fields may be NULL."""
    return (F.col("event_id").isNotNull() & F.col("added_at").isNotNull()
            & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def filter_root_codes(df: DataFrame, lo: int = CONFLICT_ROOT_CODES[0],
                      hi: int = CONFLICT_ROOT_CODES[1]) -> DataFrame:
    """Rows whose root code lies in ``[lo, hi]``."""
    return df.where(conflict_filter(lo, hi))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with an id, a time and both coordinates."""
    return df.where(complete_filter())


def coerce_numeric(df: DataFrame, integers=(), doubles=()) -> DataFrame:
    """Lenient parsing of text columns in place: ``integers`` to BIGINT,
    ``doubles`` to DOUBLE; bad text becomes NULL."""
    cols = {c: parse_integer(F.col(c)) for c in integers}
    cols.update({c: parse_double(F.col(c)) for c in doubles})
    return df.withColumns(cols)


def clean_conflict_events(parsed: DataFrame, lo: int = CONFLICT_ROOT_CODES[0],
                          hi: int = CONFLICT_ROOT_CODES[1]) -> DataFrame:
    """Conflict events ready to be located. Repeats stay; merging is later."""
    return parsed.where(conflict_filter(lo, hi) & complete_filter())


def dyad_events(typed: DataFrame) -> DataFrame:
    """Conflict events between countries: ``event_id, source, target, day, goldstein, tone``.

    ``typed`` comes from ``typed_records``. An event that several records repeat counts as its
    first by file name and line number says. Events without both actors' countries or
    a real date don't count.
    """
    part = lambda position: F.trim(F.get(F.split("line", "\t", -1), F.lit(position)))
    first = (typed.where(F.col("event_id").isNotNull() & conflict_filter())
             .select("event_id", F.struct("file_name", "line_no", "goldstein", "tone", part(FIELD_EVENT_DATE).alias("day"),
                                          part(FIELD_SOURCE_COUNTRY).alias("source"), part(FIELD_TARGET_COUNTRY).alias("target")).alias("r"))
             .groupBy("event_id").agg(F.min("r").alias("r")).select("event_id", "r.*"))
    return (first.withColumn("day", feed_date(F.col("day"))).where("day is not null and source <> '' and target <> ''")
            .select("event_id", "source", "target", "day", "goldstein", "tone"))


def conflict_dyads(events: DataFrame) -> DataFrame:
    """Monthly conflict events from one country's actors to another's, from ``dyad_events``.

    ``reverse_events`` are those the other way in the same month.
    """
    dyads = (events.groupBy(F.trunc("day", "month").alias("month"), "source", "target")
             .agg(F.count(F.lit(1)).alias("events"), F.avg("goldstein").alias("avg_goldstein"), F.avg("tone").alias("avg_tone")))
    back = dyads.select("month", F.col("target").alias("source"), F.col("source").alias("target"), F.col("events").alias("reverse_events"))
    return (dyads.join(back, ["month", "source", "target"], "left")
            .withColumn("reverse_events", F.coalesce("reverse_events", F.lit(0).cast("long"))))
