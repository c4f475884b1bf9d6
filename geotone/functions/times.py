"""Time helpers. Times are UTC wall-clock TIMESTAMP_NTZ values.

Nothing here converts through the session time zone, so results do not
depend on it (a daylight-saving gap cannot move or drop a time).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def parse_feed_time(text: Column) -> Column:
    """``yyyyMMddHHmmss`` text to TIMESTAMP_NTZ; impossible dates give NULL."""
    def part(start: int, length: int) -> Column:
        return text.substr(start, length).cast("int")
    return F.when(text.rlike(r"^[0-9]{12}[0-5][0-9]$"),
                  F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                                           text.substr(13, 2).cast("decimal(16,6)")))


def ntz_literal(value: datetime | None) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal (wall-clock, no zone); None is NULL."""
    return F.lit(value.isoformat(sep=" ") if value is not None else None).cast("timestamp_ntz")


def format_event_time(ts: Column) -> Column:
    """Sortable text form of a time, ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def calendar_day(ts: Column) -> Column:
    """Calendar date of a UTC wall-clock time."""
    return F.to_date(ts)


def day_epoch_millis(day: Column) -> Column:
    """UTC midnight of a date as epoch milliseconds (64-bit)."""
    return F.unix_date(day).cast("long") * F.lit(DAY_MS)


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus whole days."""
    return ts - F.make_dt_interval(F.lit(days))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock TIMESTAMP_NTZ."""
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
            + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
            + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long"))


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact gap in microseconds between two TIMESTAMP_NTZ values."""
    return epoch_micros(later) - epoch_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Gap in whole seconds (rounded down) between two TIMESTAMP_NTZ values."""
    return F.floor(micros_between(later, earlier) / F.lit(1_000_000)).cast("long")


def feed_date(text: Column) -> Column:
    """A date written yyyyMMdd; NULL for anything else and for dates that don't exist."""
    return F.when(text.rlike("^[0-9]{8}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))))
