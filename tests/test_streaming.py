"""Streaming ingest equals the batch merge, across batch sizes and restarts."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest
from feedfiles import feed_zip
from geotone.operators.merge import LOG_COLUMNS
from geotone.plans import ingest
from geotone.sources.tables import read_table
from geotone.streaming.log_windows import hourly_counts, sliding_day_tone


def feed_files(spark, tables):
    """(name, zip bytes) of every landed feed file of a table set."""
    files = {}
    for r in read_table(spark, tables, "event_lines").orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    out = [(n, feed_zip(n, lines)) for n, lines in files.items()]
    out += [(r.file_name, bytes(r.content)) for r in read_table(spark, tables, "feed_archives").collect()]
    return out


def land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, blob in files:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(blob)


def rows(df):
    return sorted(tuple(r) for r in df.select(*LOG_COLUMNS).collect())


def test_log_window_streams(spark, data_root):
    tables = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="geotone-test-windows-")
    read_table(spark, tables, "event_log").repartition(5).write.parquet(f"{root}/log")
    hourly = {(r.country_code, r.window_start): r.events for r in hourly_counts(spark, f"{root}/log", f"{root}/h").collect()}
    log = read_table(spark, tables, "event_log").collect()
    expect = {}
    for r in log:
        k = (r.country_code, r.added_at.replace(minute=0, second=0, microsecond=0))
        expect[k] = expect.get(k, 0) + 1
    assert hourly == expect
    sliding = sliding_day_tone(spark, f"{root}/log", f"{root}/s")
    assert sliding.groupBy().sum("events").first()[0] == 24 * len(log)


def silences_plainly(times):
    """Gaps of over a day after seven days with events, for (country, time) pairs."""
    day, found, by_country = dt.timedelta(days=1), set(), defaultdict(set)
    for country, time in times:
        by_country[country].add(time)
    newest = max((t for _, t in times), default=None)
    for country, own in by_country.items():
        for t in own:
            later = min((x for x in own if x > t), default=None)
            usual = all(any(t - (n + 1) * day < x <= t - n * day for x in own) for n in range(7))
            if usual and (later or newest) > t + day:
                found.add((country, t, t + day, later))
    return found
