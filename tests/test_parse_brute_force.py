"""Record typing against a plain-Python reading of the same rules."""

import datetime as dt
import io
import math
import zipfile
from decimal import Decimal, InvalidOperation

import pytest

from geotone.operators.records import feed_records, parse_event_lines, quarantine_bad_lines
from geotone.sources.archives import scan_event_archives, unpack_archives
from geotone.sources.tables import read_table


def as_decimal(text):
    t = text.strip(" ")
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite() or t.lower().startswith(("nan", "+nan", "-nan", "inf", "+inf", "-inf")):
        return None
    return d


def as_int(text):
    d = as_decimal(text)
    if d is None or d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def as_float(text):
    d = as_decimal(text)
    return None if d is None else float(text.strip(" "))


def as_time(text):
    if len(text) != 14 or not text.isdigit():
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def python_records(spark, root):
    out = [(r.file_name, r.line_no, r.line) for r in read_table(spark, root, "event_lines").collect()]
    for r in read_table(spark, root, "feed_archives").collect():
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as z:
                first = z.infolist()[0]
                text = z.read(first).decode("utf-8", errors="replace")
        except Exception:
            continue
        pieces = text.split("\n")
        if pieces and pieces[-1] == "":
            pieces.pop()
        out += [(r.file_name, i, line) for i, line in enumerate(pieces, start=1)]
    return out


def expected(records):
    parsed, bad = {}, {}
    for name, no, line in records:
        f = line.split("\t")
        if len(f) != 61:
            bad[(name, no)] = len(f)
            continue
        root_code = as_int(f[28])
        parsed[(name, no)] = (as_int(f[0]), as_time(f[59]),
                              root_code if root_code is not None and -(2 ** 31) <= root_code < 2 ** 31 else None,
                              as_float(f[34]), as_float(f[30]), as_int(f[32]), as_int(f[33]),
                              f[60] if f[60] != "" else None, as_float(f[56]), as_float(f[57]))
    return parsed, bad


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    recs = feed_records(read_table(spark, root, "event_lines"),
                        scan_event_archives(unpack_archives(read_table(spark, root, "feed_archives"))))
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in parse_event_lines(recs).collect()}
    bad = {(r.file_name, r.line_no): r.field_count for r in quarantine_bad_lines(recs).collect()}
    want, want_bad = expected(python_records(spark, root))
    assert bad == want_bad
    assert set(got) == set(want)
    for key, row in want.items():
        assert all(same(a, b) for a, b in zip(got[key], row)), (key, got[key], row)


def python_merge(rows, stored=()):
    """rows: (file, line, country, event_id, added_at, root, tone, gold, src, art, url)."""
    out = {}
    for s in stored:
        out[s[0]] = list(s)
    firsts = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        eid = r[3]
        if eid in out:
            cur = out[eid]
        elif eid in firsts:
            cur = firsts[eid]
        else:
            firsts[eid] = [eid, r[4], r[2], r[5], r[6], r[7], r[8], r[9], r[10]]
            continue
        cur[6] = max([v for v in (cur[6], r[8]) if v is not None], default=None)
        cur[7] = max([v for v in (cur[7], r[9]) if v is not None], default=None)
    out.update(firsts)
    return sorted(tuple(v) for v in out.values())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_merge_matches_plain_python(spark, data_root, tables):
    from geotone.operators.merge import LOG_COLUMNS
    from geotone.plans import feed_jobs, ingest
    root = f"{data_root}/{tables}"
    from geotone.plans.feed import classified_records, located_records, scan_feed, shape_index
    index, bc = shape_index(spark, root)
    located = located_records(classified_records(scan_feed(spark, root).records, index, bc)).select(
        "file_name", "line_no", "country_code", "event_id", "added_at", "root_code", "tone", "goldstein",
        "num_sources", "num_articles", "source_url").collect()
    rows = [tuple(r) for r in located]
    got = sorted(tuple(r) for r in feed_jobs.merge_duplicate_events(spark, root).collect())
    assert got == python_merge(rows)
    stored = [tuple(r) for r in read_table(spark, root, "event_log").select(*LOG_COLUMNS).collect()]
    line_files = {x.file_name for x in read_table(spark, root, "event_lines").select("file_name").distinct().collect()}
    lines_only = [r for r in rows if r[0] in line_files]
    upserted = sorted(tuple(r) for r in ingest.upsert_event_log(spark, root).collect())
    assert upserted == python_merge(lines_only, stored)
