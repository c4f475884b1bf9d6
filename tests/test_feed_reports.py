"""Reports on the feed and the log against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from test_parse_brute_force import as_time, expected, python_records

from geotone.operators import hotspots
from geotone.operators.metrics import country_day_heatmap
from geotone.plans import feed_jobs
from geotone.sources.tables import read_table

TABLES = pytest.mark.parametrize("tables", ["sf0.01", "odd"])
EVENT, ADDED, ROOT, TONE, GOLDSTEIN, SOURCES, LAT, LON = 0, 1, 2, 3, 4, 5, 8, 9


def mean(values):
    known = [v for v in values if v is not None]
    return pytest.approx(sum(known) / len(known)) if known else None


def typed(spark, root):
    """``(file, line number, line, values)`` of every record; the values of one of the wrong width are None."""
    return [(name, no, line, expected([(name, no, line)])[0].get((name, no))) for name, no, line in python_records(spark, root)]


def conflict(v):
    return v[ROOT] is not None and 10 <= v[ROOT] <= 20


def complete(v):
    return None not in (v[EVENT], v[ADDED], v[LAT], v[LON])


@TABLES
def test_quality_location_and_mismatch_reports(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    records = typed(spark, root)
    located = feed_jobs.locate_events(spark, root).collect()
    found = {(r.file_name, r.line_no, r.event_id) for r in located}
    counts, unlocated, country_of = defaultdict(Counter), Counter(), {}
    for name, no, line, v in records:
        c = counts[name]
        c["records"] += 1
        if v is None:
            c["bad_width"] += 1
            continue
        country = line.split("\t")[53].strip(" ") or None
        country_of[name, no, v[EVENT]] = country
        kept, here = conflict(v) and complete(v), (name, no, v[EVENT]) in found
        c.update(no_id=v[EVENT] is None, no_time=v[ADDED] is None, no_coords=v[LAT] is None or v[LON] is None,
                 other_root=not conflict(v), kept=kept, located=kept and here)
        unlocated[country] += kept and not here
    bad = {r.file_name for r in feed_jobs.quarantine_bad_archives(spark, root).collect()}
    report = feed_jobs.feed_quality_report(spark, root)
    names = report.columns[2:]
    archives = {r.file_name for r in read_table(spark, root, "feed_archives").collect()}
    assert {r.file_name: (r.readable, *r[2:]) for r in report.collect()} == {
        n: (n not in bad, *[int(counts[n][c]) for c in names]) for n in counts.keys() | archives}
    reasons = Counter()
    for r in feed_jobs.unlocated_events_report(spark, root).collect():
        assert r.reason in ("edge", "invalid_code", "outside")
        reasons[r.feed_country] += r.events
    assert reasons == +unlocated
    pairs = Counter((country_of[r.file_name, r.line_no, r.event_id], r.country_code) for r in located)
    assert {tuple(r) for r in feed_jobs.country_code_mismatch(spark, root).collect()} == {(a, b, n, a == b) for (a, b), n in pairs.items()}


@TABLES
def test_latency_report(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    lags = defaultdict(list)
    for name, _, _, v in typed(spark, root):
        if v and v[ADDED]:
            sent = as_time(name[:14])
            lags[name].append((sent - v[ADDED]).total_seconds() if sent else None)
    got = {r.file_name: (r.records, r.late, r.max_lag_s, r.mean_lag_s) for r in feed_jobs.feed_latency_report(spark, root).collect()}
    assert got == {name: (len(x), sum(s is not None and s > 0 for s in x), max([s for s in x if s is not None], default=None), mean(x))
                   for name, x in lags.items()}


@TABLES
def test_resend_report(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    arrivals, stored = defaultdict(list), defaultdict(list)
    for name, _, line, v in typed(spark, root):
        if v and v[EVENT] is not None:
            arrivals[v[EVENT]].append((name, line, v[SOURCES]))
    for r in read_table(spark, root, "event_log").collect():
        stored[r.event_id].append(r.num_sources)
    want = []
    for event, seen in arrivals.items():
        for old in stored.get(event, [None]):
            sources = [s for _, _, s in seen if s is not None] + ([old] if old is not None else [])
            if len(seen) > 1 or event in stored:
                want.append((event, event in stored, len(seen), len(seen) - len({text for _, text, _ in seen}), min(n for n, _, _ in seen),
                             max(n for n, _, _ in seen), max(sources, default=None), len(set(sources)) > 1))
    assert sorted(map(str, map(tuple, feed_jobs.resend_changes_report(spark, root).collect()))) == sorted(map(str, want))


def test_dyads(spark, data_root):
    root = f"{data_root}/sf0.01"
    first = {}
    for name, no, line, v in typed(spark, root):
        if v and v[EVENT] is not None and conflict(v):
            first[v[EVENT]] = min(first.get(v[EVENT], (name, no, line, v)), (name, no, line, v), key=lambda r: r[:2])
    groups = defaultdict(list)
    for _, _, line, v in first.values():
        fields = [f.strip(" ") for f in line.split("\t")]
        day = as_time(fields[1] + "000000")
        if day and fields[7] and fields[17]:
            groups[day.date().replace(day=1), fields[7], fields[17]].append(v)
    got = {(r.month, r.source, r.target): (r.events, r.avg_goldstein, r.avg_tone, r.reverse_events)
           for r in feed_jobs.conflict_dyads(spark, root).collect()}
    assert got == {(m, a, b): (len(x), mean([v[GOLDSTEIN] for v in x]), mean([v[TONE] for v in x]), len(groups.get((m, b, a), [])))
                   for (m, a, b), x in list(groups.items())}


@TABLES
def test_heatmap(spark, data_root, tables):
    log = read_table(spark, f"{data_root}/{tables}", "event_log")
    times = [(r.country_code, r.added_at) for r in log.collect() if r.added_at]
    since = max(t for _, t in times) - dt.timedelta(days=30)
    seen = Counter((c, t.hour) for c, t in times if t > since)
    got = {(r.country_code, r.hour): r.events for r in country_day_heatmap(log).collect()}
    assert got == {(c, h): seen[c, h] for c in {c for c, _ in seen} for h in range(24)}


def test_hotspots_are_the_means_of_their_nearest_points(spark):
    places = [(c, 20.0 * k + i % 7 * 0.1, 5.0 * k + i % 5 * 0.1) for c in ("AA", "BB") for k in range(3) for i in range(40 + 10 * k)]
    places += [("CC", 1.0, 1.0)] * 9
    rows = hotspots.event_hotspots(spark.createDataFrame(places, "country_code string, lon double, lat double"), k=3).collect()
    for country in ("AA", "BB", "CC"):
        centres = [r for r in rows if r.country_code == country]
        near = defaultdict(list)
        for c, x, y in places:
            if c == country:
                near[min(centres, key=lambda r: (r.centre_lon - x) ** 2 + (r.centre_lat - y) ** 2).cluster].append((x, y))
        assert len(centres) == (1 if country == "CC" else 3)
        for r in centres:
            points = near[r.cluster]
            square = [(x - r.centre_lon) ** 2 + (y - r.centre_lat) ** 2 for x, y in points]
            assert r.events == len(points) and r.centre_lon == mean([x for x, _ in points]) and r.centre_lat == mean([y for _, y in points])
            assert r.radius_deg == pytest.approx((sum(square) / len(square)) ** 0.5)
