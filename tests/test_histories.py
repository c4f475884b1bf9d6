"""Episodes, answers, nowcasts, level shifts and warnings against plain-Python versions."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from geotone.operators import dyads, early_warning, level_shifts, nowcast
from geotone.plans import feed_jobs, log_jobs

DAY = dt.date(2026, 1, 1)
EVENTS = "event_id long, source string, target string, day date, goldstein double"


def made_events(n=900, seed=1):
    draw = random.Random(seed)
    codes = ["AAA", "BBB", "CCC", "DDD"]
    return [(i, draw.choice(codes[:2] if i % 3 else codes), draw.choice(codes), DAY + dt.timedelta(days=draw.randrange(400) // (1 + i % 2)),
             draw.choice([None, -5.0, -2.5, -10.0])) for i in range(n)]


def episodes_plainly(events):
    pairs = defaultdict(list)
    for e in events:
        pairs[min(e[1:3]), max(e[1:3])].append(e)
    out = set()
    for (a, b), found in pairs.items():
        found.sort(key=lambda e: e[3])
        groups = [[found[0]]]
        for e in found[1:]:
            if (e[3] - groups[-1][-1][3]).days > 7:
                groups.append([])
            groups[-1].append(e)
        for g in groups:
            scores = [e[4] for e in g if e[4] is not None]
            out.add((a, b, g[0][3], g[-1][3], len(g), sum(e[1] == a for e in g), round(sum(scores) / len(scores), 9) if scores else None))
    return out


def found_episodes(df):
    return {(*tuple(r)[:6], None if r.avg_goldstein is None else round(r.avg_goldstein, 9)) for r in df.collect()}


def test_episodes_split_after_a_week(spark):
    made = [(i, *d, DAY + dt.timedelta(days=n), None) for i, (d, n) in enumerate([(("A", "B"), 0), (("B", "A"), 7), (("A", "B"), 15), (("C", "C"), 0)])]
    assert found_episodes(dyads.conflict_episodes(spark.createDataFrame(made, EVENTS))) == episodes_plainly(made)
    assert len(episodes_plainly(made)) == 3
    made = [e for e in made_events() if e[0] % 7 == 0]
    assert found_episodes(dyads.conflict_episodes(spark.createDataFrame(made, EVENTS))) == episodes_plainly(made)


@pytest.mark.parametrize("most_shipped", [0, 500_000])
def test_answers_find_the_latest_earlier_event(spark, monkeypatch, most_shipped):
    monkeypatch.setattr(dyads, "MOST_SHIPPED", most_shipped)
    made = made_events()
    wanted = {}
    for i, source, target, day, score in made:
        if source != target:
            prior = max((e for e in made if e[1:3] == (target, source) and e[3] < day), key=lambda e: (e[3], e[0]), default=None)
            change = None if prior is None or score is None or prior[4] is None else score - prior[4]
            wanted[i] = (source, target, day, *((prior[0], prior[3], (day - prior[3]).days, change) if prior else (None,) * 4))
    found = {r.event_id: tuple(r)[1:] for r in dyads.conflict_responses(spark.createDataFrame(made, EVENTS)).collect()}
    assert found == wanted


def test_episodes_and_dyads_hold_the_same_events(spark, data_root):
    tables = f"{data_root}/odd"
    total = feed_jobs.conflict_dyads(spark, tables).groupBy().sum("events").first()[0]
    assert feed_jobs.conflict_episodes(spark, tables).groupBy().sum("events").first()[0] == total > 0
    assert feed_jobs.conflict_responses(spark, tables).count() <= total


def expected_plainly(events, first, last):
    good = [(c, d, s) for c, d, s in events if d is not None and first <= d <= s <= last]
    known = lambda k, until: sum(d <= until and (s - d).days <= k for _, d, s in good)
    span, growth = (last - first).days, {}
    for k in range(1, span + 1):
        until = last - dt.timedelta(days=k)
        growth[k] = known(k, until) / known(k - 1, until) if known(k - 1, until) else 1
    counts = Counter((c, d) for c, d, _ in good)
    return {(c, d): (n, n * np.prod([f for k, f in growth.items() if k > (last - d).days])) for (c, d), n in counts.items()}


@pytest.mark.parametrize("days", [0, 1, 3, 20])
def test_nowcast(spark, days):
    draw = random.Random(days)
    last = DAY + dt.timedelta(days=days)
    made = []
    for _ in range(300):
        day = DAY + dt.timedelta(days=draw.randint(-2, days + 1))
        made.append((draw.choice("AB"), draw.choice([day, day, day, None]), day + dt.timedelta(days=draw.choice([0, 0, 0, 1, 1, 7, 9]))))
    found = nowcast.expected_events(spark.createDataFrame(made, "country_code string, day date, seen date"), DAY, last).collect()
    wanted = expected_plainly(made, DAY, last)
    assert {(r.country_code, r.day): r.reported for r in found} == {k: n for k, (n, _) in wanted.items()}
    for r in found:
        assert r.expected == pytest.approx(wanted[r.country_code, r.day][1])


def test_nowcast_of_stored_feed(spark, data_root):
    for tables in ("sf0.001", "odd"):
        found = feed_jobs.nowcast_event_days(spark, f"{data_root}/{tables}").collect()
        assert found and all(r.expected >= r.reported > 0 for r in found)


def cheapest_division(values, least=7):
    """Every division tried, with the same costs and ties."""
    n = len(values)
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n) if n > 1 else 0
    best = None
    for parts in range(1, max(1, n // least) + 1):
        for cuts in combinations(range(least, n - least + 1), parts - 1):
            edges = [0, *cuts, n]
            if parts > 1 and min(np.diff(edges)) < least:
                continue
            cost = sum(((s := values[a:b]) - s.mean()) @ (s - s.mean()) for a, b in zip(edges, edges[1:])) + penalty * parts
            key = (round(cost, 8), parts, edges[:-1])
            best = min(best or key, key)
    return best[2]


def test_level_shifts_are_the_cheapest_division():
    draw = np.random.default_rng(2)
    for n in (1, 2, 13, 14, 15, 21, 30):
        for _ in range(12):
            values = draw.integers(0, 3, n).astype(float) + (np.arange(n) >= draw.integers(0, n + 1)) * draw.choice([0, 2, 4])
            assert level_shifts.segment_starts(values) == cheapest_division(values)
    assert level_shifts.segment_starts(np.ones(40)) == [0]


def test_level_shifts_cover_every_day(spark, data_root):
    tables = f"{data_root}/odd"
    days = {r.country_code: r.n for r in log_jobs.daily_summary(spark, tables).groupBy("country_code").count().withColumnRenamed("count", "n").collect()}
    found = log_jobs.lasting_level_shifts(spark, tables).where("measure = 'events'").collect()
    assert Counter({c: n for c, n in days.items()}) == sum((Counter({r.country_code: r.days}) for r in found), Counter())
    first = {c: min(r.from_day for r in found if r.country_code == c) for c in days}
    assert all((r.change is None) == (r.from_day == first[r.country_code]) for r in found)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_warnings(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    series = log_jobs.daily_zscore_series(spark, tables).cache()
    flagged = {(r.country_code, r.day) for r in log_jobs.escalation_backtest(spark, tables).collect()}
    last = max(r.day for r in series.collect())
    ahead = lambda c, day: any((c, day + dt.timedelta(days=k)) in flagged for k in range(1, 8))
    found = {(r.country_code, r.day): r for r in log_jobs.escalation_early_warning(spark, tables).collect()}
    assert found.keys() == {(r.country_code, r.day) for r in series.collect() if (last - r.day).days <= 36}
    for (c, day), r in found.items():
        assert 0 <= r.risk <= 1 and r.escalated == (None if (last - day).days < 7 else ahead(c, day))
    learnt = [ahead(r.country_code, r.day) for r in series.collect() if (last - r.day).days >= 44]
    share = sum(learnt) / max(1, len(learnt))
    known = [r for r in found.values() if r.escalated is not None]
    error = lambda risk: sum((risk(r) - r.escalated) ** 2 for r in known) / len(known)
    assert error(lambda r: r.risk) <= error(lambda r: share) + 0.01


def test_later_events_change_no_earlier_risk(spark, data_root):
    series = log_jobs.daily_zscore_series(spark, f"{data_root}/sf0.001").cache()
    last = max(r.day for r in series.collect())
    cut = last - dt.timedelta(days=10)
    risks = lambda s: {(r.country_code, r.day): r.risk for r in early_warning.escalation_risks(s, last).collect() if r.day <= cut}
    assert risks(series) == pytest.approx(risks(series.where(series.day <= cut)))
    none = early_warning.escalation_risks(series.where(series.day > cut), last).collect()
    assert none and {r.risk for r in none} == {0.0}


def test_warnings_after_an_observed_write(spark):
    """A session that has observed a write can't be sent to tasks; the fitted model must not take it there."""
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    # Made-up series: AA is flagged every third day, BB never.
    series = spark.createDataFrame([(c, DAY + dt.timedelta(days=d), -3.0 if c == "AA" and d % 3 == 0 else 0.5) for c in ("AA", "BB") for d in range(90)],
                                   "country_code string, day date, z double")
    found = defaultdict(list)
    for r in early_warning.escalation_risks(series, DAY + dt.timedelta(days=89)).collect():
        found[r.country_code].append(r.risk)
    assert len(found["AA"]) == len(found["BB"]) == 37 and min(found["AA"]) > max(found["BB"])
