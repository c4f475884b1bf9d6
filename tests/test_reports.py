"""Country reports on a small hand-worked log."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from geotone.operators import anomaly, metrics, ranking
from geotone.operators.publish_shapes import map_layer_changes, refreshed_layer

LOG = ("event_id bigint, added_at timestamp_ntz, country_code string, root_code int, tone double, "
       "goldstein double, num_sources bigint, num_articles bigint, source_url string")
ANCHOR = dt.datetime(2024, 3, 31, 12, 0)


def t(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, t("2023-01-01 00:00"), "AA", 14, -10.0, -10.0, 1, 1, "https://a.example/1"),
        (2, t("2024-03-10 00:00"), "AA", 14, -6.0, -6.5, 1, 1, "https://a.example/2"),
        (3, t("2024-03-30 12:00"), "AA", 14, -4.0, -6.5, 2, 1, "https://a.example/3"),
        (4, t("2024-03-31 06:00"), "AA", 14, -2.0, -9.0, 1, 1, "https://www.BBC.com/4"),
        (5, t("2024-03-31 06:00"), "AA", 14, None, -10.0, 9, 1, "https://www.BBC.com/4"),
        (6, t("2024-03-31 12:00"), "AA", 14, 1.0, -5.0, 2, 1, "https://a.example/6"),
        (7, t("2024-03-20 00:00"), "BB", 14, -3.0, -2.0, 1, 1, "https://b.example/7"),
    ]
    return spark.createDataFrame(rows, LOG)


def test_anchor(log):
    r = metrics.latest_event_time(log).first()
    assert (r.anchor, r.events) == (ANCHOR, 7)


def test_trailing_windows_exclude_the_lower_edge(log):
    got = {r.country_code: r for r in metrics.trailing_tone(log).collect()}
    aa, bb = got["AA"], got["BB"]
    assert aa.avg_1d == pytest.approx(-0.5) and aa.avg_7d == pytest.approx(-5 / 3)
    assert aa.avg_30d == pytest.approx(-2.75) and aa.avg_all == pytest.approx(-4.2)
    assert (bb.n_1d, bb.n_7d, bb.avg_30d, bb.avg_all) == (0, 0, -3.0, -3.0)


def test_map_layer_gets_zero_for_empty_windows(spark, log):
    layer = spark.createDataFrame(
        [(1, "AA", "A", 9.0, 9.0, 9.0, 9.0), (2, "BB", "B", None, 9.0, 9.0, 9.0), (3, "CC", "C", 1.0, None, 1.0, 1.0),
         (4, None, "N", 2.0, 2.0, 2.0, 2.0)],
        "objectid bigint, iso string, country string, avg_tone_yesterday double, avg_tone_7d double, "
        "avg_tone_30d double, avg_tone_365d double")
    new = {r.objectid: r for r in refreshed_layer(layer, metrics.trailing_tone(log)).collect()}
    assert (new[2].avg_tone_yesterday, new[2].avg_tone_7d, new[2].avg_tone_30d) == (0.0, 0.0, -3.0)
    assert new[1].avg_tone_365d == pytest.approx(-4.2)
    assert tuple(new[3])[3:] == (1.0, None, 1.0, 1.0) and tuple(new[4])[3:] == (2.0, 2.0, 2.0, 2.0)
    changes = map_layer_changes(layer, refreshed_layer(layer, metrics.trailing_tone(log)))
    assert {(r.objectid, r.field) for r in changes.collect()} == {
        (1, f) for f in ("avg_tone_yesterday", "avg_tone_7d", "avg_tone_30d", "avg_tone_365d")} | {
        (2, "avg_tone_yesterday"), (2, "avg_tone_7d"), (2, "avg_tone_30d"), (2, "avg_tone_365d")}


def test_all_null_window_is_null_not_zero(spark):
    log = spark.createDataFrame([(1, ANCHOR, "AA", 14, None, 1.0, 1, 1, "u")], LOG)
    layer = spark.createDataFrame([(1, "AA", "A", 5.0, 5.0, 5.0, 5.0)],
                                  "objectid bigint, iso string, country string, avg_tone_yesterday double, "
                                  "avg_tone_7d double, avg_tone_30d double, avg_tone_365d double")
    r = refreshed_layer(layer, metrics.trailing_tone(log)).first()
    assert (r.avg_tone_yesterday, r.avg_tone_365d) == (None, None)


def test_daily_summary_counts_null_tones(log):
    rows = {(r.country_code, r.summary_date): r for r in metrics.daily_summary(log).collect()}
    assert len(rows) == 5
    r = rows[("AA", dt.date(2024, 3, 31))]
    assert (r.event_count, r.avg_tone, r.avg_goldstein, r.summary_type) == (3, -0.5, -8.0, "daily")


def test_top_articles_waterfall(log):
    ranked = ranking.top_articles(log, ANCHOR).orderBy("country_code", "rank").collect()
    assert [(r.country_code, r.event_id) for r in ranked] == [("AA", 4), ("AA", 3), ("AA", 6)]
    only = ranking.top_articles(log, ANCHOR, reputable_only=True).collect()
    assert [r.event_id for r in only] == [4]


def test_bounded_window(log):
    r = {x.country_code: x for x in metrics.trailing_tone_bounded(log).collect()}
    assert r["AA"].avg_365d == pytest.approx(-2.75) and r["AA"].n_365d == 5


def test_tone_zscore_and_escalations(log):
    z = {r.country_code: r for r in anomaly.tone_zscore(log).collect()}
    assert round(z["AA"].z, 6) == 3.181981 and z["AA"].baseline_days == 2
    assert z["BB"].z is None
    assert anomaly.escalations(anomaly.tone_zscore(log)).count() == 0


def test_volume_zscore_uses_zero_buckets(log):
    r = {x.country_code: x for x in anomaly.event_volume_zscore(log).collect()}["AA"]
    counts = [0] * 365
    counts[0], counts[20] = 1, 1  # buckets 1 and 21
    mean = sum(counts) / 365
    sd = math.sqrt(sum((c - mean) ** 2 for c in counts) / 364)
    assert r.current_count == 3 and r.baseline_mean == pytest.approx(mean)
    assert r.z == pytest.approx((3 - mean) / sd)


def test_rollup_levels(log):
    rows = metrics.summary_rollup(log).collect()
    levels = {r.level for r in rows}
    assert levels == {"country_month", "country", "all"}
    assert [r.events for r in rows if r.level == "all"] == [7]


def test_ewma_skips_days_without_tone(spark):
    rows = [(1, t("2024-01-01 01:00"), "AA", 14, 1.0, 0.0, 1, 1, "u"),
            (2, t("2024-01-02 01:00"), "AA", 14, None, 0.0, 1, 1, "u"),
            (3, t("2024-01-05 01:00"), "AA", 14, 3.0, 0.0, 1, 1, "u")]
    got = [r.ewma for r in metrics.ewma_tone_baseline(spark.createDataFrame(rows, LOG), 0.5).orderBy("day").collect()]
    assert got == [1.0, 2.0]


def test_trend_forecast(spark):
    rows = [(i, ANCHOR - dt.timedelta(days=d), "AA", 14, 10.0 - d, 0.0, 1, 1, "u") for i, d in enumerate(range(5))]
    r = metrics.tone_trend_forecast(spark.createDataFrame(rows, LOG)).first()
    assert r.days_used == 5 and r.slope == pytest.approx(1.0) and r.forecast == pytest.approx(11.0)


def test_dedupe_keeps_one_null_url_per_country(spark):
    rows = [(1, ANCHOR, "AA", 14, 0.0, 0.0, 5, 1, None), (2, ANCHOR, "AA", 14, 0.0, 0.0, 9, 1, None),
            (3, ANCHOR, "AA", 14, 0.0, 0.0, 1, 1, "U"), (4, ANCHOR, "AA", 14, 0.0, 0.0, 1, 1, "u")]
    d = ranking.dedupe_articles(spark.createDataFrame(rows, LOG))
    assert sorted(r.event_id for r in d.collect()) == [1, 3, 4]


def test_window_group_limit_is_planned(log):
    plan = ranking.top_articles(log, ANCHOR)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_recent_filter_reaches_the_scan(spark, sf001):
    from geotone.plans import log_jobs
    plan = log_jobs.recent_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(added_at), GreaterThanOrEqual(added_at" in plan
    top = log_jobs.trailing_tone(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<added_at:timestamp_ntz,country_code:string,tone:double>" in top
