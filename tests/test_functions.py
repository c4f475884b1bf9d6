"""Scalar column functions: numbers, times, manifest tokens, URLs."""

import datetime as dt

from pyspark.sql import functions as F

from geotone.functions.numbers import parse_double, parse_integer
from geotone.functions.text import flag_reputable, last_path_segment, last_token, url_host
from geotone.functions.times import day_epoch_millis, parse_feed_time


def values(spark, data, expr, schema="s string"):
    return [r[0] for r in spark.createDataFrame([(d,) for d in data], schema).select(expr).collect()]


def test_lenient_integers(spark):
    got = values(spark, [" 010 ", "10.0", "--", "", "NaN", "n/a", "10.5", "1e1", None, "99999999999999999999"],
                 parse_integer(F.col("s")))
    assert got == [10, 10, None, None, None, None, None, 10, None, None]


def test_lenient_doubles(spark):
    got = values(spark, [" -4.25 ", "NaN", "nan", "--", "", "12", "Infinity", "1.5d"], parse_double(F.col("s")))
    assert got == [-4.25, None, None, None, None, 12.0, None, None]


def test_feed_time(spark):
    got = values(spark, ["20260318001500", "20240230001500", "", "2026031800150", " 20260318001500"],
                 parse_feed_time(F.col("s")))
    assert got == [dt.datetime(2026, 3, 18, 0, 15), None, None, None, None]


def test_epoch_millis_is_64_bit(spark):
    got = values(spark, [dt.date(2026, 3, 1)], day_epoch_millis(F.col("s")), "s date")
    assert got == [int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * 1000]


def test_manifest_tokens(spark):
    lines = ["1 abc http://h/x/a.zip", "\t http://h/b.zip  \t", "only-one"]
    assert values(spark, lines, last_token(F.col("s"))) == ["http://h/x/a.zip", "http://h/b.zip", "only-one"]
    assert values(spark, ["http://h/x/a.zip"], last_path_segment(F.col("s"))) == ["a.zip"]


def test_url_host(spark):
    urls = ["https://WWW.Example.com:8080/a", "http://a.b?q=1", "no-scheme.com/x", None, "x://#frag"]
    assert values(spark, urls, url_host(F.col("s"))) == ["www.example.com", "a.b", None, None, ""]


def test_reputable_anywhere_and_host(spark):
    urls = ["https://notbbc.com/x", "https://a.example/?ref=dw.com", "https://bbc.co.uk/x", None,
            "https://www.BBC.com/4", ""]
    assert values(spark, urls, flag_reputable(F.col("s"))) == [1, 1, 0, 0, 1, 0]
    assert values(spark, urls, flag_reputable(F.col("s"), match="host")) == [0, 0, 0, 0, 1, 0]


def test_times_do_not_depend_on_the_session_zone(spark):
    from geotone.functions.times import micros_between, ntz_literal
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 2026-03-08 02:30 does not exist on Los Angeles clocks; as a UTC wall-clock time it must survive.
        got = values(spark, ["20260308023000"], parse_feed_time(F.col("s")))
        assert got == [dt.datetime(2026, 3, 8, 2, 30)]
        gap = values(spark, [dt.datetime(2026, 3, 9, 2, 30)],
                     micros_between(F.col("s"), ntz_literal(dt.datetime(2026, 3, 8, 2, 30))), "s timestamp_ntz")
        assert gap == [86_400_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
