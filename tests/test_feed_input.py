"""Unpacking archives, the width check and record typing."""

import datetime as dt

from feedfiles import feed_zip, record, zip_bytes

from geotone.operators.records import clean_conflict_events, feed_records, parse_event_lines, quarantine_bad_lines
from geotone.sources import archives, manifest

ARCH = "file_name string, content binary"


def test_archives_first_member_only_and_bad_ones_set_aside(spark):
    rows = [
        ("a.zip", feed_zip("a.zip", ["l1\tx", "l2 ", ""])),
        ("b.zip", zip_bytes([("b", "only\nno-newline"), ("readme.txt", "not data\n")])),
        ("c.zip", b"this is not a zip archive"),  # deliberately corrupt bytes for the test
        ("d.zip", zip_bytes([])),
        ("e.zip", zip_bytes([("e", "")])),
    ]
    unpacked = archives.unpack_archives(spark.createDataFrame(rows, ARCH))
    lines = sorted(tuple(r) for r in archives.scan_event_archives(unpacked).collect())
    assert lines == [("a.zip", 1, "l1\tx"), ("a.zip", 2, "l2 "), ("a.zip", 3, ""),
                     ("b.zip", 1, "only"), ("b.zip", 2, "no-newline")]
    bad = {r.file_name for r in archives.quarantine_bad_archives(unpacked).collect()}
    assert bad == {"c.zip", "d.zip"}


def test_wrong_width_records_are_rejected_singly(spark):
    lines = [("f", 1, record()), ("f", 2, record(width=60)), ("f", 3, record(width=62)), ("f", 4, record("2"))]
    recs = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    bad = sorted((r.line_no, r.field_count) for r in quarantine_bad_lines(recs).collect())
    assert bad == [(2, 60), (3, 62)]
    assert sorted(r.line_no for r in parse_event_lines(recs).collect()) == [1, 4]


def test_typing_and_conflict_filter(spark):
    lines = [
        ("f", 1, record(" 010 ", root="14", tone="NaN", url="")),
        ("f", 2, record("2", root="09")),
        ("f", 3, record("3", root="20", added="20260230001500")),
        ("f", 4, record("4", root="", lat="--")),
        ("f", 5, record("5", root="18", lat="", lon="")),
        ("f", 6, record("6", root="10.0", sources="n/a")),
    ]
    recs = feed_records(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    parsed = {r.line_no: r for r in parse_event_lines(recs).collect()}
    assert parsed[1].event_id == 10 and parsed[1].tone is None and parsed[1].source_url is None
    assert parsed[1].added_at == dt.datetime(2026, 3, 18, 0, 15)
    assert parsed[3].added_at is None and parsed[4].root_code is None and parsed[4].lat is None
    kept = sorted(r.line_no for r in clean_conflict_events(parse_event_lines(recs)).collect())
    assert kept == [1, 6]
    narrow = sorted(r.line_no for r in clean_conflict_events(parse_event_lines(recs), 10, 18).collect())
    assert narrow == [1, 6]


def test_manifest_marker_and_latest_files(spark):
    lines = ["1 m http://h/v2/20260101000000-00.translation.export.CSV.zip",
             "http://h/v2/20260101001500-00.translation.export.CSV.zip",
             "1 m http://h/v2/20260101001500-00.translation.export.CSV.zip",
             "2 m http://h/v2/20260101000000-00.translation.mentions.CSV.zip",
             "3 m http://h/v2/20260101000000-00.TRANSLATION.EXPORT.CSV.ZIP", "", "   \t "]
    m = manifest.scan_manifest(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert m.count() == 3
    chosen = [tuple(r) for r in manifest.latest_files(m, 2).collect()]
    assert [c[0] for c in chosen] == [1, 2] and all("001500" in c[2] for c in chosen)
    assert manifest.latest_files(m, 10).count() == 3
    try:
        manifest.latest_files(m, 0)
        raise AssertionError("n = 0 must be rejected")
    except ValueError:
        pass


def test_composable_filters(spark):
    from geotone.operators.records import coerce_numeric, drop_incomplete, filter_root_codes
    df = spark.createDataFrame([(" 12 ", "1.5", "x"), ("9", "--", None)], "root string, lat string, lon string")
    typed = coerce_numeric(df, integers=["root"], doubles=["lat"])
    assert [tuple(r) for r in typed.collect()] == [(12, 1.5, "x"), (9, None, None)]
    assert [r.root_code for r in filter_root_codes(typed.withColumnRenamed("root", "root_code")).collect()] == [12]
    rows = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), 1.0, None), (2, dt.datetime(2026, 1, 1), 1.0, 2.0)],
                                 "event_id bigint, added_at timestamp_ntz, lat double, lon double")
    assert [r.event_id for r in drop_incomplete(rows).collect()] == [2]


def test_replace_table_keeps_old_rows_on_empty_input(spark, tmp_path):
    from geotone.sinks.store import SnapshotTable, replace_table
    table = SnapshotTable(spark, str(tmp_path / "t"), "a int")
    assert replace_table(spark.createDataFrame([], "a int"), table) is None
    replace_table(spark.createDataFrame([(1,)], "a int"), table)
    kept = replace_table(spark.createDataFrame([], "a int"), table)
    assert [r.a for r in kept.collect()] == [1] and table.versions() == [1]
