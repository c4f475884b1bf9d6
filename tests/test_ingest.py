"""Batch ingest runs: selection, laws of the upsert and stored outputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geotone.operators.merge import LOG_COLUMNS
from geotone.plans import ingest
from geotone.sinks.store import Store
from geotone.sources import manifest
from geotone.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.select(*LOG_COLUMNS).collect())


def new_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="geotone-test-store-"))


def test_hourly_run_keeps_untouched_rows_and_merges_known_ids(spark, sf001):
    out = ingest.ingest_hourly(spark, sf001)
    stored = read_table(spark, sf001, "event_log")
    assert out.count() == out.select("event_id").distinct().count()
    assert stored.join(out, "event_id", "left_anti").count() == 0
    changed = (stored.alias("s").join(out.alias("o"), "event_id")
               .where(~F.col("s.added_at").eqNullSafe(F.col("o.added_at"))
                      | ~F.col("s.country_code").eqNullSafe(F.col("o.country_code"))
                      | ~F.col("s.tone").eqNullSafe(F.col("o.tone"))
                      | ~F.col("s.source_url").eqNullSafe(F.col("o.source_url"))))
    assert changed.count() == 0
    grown = (stored.alias("s").join(out.alias("o"), "event_id")
             .where(F.col("o.num_sources") < F.col("s.num_sources")))
    assert grown.count() == 0


def test_rerun_on_output_changes_nothing_and_split_runs_agree(spark, sf001):
    store = new_store(spark)
    ingest.init_tables(store, read_table(spark, sf001, "event_codes"))
    base = read_table(spark, sf001, "event_log")
    once = ingest.ingest_files(spark, sf001, store, 6, base).log
    expect = rows(once)
    again = ingest.ingest_files(spark, sf001, store, 6, store.read_log()).log
    assert rows(again) == expect
    # The same six files split into two runs, newest files first.
    other = new_store(spark)
    chosen = manifest.latest_files(manifest.scan_manifest(read_table(spark, sf001, "manifest_lines")), 6)
    newest3 = [r.file_name for r in chosen.where("position > 3").collect()]
    oldest3 = [r.file_name for r in chosen.where("position <= 3").collect()]
    step = base
    for names in (newest3, oldest3):
        sub = spark.createDataFrame([(n,) for n in names], "file_name string")
        from geotone.plans.feed import classified_records, incoming_rows, scan_feed, shape_index
        from geotone.operators.merge import upsert_events
        index, bc = shape_index(spark, sf001)
        incoming = incoming_rows(classified_records(scan_feed(spark, sf001, sub).records, index, bc))
        step = other.log.write(upsert_events(step, incoming, keep_arrival=True))
    assert rows(step) == expect


def test_zero_files_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        ingest.ingest_latest_files(spark, sf001, n=0)


def test_run_writes_quarantine_and_report(spark, sf001):
    store = new_store(spark)
    ingest.init_tables(store, read_table(spark, sf001, "event_codes"))
    result = ingest.ingest_files(spark, sf001, store, 1164, read_table(spark, sf001, "event_log"))
    rep = result.report
    assert rep["rows_committed"] == result.log.count() and rep["rows_offered"] > 0
    assert spark.read.parquet(rep["bad_lines_at"]).count() > 0
    assert set(spark.read.parquet(rep["bad_lines_at"]).columns) == {"file_name", "line_no", "field_count", "line", "reason"}
    assert spark.read.parquet(rep["bad_archives_at"]).count() >= 1
    assert os.path.isdir(rep["missing_files_at"])


def test_rebuild_holds_only_feed_events(spark, sf001):
    out = ingest.rebuild_log_baseline(spark, sf001)
    assert out.count() == out.select("event_id").distinct().count() > 0
    stored_only = read_table(spark, sf001, "event_log").join(out, "event_id", "left_semi")
    assert stored_only.count() < read_table(spark, sf001, "event_log").count()


def test_seed_keeps_stored_labels_and_is_idempotent(spark, sf001):
    codes = read_table(spark, sf001, "event_codes")
    once = ingest.seed_event_codes(codes)
    twice = ingest.seed_event_codes(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.code: r.description for r in once.collect()}
    assert got[7] == "PROVIDE AID" and got[13] == "THREATEN"
    assert {r.code: r.description for r in codes.collect()}.items() <= got.items()


def test_prune_keeps_the_cut(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 3, 1)
    log = spark.createDataFrame([(1, t0 - dt.timedelta(days=365)), (2, t0 - dt.timedelta(days=365, seconds=1))],
                                "event_id bigint, added_at timestamp_ntz")
    kept = ingest.prune_log(log, t0)
    assert [r.event_id for r in kept.collect()] == [1]
    assert ingest.prune_log(kept, t0).count() == 1
