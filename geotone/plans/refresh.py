"""Refresh steps of the scheduled run: daily summary, map layer, top articles, z-scores, event breakdown.

Each step computes its result first and only then replaces its targets, so a
failure leaves the old rows in place. An empty result keeps the old tables.
All steps are attempted; the run fails afterwards if any failed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.operators import anomaly, metrics, ranking
from geotone.operators.merge import LOG_COLUMNS
from geotone.operators.publish_shapes import LAYER_COLUMNS, refreshed_layer
from geotone.plans.ingest import ingest_files, init_tables, prune_store
from geotone.session import new_run_dir
from geotone.sinks import publish
from geotone.sinks.store import Store
from geotone.sources import manifest
from geotone.sources.tables import read_table

SUMMARY_SCHEMA = ("country_code string, summary_type string, summary_date date, avg_tone double, "
                  "event_count bigint, avg_goldstein double")
TOP_SCHEMA = ("country_code string, rank int, sourceurl string, numarticles bigint, numsources bigint, "
              "eventrootcode int, is_reputable int")


@dataclass
class Outcome:
    output: str
    offered: int
    committed: int
    table: DataFrame | None
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.error is None and self.offered == self.committed


def _replace(store: Store, name: str, result: DataFrame, schema: str | None) -> Outcome:
    # Computed once: a second computation may add the same numbers in another order.
    staged = store.stage(result, name)
    written = store.table(name, schema).write(staged)
    return Outcome(name, staged.count(), publish.committed_rows(staged, written), written)


def refresh_summary(store: Store, log: DataFrame) -> Outcome:
    """Recompute the daily summary; replace the stored and published copies."""
    if log.isEmpty():
        old = store.summary.read() if store.summary.exists() else store.spark.createDataFrame([], SUMMARY_SCHEMA)
        return Outcome("daily_summary", 0, 0, old)
    summary = metrics.daily_summary(log)
    out = _replace(store, "daily_summary", summary, SUMMARY_SCHEMA)
    records = publish.export_daily_summary(out.table)
    store.table("published/daily_summary").write(records)
    return out


def published_layer(store: Store, tables: str) -> DataFrame:
    """The map layer as the store's last run left it; the stored table before the first run."""
    target = store.table("map_layer")
    return target.read() if target.exists() else read_table(store.spark, tables, "map_layer")


def refresh_layer(store: Store, layer: DataFrame, log: DataFrame) -> Outcome:
    """Write trailing tones onto the matching layer rows; report rows updated.

    An empty log leaves the layer as it is.
    """
    target = store.table("map_layer")
    if log.isEmpty():
        return Outcome("map_layer", 0, 0, target.write(layer.select(*LAYER_COLUMNS)))
    # One row per logged country, which also tells the touched rows: the log is added up once.
    trailing = store.stage(metrics.trailing_tone(log.select("country_code", "added_at", "tone")), "trailing_tone")
    new_layer = store.stage(refreshed_layer(layer, trailing), "map_layer")
    written = target.write(new_layer.select(*LAYER_COLUMNS))
    touched = layer.join(F.broadcast(trailing), layer["iso"] == trailing["country_code"], "left_semi")
    offered_rows = new_layer.join(touched.select("objectid"), "objectid", "left_semi")
    committed = publish.committed_rows(offered_rows.select(*LAYER_COLUMNS), written)
    return Outcome("map_layer", touched.count(), committed, written)


def refresh_top(store: Store, log: DataFrame, now: datetime) -> Outcome:
    """Replace the published top articles; no recent event keeps the old table."""
    ranked = ranking.published_articles(ranking.top_articles(log, now))
    if ranked.isEmpty():
        return Outcome("top_articles", 0, 0, None)
    out = _replace(store, "top_articles", ranked, TOP_SCHEMA)
    store.table("published/top_articles").write(publish.export_top_articles(out.table))
    return out


def refresh_signal(store: Store, name: str, log: DataFrame, result: Callable[[], DataFrame]) -> Outcome:
    """Replace one published report over the log; an empty log keeps the old one."""
    return Outcome(name, 0, 0, None) if log.isEmpty() else _replace(store, name, result(), None)


def write_report(store: Store, outcome: Outcome) -> Outcome:
    """Record rows offered and committed for one output next to its table."""
    row = [(outcome.output, outcome.offered, outcome.committed, outcome.ok, outcome.error)]
    report = store.spark.createDataFrame(
        row, "output string, rows_offered bigint, rows_committed bigint, ok boolean, error string")
    store.write_rows(report.coalesce(1), "reports", outcome.output)
    return outcome


def refresh_all(store: Store, log: DataFrame, layer: DataFrame, now: datetime | None = None,
                raise_on_failure: bool = True, codes: DataFrame | None = None) -> list[Outcome]:
    """Summary, map and top articles in that order, over one log version.

    With the event ``codes``, also the tone z-scores and the event breakdown.
    """
    if now is None:
        now = metrics.anchor_value(log)
    outcomes = []
    steps = {"daily_summary": lambda: refresh_summary(store, log),
             "map_layer": lambda: refresh_layer(store, layer, log),
             "top_articles": lambda: refresh_top(store, log, now)}
    if codes is not None:
        steps |= {"tone_zscore": lambda: refresh_signal(store, "tone_zscore", log, lambda: anomaly.tone_zscore(log)),
                  "event_breakdown": lambda: refresh_signal(store, "event_breakdown", log,
                                                            lambda: metrics.event_breakdown(log, codes))}
    for name, step in steps.items():
        try:
            outcome = step()
        except Exception as exc:  # try every output, then fail the run below
            outcome = Outcome(name, 0, 0, None, f"{type(exc).__name__}: {exc}")
        outcomes.append(write_report(store, outcome))
    failed = [o for o in outcomes if not o.ok]
    if raise_on_failure and failed:
        raise RuntimeError("refresh failed for " + ", ".join(f"{o.output} ({o.error or 'mismatch'})"
                                                            for o in failed))
    return outcomes


def audit_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    rows = [(o.output, o.offered, o.committed, o.ok) for o in outcomes]
    return spark.createDataFrame(rows, "output string, rows_offered bigint, rows_committed bigint, ok boolean")


def _store(spark: SparkSession, job: str) -> Store:
    return Store(spark, new_run_dir(spark, job))


def refresh_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The summary step over the stored log: the new summary table."""
    store = _store(spark, "summary")
    out = write_report(store, refresh_summary(store, read_table(spark, tables, "event_log")))
    return out.table


def refresh_map_layer(spark: SparkSession, tables: str) -> DataFrame:
    """The map step: the whole layer after the update."""
    store = _store(spark, "map")
    out = write_report(store, refresh_layer(store, read_table(spark, tables, "map_layer"),
                                            read_table(spark, tables, "event_log")))
    return out.table


def refresh_top_articles(spark: SparkSession, tables: str, now: datetime | None = None) -> DataFrame:
    """The news-waterfall step: the published top articles."""
    log = read_table(spark, tables, "event_log")
    store = _store(spark, "top")
    out = write_report(store, refresh_top(store, log, now if now is not None else metrics.anchor_value(log)))
    if out.table is None:
        return spark.createDataFrame([], TOP_SCHEMA)
    return out.table


def publish_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows offered against rows read back, for each output of one refresh."""
    outcomes = refresh_all(_store(spark, "audit"), read_table(spark, tables, "event_log"),
                           read_table(spark, tables, "map_layer"), raise_on_failure=False)
    audit = audit_frame(spark, outcomes)
    if not all(o.ok for o in outcomes):
        raise RuntimeError("publish audit failed: " + str([(o.output, o.error) for o in outcomes]))
    return audit


def run_refresh_cycle(spark: SparkSession, tables: str, n: int = manifest.RUN_MODES["default"],
                      now: datetime | None = None, store: Store | None = None,
                      keep_days: int | None = None) -> DataFrame:
    """The scheduled run: ingest the newest files, then refresh the published
    outputs over the new log version. Returns the audit of the outputs.

    Pass the same ``store`` each time: the run goes on from the log and the map layer that the last one left.
    Articles are ranked from the 24 hours before ``now``, by default the clock's time
    (UTC), so stale articles aren't published as new after an outage. With ``keep_days``
    older events are pruned from the log.
    """
    store = store or _store(spark, "cycle")
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    init_tables(store, None if store.codes.exists() else read_table(spark, tables, "event_codes"))
    ingest_files(spark, tables, store, n, read_table(spark, tables, "event_log"))
    if keep_days is not None:
        prune_store(store, now, keep_days)
    log = store.log.read().select(*LOG_COLUMNS)
    return audit_frame(spark, refresh_all(store, log, published_layer(store, tables), now, codes=store.codes.read()))


# The column that holds each target's country and the one that tells a country's rows apart.
DASHBOARD_KEYS = {"daily_summary": ("country_code", "summary_date"), "map_layer": ("iso", "objectid"),
                  "top_articles": ("country_code", "rank"), "tone_zscore": ("country_code", None),
                  "event_breakdown": ("country_code", "root_code")}
DASHBOARD_SCHEMA = "target string, country_code string, item string, field string, number double, text string"


def dashboard_fields(store: Store) -> DataFrame:
    """Every published target read back: one row per target, row and field."""
    out = store.spark.createDataFrame([], DASHBOARD_SCHEMA)
    for target, (country, key) in DASHBOARD_KEYS.items():
        table = store.table(target)
        if not table.exists():
            continue
        rows = table.read()
        fields = []
        for f in rows.schema:
            if f.name not in (country, key):
                value, none = F.col(f.name), F.lit(None)
                is_text = f.dataType.typeName() == "string"
                fields.append(F.struct(F.lit(f.name).alias("field"), (none if is_text else value).cast("double").alias("number"),
                                       (value if is_text else none).cast("string").alias("text")))
        item = F.col(key).cast("string") if key else F.lit("zscore")
        out = out.unionByName(rows.select(F.lit(target).alias("target"), F.col(country).alias("country_code"),
                                          item.alias("item"), F.inline(F.array(*fields))))
    return out


def publish_dashboard(spark: SparkSession, tables: str, now: datetime | None = None, store: Store | None = None) -> DataFrame:
    """Publish the dashboard's five targets from one snapshot of the stored log, and read them back.

    Articles are ranked from the 24 hours before ``now``, by default the clock's time (UTC). Pass the same
    ``store`` each time to keep the old rows of targets that have no new ones.
    """
    store = store or _store(spark, "dashboard")
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    # All targets read this version, whatever is stored meanwhile.
    log = store.stage(read_table(spark, tables, "event_log", LOG_COLUMNS), "log")
    refresh_all(store, log, published_layer(store, tables), now, codes=read_table(spark, tables, "event_codes"))
    return dashboard_fields(store)


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily summary rows that a newer log creates or whose count it changes."""
    old = metrics.daily_summary(before).select(
        "country_code", "summary_date", F.col("event_count").alias("old_count"),
        F.col("avg_tone").alias("old_avg_tone"))
    new = metrics.daily_summary(after).select(
        "country_code", "summary_date", F.col("event_count").alias("new_count"),
        F.col("avg_tone").alias("new_avg_tone"))
    j = new.join(old, ["country_code", "summary_date"], "left")
    change = F.when(F.col("old_count").isNull(), "new").otherwise("changed")
    return (j.where(F.col("old_count").isNull() | (F.col("old_count") != F.col("new_count")))
            .select("country_code", "summary_date", change.alias("change"), "old_count", "new_count",
                    "old_avg_tone", "new_avg_tone"))


def changed_summary_days(spark: SparkSession, tables: str) -> DataFrame:
    """Summary rows that the landed feed creates or changes, late rows included.

    The newer log is the stored log with every landed file merged in, which is
    what the streaming ingest converges to whatever the order of arrival.
    """
    before = read_table(spark, tables, "event_log")
    store = _store(spark, "changes")
    after = ingest_files(spark, tables, store, None, before).log
    return summary_changes(before, after)
