"""Secret scans over an incremental ledger of content-addressed blobs.

Every version of every file is named by the SHA-256 of its text, its blob. The
ledger remembers which blob was scanned with which version of which rule, so a
run scans only pairs it has not seen, each blob once however many paths hold
it, and joins the findings back to all of them.

Everything is DataFrame functions. A rule's matches come from the text's regular
expression functions; their positions are running totals of the lengths of
matches and of the gaps between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches are leftmost and do not overlap, and one whose
    ``group`` is shorter than ``least`` code points is dropped after matching."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


#: A private key from its BEGIN line through its END line. Where that is missing: through its
#: headers and base64 lines, of which only the last is short. Line ends may be spelt as escapes.
_BREAK = r"""(?:[\s"'>#*]|\\[nr])*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\r\n])*+)*+"
    rf"(?:(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}})++(?:(?<!=){_BREAK}[A-Za-z0-9+/]++={{0,2}})?)?)")

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", PRIVATE_KEY, version=2),
)

LEDGER = "blob string, kind string, version int"
FINDINGS = LEDGER + ", start long, end long"


def _matches(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``blob, kind, version, start, end`` of each rule's matches, in code points,
    for blobs whose ``rules`` name the rule. Each text is read once."""
    def searched(number: int, rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        found = F.struct(F.lit(number).alias("rule"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"),
                         F.split("text", rule.pattern, -1).alias("gap"))
        return F.when(F.array_contains("rules.kind", rule.kind) & F.col("text").rlike(rule.pattern), found)

    found = (blobs.select("blob", F.explode(F.array(*[searched(i, r) for i, r in enumerate(rules)])).alias("f"))
             .where(F.col("f").isNotNull()))
    rows = (found.select("blob", "f.rule", F.posexplode(F.arrays_zip("f.whole", "f.part", "f.gap")).alias("n", "m"))
            .where(F.col("m.whole").isNotNull())
            .select("blob", "rule", "n", F.length("m.gap").alias("gap"), F.length("m.whole").alias("size"),
                    F.length("m.part").alias("part"))
            .distinct())
    # One rule's matches in one blob: as many as fit in one text.
    so_far = Window.partitionBy("blob", "rule").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far).cast("long")
    facts = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                               F.lit(r.least).alias("least")) for r in rules])
    return (rows.withColumn("end", end).withColumn("r", F.get(facts, F.col("rule"))).where("part >= r.least")
            .select("blob", "r.kind", "r.version", (F.col("end") - F.col("size")).alias("start"), "end"))


def scan_blobs(files: DataFrame, ledger: DataFrame | None = None, path_col: str = "path", text_col: str = "text",
               rules: Sequence[Rule] = RULES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scan what the ledger has not seen: ``(paths, scanned, findings)``.

    ``paths`` maps every path to its blob. ``scanned`` (blob, kind, version) and
    ``findings`` (with start and end, end exclusive) are this run's additions: the
    caller appends both to the stored ledger and passes the first as
    ``ledger`` next time. NULL text counts as empty. Several versions
    of a file are several rows with the same path.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    paths = files.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("blob")).checkpoint()
    versions = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    # Each blob is read at the least of its paths.
    blobs = paths.groupBy("blob").agg(F.min(F.struct("path")).alias("at"))
    unseen = blobs.select("blob", F.col("at.path").alias("at"), F.inline(versions))
    if ledger is not None:
        unseen = unseen.join(ledger, ["blob", "kind", "version"], "left_anti")
    todo = unseen.groupBy("at", "blob").agg(F.collect_set(F.struct("kind", "version")).alias("rules")).checkpoint()
    texts = files.select(F.col(path_col).alias("path"), text.alias("text")).where("text <> ''")
    held = (texts.join(bounded_broadcast(todo), F.col("path").eqNullSafe(F.col("at")))
            .where(F.sha2("text", 256) == F.col("blob")))
    return paths, todo.select("blob", F.inline("rules")), _matches(held, rules)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of an array of spans (start, order, kind, end), comma-joined in order."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_path(paths: DataFrame, findings: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``path, blob, found`` per row of ``paths``: every finding of its blob as an
    array of (start, order, kind, end), empty where there is none."""
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    found = findings.groupBy("blob").agg(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")).alias("found"))
    none = F.array().cast("array<struct<start:bigint,order:bigint,kind:string,end:bigint>>")
    return (paths.join(bounded_broadcast(found), "blob", "left")
            .select("path", "blob", F.coalesce("found", none).alias("found")))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES,
           mark: str = "[removed]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``.

    Overlapping secrets are replaced as one. Texts without one stay as they are.
    """
    _, _, findings = scan_blobs(docs, None, id_col, text_col, rules)
    # Spans that overlap or touch merge: a new run starts where a span begins after all before it.
    earlier = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int")
    runs = (findings.withColumn("fresh", fresh)
            .withColumn("run", F.sum("fresh").over(Window.partitionBy("blob").orderBy("start", "end")
                                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("blob", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    cuts = runs.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    size = F.col("_cuts")[F.size("_cuts") - 1]["end"]
    kept = F.aggregate("_cuts", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
                       lambda acc, cut: F.struct(
                           cut["end"].alias("at"),
                           F.concat(acc["text"], F.substring(F.col(text_col), (acc["at"] + 1).cast("int"), (cut["start"] - acc["at"]).cast("int")),
                                    F.lit(mark)).alias("text")))["text"]
    rest = F.substring(F.col(text_col), (size + 1).cast("int"), F.length(text_col))
    return (docs.withColumn("_blob", F.sha2(text_col, 256))
            .join(bounded_broadcast(cuts.withColumnRenamed("blob", "_blob")), "_blob", "left")
            .withColumn(text_col, F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(F.concat(kept, rest)))
            .select(*docs.columns))
